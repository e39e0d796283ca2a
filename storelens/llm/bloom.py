"""A blocked Bloom filter kept as a DataFrame of blocks.

Each key sets one bit in each of the eight 64-bit words of one block, so a
lookup reads a single block. The blocks are small enough to broadcast at any
size of the input: past ``MAX_BLOCKS`` the filter fills up and passes more
false positives, but never loses a key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 8
KEYS_PER_BLOCK = 40
#: 2^19 blocks of 64 bytes: 32 MB of bits, sized for 20 million keys.
MAX_BLOCKS = 2**19
_BLOCK, _MASKS = "__bloom_block", [f"__bloom_mask{i}" for i in range(WORDS)]
_WORDS = [f"__bloom_word{i}" for i in range(WORDS)]


def _with_masks(df: DataFrame, key: Column, blocks: int) -> DataFrame:
    picks = F.xxhash64(key, F.lit("bits"))
    masks = {
        name: F.expr(f"shiftleft(1L, cast(shiftrightunsigned(__bloom_picks, {6 * i}) & 63 as int))")
        for i, name in enumerate(_MASKS)
    }
    return (
        df.withColumns({_BLOCK: F.pmod(F.xxhash64(key), F.lit(blocks)), "__bloom_picks": picks})
        .withColumns(masks)
        .drop("__bloom_picks")
    )


class BlockedBloomFilter:
    """Answers whether a key may be among those it was built from."""

    def __init__(self, blocks: DataFrame, count: int):
        self.blocks, self.count = blocks, count

    @classmethod
    def of(cls, keys: DataFrame, column: str, n_keys: int) -> BlockedBloomFilter:
        """Built from ``column`` of ``keys``, of which there are about ``n_keys``."""
        count = min(MAX_BLOCKS, max(1, -(-n_keys // KEYS_PER_BLOCK)))
        words = [F.bit_or(mask).alias(word) for mask, word in zip(_MASKS, _WORDS, strict=True)]
        blocks = _with_masks(keys.select(column), F.col(column), count).groupBy(_BLOCK).agg(*words)
        return cls(blocks, count)

    def possible(self, df: DataFrame, key: Column) -> DataFrame:
        """The rows of ``df`` whose key may be in the filter; NULL keys count as keys."""
        hit = reduce(
            lambda a, b: a & b,
            (F.col(word).bitwiseAND(F.col(mask)) == F.col(mask) for mask, word in zip(_MASKS, _WORDS, strict=True)),
        )
        joined = _with_masks(df, key, self.count).join(F.broadcast(self.blocks), _BLOCK)
        return joined.where(hit).select(*(F.col(f"`{c}`") for c in df.columns))
