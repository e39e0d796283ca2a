"""Token ids of a corpus in compact files, coded with one canonical Huffman code.

Counts of every id over the whole corpus give a length-limited Huffman code.
Documents are written in ascending order of their identifier, as blocks (rows
of a Parquet table) that hold whole documents. A block's bits can be decoded
without any other block, and from any of its checkpoints: the bit offset of
every 512th id. Decoding looks up the next bits in one table and follows all
checkpoints of a block at once.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from storelens.llm.chunk_ids import ChunkIds, spread
from storelens.llm.storage import saved

#: Bits of the longest code, or two more than the ids in use need, if that is more.
LONGEST_CODE = 16
CHECKPOINT = 512
BLOCK_IDS = 500_000
_WORDS_A_CALL = 2_000
BLOCKS = "part int, start bigint, docs array<bigint>, doc_ids array<int>, checkpoints array<int>, bits binary"


class TextEncoder:
    """Ids of whole texts by a tokenizer that never joins across white space.

    It must also keep letters apart from punctuation and mark the last id of
    each run of letters, as tokenizers with an end-of-word suffix do.
    """

    def __init__(self, tokenizer_json: str, end: int):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab()
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for t, i in vocabulary.items() if suffix and t.endswith(suffix)]] = True
        self.end = end
        self.chunks = ChunkIds(pc.ascii_split_whitespace, self._encode, at_once=8_000_000, remembered=800_000)

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Letters make one run; letters and then a comma or full stop make two.
        runs = np.fromiter((_runs(w) for w in words), np.int64, len(words)) * bool(self.closes.any())
        ids, counts = np.empty(0, np.int32), np.zeros(len(words), np.int64)
        plain = np.flatnonzero(runs)
        if len(plain):
            # Many words in one call; the ids that close a run part them again.
            joined = [" ".join(words[i] for i in plain[k : k + _WORDS_A_CALL]) for k in range(0, len(plain), _WORDS_A_CALL)]
            ids = np.concatenate([np.array(e.ids, np.int32) for e in self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)])
            ends, last = np.flatnonzero(self.closes[ids]) + 1, np.cumsum(runs[plain]) - 1
            if len(ends) == last[-1] + 1 and ends[-1] == len(ids):
                counts[plain] = np.diff(ends[last], prepend=0)
            else:
                plain, runs, ids = plain[:0], np.zeros(len(words), np.int64), ids[:0]
        rest = np.flatnonzero(runs == 0)
        found = [e.ids for e in self.tokenizer.encode_batch_fast([words[i] for i in rest], add_special_tokens=False)]
        counts[rest] = [len(f) for f in found]
        own = np.fromiter((i for f in found for i in f), np.int32, int(counts[rest].sum()))
        # Both kinds go back into the order of the words.
        order = np.concatenate([plain, rest])
        starts = np.empty(len(words), np.int64)
        starts[order] = np.cumsum(counts[order]) - counts[order]
        return np.concatenate([ids, own])[spread(starts, counts)], counts

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For some texts at a time: all ids in one array, each text closed by the end id, and their numbers."""
        for ids, counts in self.chunks.of(texts):
            yield np.insert(ids, np.cumsum(counts), self.end), counts + 1


def _runs(word: str) -> int:
    lower = word.lower()
    return 1 if lower.isalpha() else 2 if lower[-1:] in (".", ",") and lower[:-1].isalpha() else 0


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str, end: int) -> TextEncoder:
    """One encoder for all tasks of a worker, which so remembers the words of earlier tasks."""
    return TextEncoder(tokenizer_json, end)


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits of each id's code (0: never used): the best prefix code of limited length.

    Package-merge: each level pairs up the cheapest items of the one before
    and merges them with the ids; how often an id is among the items needed
    is its length.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    longest = max(LONGEST_CODE, len(used).bit_length() + 2)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    leaves = used[np.argsort(counts[used], kind="stable")]
    weights, levels = counts[leaves], []
    packages = np.empty(0, weights.dtype)
    for _ in range(longest):
        items = np.concatenate([weights, packages])
        order = np.argsort(items, kind="stable")
        levels.append(order < len(leaves))
        items = items[order]
        packages = items[: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
    needed = 2 * len(leaves) - 2
    for is_leaf in reversed(levels):
        n = int(is_leaf[:needed].sum())
        lengths[leaves[:n]] += 1
        needed = 2 * (needed - n)
    return lengths


@dataclass(frozen=True)
class HuffmanCode:
    """The canonical code of given lengths: codes rise with length, then id."""

    lengths: np.ndarray

    def __post_init__(self):
        used = np.flatnonzero(self.lengths)
        order = used[np.lexsort((used, self.lengths[used]))]
        longest = int(self.lengths.max(initial=1))
        steps = 1 << (longest - self.lengths[order])
        first = np.cumsum(steps) - steps  # of the table's rows that start with this code
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[order] = first >> (longest - self.lengths[order])
        table = np.zeros(2**longest, np.int32)
        table[: steps.sum()] = np.repeat(order, steps)
        object.__setattr__(self, "codes", codes)
        object.__setattr__(self, "table", table)
        object.__setattr__(self, "longest", longest)

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, bytes]:
        """Bit offsets of every CHECKPOINT-th id, and the bits."""
        size = self.lengths[ids]
        end = np.cumsum(size)
        start = end - size
        # Each code is placed in a pair of 32-bit words; codes don't overlap, so sums are exact.
        word = start >> 5
        pair = self.codes[ids] << (64 - (start & 31) - size).astype(np.uint64)
        n = int(end[-1] >> 5) + 3 if len(ids) else 2
        words = np.bincount(word, (pair >> np.uint64(32)).astype(np.float64), n)
        words[1:] += np.bincount(word, (pair & np.uint64(0xFFFFFFFF)).astype(np.float64), n - 1)
        return start[::CHECKPOINT], words.astype(np.uint32).astype(">u4").tobytes()

    def decode(self, checkpoints: np.ndarray, bits: bytes, n: int) -> np.ndarray:
        """The ``n`` ids of a block, from all its checkpoints in step."""
        words = np.frombuffer(bits, ">u4").astype(np.uint64)
        pairs = (words[:-1] << np.uint64(32)) | words[1:]
        at, lengths = checkpoints.astype(np.int64), self.lengths
        out = np.empty((min(CHECKPOINT, n), len(at)), np.int32)
        for k in range(len(out)):
            if k == n - (len(at) - 1) * CHECKPOINT:  # the last stretch may be shorter
                at = at[:-1]
            shift = (64 - self.longest - (at & 31)).astype(np.uint64)
            ids = self.table[(pairs[at >> 5] >> shift).astype(np.int64) & (2**self.longest - 1)]
            out[k, : len(at)] = ids
            at = at + lengths[ids]
        return out.T.reshape(-1)[:n]


def _flat(ids: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """All ids of documents held as bytes, in one array, and each document's number of ids."""
    ids = ids.cast(pa.large_binary())
    edges = np.frombuffer(ids.buffers()[1], np.int64)[ids.offset : ids.offset + len(ids) + 1]
    data = np.frombuffer(ids.buffers()[2], np.uint8)[edges[0] : edges[-1]]
    return data.view(kind), np.diff(edges) // np.dtype(kind).itemsize


def _encoded(docs: DataFrame, tokenizer_json: str, end: int, kind: str) -> DataFrame:
    """doc and its ids as bytes, written once: counting and coding both read them."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json, end)
        for batch in batches:
            first = 0
            for ids, counts in encoder.encode(batch.column("text")):
                edges = np.concatenate([[0], np.cumsum(counts)]) * np.dtype(kind).itemsize
                held = [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(ids.astype(kind))]
                own = pa.Array.from_buffers(pa.binary(), len(counts), held)
                yield pa.RecordBatch.from_arrays([batch.column("doc").slice(first, len(counts)), own], names=["doc", "ids"])
                first += len(counts)

    return saved(docs.mapInArrow(encode, "doc bigint, ids binary"), "ids")


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, end: int, text: str = "text", id: str = "doc_id") -> None:
    """Encode all of ``docs`` and write ``folder/code`` and ``folder/blocks``.

    ``end`` closes every document. NULL and empty texts hold the end id only.
    Rows are sorted by identifier, NULL first, then ids; repeated rows are
    repeated. An empty table gives files without blocks. The tokenizer comes
    as its JSON text, so executors need no copy of its file.
    """
    spark = docs.sparkSession
    kind = "<u2" if max(end, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) < 2**16 else "<u4"
    rows = docs.select(F.col(id).cast("bigint").alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = _encoded(rows, tokenizer_json, end, kind)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1, np.int64)
        for batch in batches:
            own = np.bincount(_flat(batch.column("ids"), kind)[0], minlength=len(counts))
            own[: len(counts)] += counts
            counts = own
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["token", "n"])

    # As many rows as the vocabulary has ids.
    totals = rows.select("ids").mapInArrow(count, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(totals["token"].max()) + 1 if len(totals) else 1, np.int64)
    counts[totals["token"]] = totals["n"]
    code = HuffmanCode(code_lengths(counts))
    spark.createDataFrame([(code.lengths.tolist(),)], "lengths array<int>").write.parquet(f"{folder}/code")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        docs_held, counts_held, ids_held, held = [], [], [], 0

        def block() -> pa.RecordBatch:
            checkpoints, bits = code.encode(np.concatenate(ids_held))
            row = {"part": part, "start": start, "docs": docs_held, "doc_ids": np.concatenate(counts_held).tolist(), "checkpoints": checkpoints.tolist(), "bits": bits}
            return pa.RecordBatch.from_pylist([row], schema=_BLOCK_SCHEMA)

        for batch in batches:
            docs = batch.column("doc").to_pylist()
            ids, counts = _flat(batch.column("ids"), kind)
            edges = np.cumsum(counts)
            first = 0
            while first < len(counts):
                before = int(edges[first - 1]) if first else 0
                last = max(first + 1, int(np.searchsorted(edges, before + BLOCK_IDS - held, "right")))
                ids_held.append(ids[before : int(edges[last - 1])])
                counts_held.append(counts[first:last])
                docs_held += docs[first:last]
                held, first = held + len(ids_held[-1]), last
                if held >= BLOCK_IDS or first < len(counts):
                    yield block()
                    start += held
                    docs_held, counts_held, ids_held, held = [], [], [], 0
        if held:
            yield block()

    ordered = rows.repartitionByRange("doc").sortWithinPartitions("doc", "ids")
    ordered.mapInArrow(blocks, BLOCKS).write.option("compression", "none").parquet(f"{folder}/blocks")


_BLOCK_SCHEMA = pa.schema([
    ("part", pa.int32()), ("start", pa.int64()), ("docs", pa.list_(pa.int64())), ("doc_ids", pa.list_(pa.int32())),
    ("checkpoints", pa.list_(pa.int32())), ("bits", pa.binary()),
])


def read_code(spark: SparkSession, folder: str) -> HuffmanCode:
    return HuffmanCode(np.array(spark.read.parquet(f"{folder}/code").first()["lengths"], np.int64))


def decoded(block: dict, code: HuffmanCode) -> list[np.ndarray]:
    """The ids of each document of a block."""
    counts = np.array(block["doc_ids"], np.int64)
    ids = code.decode(np.array(block["checkpoints"]), block["bits"], int(counts.sum()))
    return np.split(ids, np.cumsum(counts)[:-1])


def read_documents(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """The documents of token files: doc, start (ids of all documents before it), n_tokens, ids_crc32 and ids.

    ``ids_crc32`` is that of the ids as little-endian unsigned 32-bit integers.
    """
    code, blocks = read_code(spark, folder), spark.read.parquet(f"{folder}/blocks")
    # One row for each writing task.
    sizes = blocks.select("part", F.aggregate("doc_ids", F.lit(0).cast("bigint"), lambda a, b: a + b).alias("n")).groupBy("part").agg(F.sum("n").alias("n"))
    sizes = sizes.toPandas().sort_values("part")
    before = dict(zip(sizes["part"], np.cumsum(sizes["n"]) - sizes["n"], strict=True))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                block = batch.slice(k, 1).to_pylist()[0]
                each = decoded(block, code)
                counts = np.array(block["doc_ids"], np.int64)
                columns = {
                    "doc": pa.array(block["docs"], pa.int64()),
                    "start": pa.array(np.cumsum(counts) - counts + int(before[block["part"]]) + block["start"]),
                    "n_tokens": pa.array(counts),
                    "ids_crc32": pa.array([zlib.crc32(ids.astype("<u4").tobytes()) for ids in each], pa.int64()),
                }
                if with_ids:
                    columns["ids"] = pa.array(each, pa.list_(pa.int32()))
                yield pa.RecordBatch.from_pydict(columns)

    return blocks.mapInArrow(read, "doc bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids)
