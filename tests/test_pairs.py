"""Pairs of items in baskets, large ones among them, against brute force."""

import random
from collections import Counter
from itertools import combinations

from storelens.operators import pairs


def test_pairs_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(pairs, "BLOCK_ITEMS", 10)
    rng = random.Random(2)
    lines = [(basket, rng.randint(1, 60)) for basket, n in {1: 1, 2: 9, 3: 80, 4: 200, 5: 10, 6: 11}.items() for _ in range(n)]
    want = Counter()
    for basket in {b for b, _ in lines}:
        held = Counter(item for b, item in lines if b == basket)
        for a, b in combinations(sorted(held), 2):
            want[a, b] += held[a] * held[b]
    df = spark.createDataFrame([*lines, (None, 1), (None, 2), (1, None)], "order_id bigint, product_id bigint")
    assert {(r.item_a, r.item_b): r.pairs for r in pairs.item_pairs(df).collect()} == want
