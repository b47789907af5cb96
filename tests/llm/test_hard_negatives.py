"""Hard negatives against plain sorting of all rows."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from tallyho.llm import hard_negatives

SCHEMA = "vec_id long, label string, embedding array<float>, score string, rank int"


def brute_force(rows: dict, anchors: list[int], positives: int = 5, k: int = 10) -> set[tuple]:
    found = set()
    for a in anchors:
        label, x = rows[a]
        scored = sorted((-sum(p * q for p, q in zip(x, y)), i, other) for i, (other, y) in rows.items() if i != a and len(x) == len(y))
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            inside = [s for s in scored if s[2] != label and 30 * -score <= 100 * -s[0] <= 90 * -score][:k]
            found |= {(a, positive, rank, i, -score, -own) for rank, (own, i, _) in enumerate(inside, 1)}
    return found


def mined(spark, rows: list[tuple], **settings) -> set[tuple]:
    vectors = spark.createDataFrame([(*r, "clash", 7) for r in rows], SCHEMA)
    found = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0, **settings).collect()
    assert len(found) == len(set(found))
    return {tuple(r) for r in found}


def whole(vector) -> list[int]:
    return [math.floor(float(np.float32(x)) * 256) for x in vector]


def test_small_blocks_equal_brute_force(spark, monkeypatch):
    """Ties, a hot label, odd rows and vectors of several lengths, in blocks of a few rows."""
    monkeypatch.setattr(hard_negatives, "BLOCK_VALUES", 250)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(4, 5))
    rows = []
    for i in range(400):
        label = "abcd"[int(rng.integers(0, 4))] if i % 3 else "a"
        rows.append((i, label, (centres["abcd".index(label)] + rng.normal(size=5)).round(0 if i % 2 else 3).tolist()))
    rows += [(1000 + i, "ab"[i % 2], [1.0, i / 10]) for i in range(12)] + [(1020, "alone", [1.0]), (1030, "a", [])]
    odd = [(2000, None, [1.0] * 5), (2010, "a", None), (2020, "a", [1.0, None, 1.0, 1.0, 1.0]), (2030, "a", [float("nan")] * 5), (None, "a", [9.0] * 5)]
    expected = brute_force({i: (label, whole(v)) for i, label, v in rows}, [i for i, _, _ in rows if i % 10 == 0])
    assert mined(spark, [*rows, *odd, *rows[:20]]) == expected and len(expected) > 1000


def test_huge_components_and_no_rows(spark):
    rows = [(0, "a", [3e9, 1.0]), (1, "a", [1.0, 0.0]), (2, "b", [0.5, 0.25]), (3, "b", [1e30, 0.0])]
    assert {r[:4] for r in mined(spark, rows)} == {(0, 1, 1, 2)}
    assert mined(spark, []) == set()
