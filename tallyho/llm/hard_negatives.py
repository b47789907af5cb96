"""Hard negatives for contrastive training, chosen in disjoint slots of scores.

An anchor's positives are the nearest rows of its own label. Each positive allows negatives in a
window of scores below its own, and the windows of one anchor overlap. Their upper limits
split the scores into disjoint slots. Every block of rows keeps the best ``k`` of each slot, and
blocks are combined slot by slot. The best ``k`` below any upper limit then are the first of its own
slot and those after it, so that one pass over the rows answers all windows.

Anchors meet all rows in blocks of bounded size, as products of two matrices. Scores are whole
numbers and exact: vectors are taken times ``SCALE``, rounded down.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyho.llm.storage import saved

SCALE = 256
BLOCK_VALUES = 1 << 20  # components in a block of rows, and in one of anchors
SCORES = 1 << 22  # computed at a time

_MOST = np.iinfo(np.int64).max


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, vector) of the rows that take part, components times ``SCALE`` and rounded down."""
    vector = F.col("embedding").cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable)
    whole = F.transform(vector, lambda x: F.floor(F.greatest(F.least(x, F.lit(2.0**53)), F.lit(-(2.0**53))) * SCALE).cast("double"))
    first = rows.select("vec_id", F.struct("label", whole.alias("vector")).alias("row")).groupBy("vec_id").agg(F.min("row").alias("row"))
    return first.select("vec_id", "row.*")


def _products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact inner products of rows with whole components; one beyond a long counts as the nearest long."""
    most = np.abs(x).max(initial=0) * np.abs(y).max(initial=0) * x.shape[1]
    if most < 2**53:
        return (x @ y.T).astype(np.int64)
    exact = x.astype(np.int64).astype(object) @ y.astype(np.int64).astype(object).T
    return np.clip(exact, -_MOST, _MOST).astype(np.int64)


def _best(scores: np.ndarray, among: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` places in ``among`` with the highest scores, best first, ties to the first place."""
    own = scores[among]
    if len(own) > k:
        among = among[own >= np.partition(own, -k)[-k]]
    return among[np.argsort(-scores[among], kind="stable")][:k]


def _in_blocks(anchors: DataFrame, rows: DataFrame, keys: list[str], choose: Callable[..., list], schema: str) -> DataFrame:
    """Let every anchor meet all rows that equal it in ``keys``, block by block.

    ``choose`` gets an anchor (a dict), the scores of a block's rows, and their labels and ids, all in
    the order of ids. It returns tuples of ``schema``. Both sides need vec_id, label and vector."""

    def meet(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by("vec_id")
        found: list = []
        if len(left) and len(right):
            ids, labels = right.column("vec_id").to_numpy(), np.array(right.column("label").to_pylist())
            x, y = (t.column("vector").combine_chunks().flatten().to_numpy().reshape(len(t), -1) for t in (left, right))
            own = left.drop_columns("vector").to_pylist()
            step = max(1, SCORES // len(right))
            for at in range(0, len(own), step):
                for anchor, scores in zip(own[at : at + step], _products(x[at : at + step], y)):
                    found += choose(anchor, scores, labels, ids)
        names, columns = [f.split()[0] for f in schema.split(", ")], list(zip(*found)) or [()] * len(schema.split(", "))
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(names, columns)})

    dim = F.size("vector").alias("dim")
    by = [*keys, "dim"]
    blocks = F.ceil(F.count(F.lit(1)) * F.greatest("dim", F.lit(1)) / BLOCK_VALUES)
    asked = anchors.select("*", dim)
    sizes = asked.groupBy(*by).agg(blocks.alias("n_asked")).join(rows.select(*keys, dim).groupBy(*by).agg(blocks.alias("n_rows")), by)
    sizes = saved(sizes, "negative-blocks")

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))

    own = F.xxhash64("vec_id")
    asked = asked.join(sizes, by).withColumns({"part": F.pmod(own, "n_asked"), "block": every("n_rows")})
    met = rows.select("*", dim).join(sizes, by).withColumns({"block": F.pmod(own, "n_rows"), "part": every("n_asked")})
    groups = [*by, "part", "block"]
    left = asked.select(*dict.fromkeys([*anchors.columns, *groups])).groupBy(*groups)
    return left.cogroup(met.select(*dict.fromkeys(["vec_id", "label", "vector", *groups])).groupBy(*groups)).applyInArrow(meet, schema)


def _first(rows: DataFrame, by: list[str], k: int) -> DataFrame:
    """The best ``k`` rows of each group, numbered in ``rank``."""
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "vec_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, k: int = 10, least: int = 30, most: int = 90) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for each row of ``vectors``
    (vec_id, label, embedding) where ``anchors`` holds.

    An anchor's positives are the first ``positives`` other rows of its label. For each of them, the first ``k`` rows of
    another label follow whose score is ``least`` to ``most`` percent of the positive's. Higher scores come
    first, ties by smaller vec_id. Fewer rows are returned if there are no more. Rows with a null id, label, vector or component
    or a component that is not finite take no part. Vectors only meet those of their own length. Of rows that repeat a
    vec_id the least by label and vector counts. Components beyond 2^53 count as 2^53, scores beyond a long as the nearest long.
    """
    rows = saved(whole_vectors(vectors.select("vec_id", "label", "embedding")), "whole-vectors")
    asked = saved(rows.join(vectors.where(anchors).select("vec_id"), "vec_id", "left_semi"), "anchors")

    def nearest(anchor: dict, scores: np.ndarray, labels: np.ndarray, ids: np.ndarray) -> list[tuple]:
        best = _best(scores, np.flatnonzero(ids != anchor["vec_id"]), positives)
        return [(anchor["vec_id"], ids[i], scores[i]) for i in best]

    near = _first(_in_blocks(asked, rows, ["label"], nearest, "anchor_id long, vec_id long, score long"), ["anchor_id"], positives)
    percent = F.col("score").cast("decimal(20, 0)")
    low, high = F.ceil(percent * least / 100).cast("long"), F.floor(percent * most / 100).cast("long")
    windows = saved(near.select("anchor_id", "vec_id", "score", low.alias("low"), high.alias("high")).where("low <= high"), "negative-windows")
    limits = windows.groupBy("anchor_id").agg(F.sort_array(F.collect_set("high")).alias("limits"), F.min("low").alias("low"))

    def by_slot(anchor: dict, scores: np.ndarray, labels: np.ndarray, ids: np.ndarray) -> list[tuple]:
        inside = np.flatnonzero((labels != anchor["label"]) & (scores >= anchor["low"]) & (scores <= anchor["limits"][-1]))
        slots = np.searchsorted(anchor["limits"], scores[inside])  # slot i ends at limit i
        return [(anchor["vec_id"], anchor["limits"][s], ids[i], scores[i]) for s in np.unique(slots) for i in _best(scores, inside[slots == s], k)]

    asked = asked.join(limits.withColumnRenamed("anchor_id", "vec_id"), "vec_id")
    kept = _first(_in_blocks(asked, rows, [], by_slot, "anchor_id long, slot long, vec_id long, score long"), ["anchor_id", "slot"], k)
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("slot")).alias("slot"), F.col("rank"), "vec_id", "score")))
    slots = kept.groupBy("anchor_id").agg(ranked.alias("kept"))  # from the highest slot to the lowest, k of each at most
    below = F.slice(F.filter("kept", lambda x: -x["slot"] <= F.col("high")), 1, k)
    found = windows.withColumnRenamed("vec_id", "positive_id").withColumnRenamed("score", "positive_score").join(slots, "anchor_id")
    found = found.select("anchor_id", "positive_id", "positive_score", F.posexplode(F.filter(below, lambda x: x["score"] >= F.col("low"))).alias("place", "x"))
    return found.select(
        "anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), F.col("x.vec_id").alias("negative_id"), "positive_score", F.col("x.score").alias("negative_score")
    )
