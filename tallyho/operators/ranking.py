"""Exact order statistics without holding a group in one task.

``group_positions`` numbers the rows of each group in order with a global range
sort: rows are range-partitioned on (group keys, order), each partition is
sorted, and a row's position is its index inside the partition plus the rows of
its group in earlier partitions. Only one small table of (partition, group)
spans is aggregated; no group is gathered in a single task, so a group larger
than any executor still ranks. Exact quantiles, highest-density intervals and
order cut-offs are built on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyho.session import checkpoint_root, shuffle_partitions

_LOCAL_BITS = 33
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1


def group_positions(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    pos: str = "pos",
    size: str = "group_rows",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``pos``, the 1-based position of each row in its group sorted by ``order``,
    and ``size``, the group's row count. Rows tied in ``order`` get distinct
    positions in arbitrary order. Group keys must be non-null (rows are matched
    back to their spans with an equi-join on them).

    The numbered rows are checkpointed: both branches below must see the same
    partition boundaries, which Spark samples anew each time it sorts."""
    spark = df.sparkSession
    checkpoint_root(spark)
    p = partitions or shuffle_partitions(spark)
    ordered = df.repartitionByRange(p, *[F.col(c) for c in keys + order]).sortWithinPartitions(*(keys + order))
    mid = F.monotonically_increasing_id()
    tagged = ordered.withColumn("__mid", mid).select(
        "*",
        F.shiftright(F.col("__mid"), _LOCAL_BITS).alias("__part"),
        F.col("__mid").bitwiseAND(F.lit(_LOCAL_MASK)).alias("__local"),
    ).drop("__mid").checkpoint()
    spans = tagged.groupBy("__part", *keys).agg(
        F.min("__local").alias("__first"), F.count(F.lit(1)).alias("__n")
    )
    by_group = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    before = by_group.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(
        "__part",
        *keys,
        "__first",
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"),
        F.sum("__n").over(by_group).alias(size),
    )
    return (
        tagged.join(spans, ["__part", *keys])
        .withColumn(pos, F.col("__before") + F.col("__local") - F.col("__first") + F.lit(1))
        .drop("__part", "__local", "__first", "__before")
    )


def exact_quantiles(
    df: DataFrame,
    keys: list[str],
    value: str,
    probs: dict[str, float],
    n: str = "n",
    tiebreak: tuple[str, ...] = (),
) -> DataFrame:
    """One row per group: its row count ``n`` and, for each ``name: p`` in
    ``probs``, the linearly interpolated quantile at position ``1 + p (n - 1)``
    of the sorted values (R's type 7). ``tiebreak`` columns, unique within a
    group, extend the sort key so that many equal values still spread over
    range partitions."""
    ranked = group_positions(df.select(*keys, value, *tiebreak), keys, [value, *tiebreak])
    pos, size = F.col("pos"), F.col("group_rows")
    aggs = [F.max(size).alias(n)]
    for name, p in probs.items():
        h = F.lit(1.0) + F.lit(float(p)) * (size - F.lit(1))
        lo = F.floor(h)
        aggs.append(F.max(F.when(pos == lo, F.col(value))).alias(f"__{name}_lo"))
        aggs.append(F.max(F.when(pos == lo + 1, F.col(value))).alias(f"__{name}_hi"))
    grouped = ranked.groupBy(*keys).agg(*aggs)
    out = [F.col(k) for k in keys] + [F.col(n)]
    for name, p in probs.items():
        h = F.lit(1.0) + F.lit(float(p)) * (F.col(n) - F.lit(1))
        frac = h - F.floor(h)
        lo_v = F.col(f"__{name}_lo")
        hi_v = F.coalesce(F.col(f"__{name}_hi"), lo_v)
        out.append(F.when(frac == 0, lo_v).otherwise(lo_v + frac * (hi_v - lo_v)).alias(name))
    return grouped.select(*out)


def hpd_interval(
    df: DataFrame,
    keys: list[str],
    value: str,
    prob: float = 0.95,
    lower: str = "lower",
    upper: str = "upper",
    tiebreak: tuple[str, ...] = (),
) -> DataFrame:
    """Shortest interval holding ``prob`` of each group's values (groups of two or more).

    For the n sorted values x1..xn, gap = max(1, min(n - 1, round(prob n))) with
    halves to even; the interval is (xk, xk+gap) for the smallest k of least
    width. Pairs are found with an equi-join on (group, position + gap).
    ``tiebreak`` is as for ``exact_quantiles``.
    """
    ranked = group_positions(df.select(*keys, value, *tiebreak), keys, [value, *tiebreak])
    gap = F.greatest(F.lit(1), F.least(F.col("group_rows") - 1, F.bround(F.lit(float(prob)) * F.col("group_rows"), 0).cast("long")))
    starts = ranked.select(*keys, F.col("pos").alias("__k"), (F.col("pos") + gap).alias("__target"), F.col(value).alias("__lo"))
    ends = ranked.select(*keys, F.col("pos").alias("__target"), F.col(value).alias("__hi"))
    pairs = starts.join(ends, [*keys, "__target"])
    best = pairs.groupBy(*keys).agg(
        F.min(F.struct((F.col("__hi") - F.col("__lo")).alias("w"), F.col("__k").alias("k"), "__lo", "__hi")).alias("__b")
    )
    return best.select(*keys, F.col("__b.__lo").alias(lower), F.col("__b.__hi").alias(upper))


def keep_first_rows(df: DataFrame, order: list[str], keep: int, total: int | None = None) -> DataFrame:
    """The first ``keep`` rows of ``df`` by ``order`` (a unique order), as a filter.

    The cut-off is the order value at position ``keep``, found with
    ``group_positions`` over the narrow order columns; rows are then kept by a
    plain comparison, so no top-k is gathered anywhere.
    """
    if keep <= 0:
        return df.where(F.lit(False))
    total_rows = df.count() if total is None else total
    if keep >= total_rows:
        return df
    ranked = group_positions(df.select(*order), [], order)
    cut = ranked.where(F.col("pos") == keep).select(*order).collect()[0]
    bound = F.struct(*[F.lit(cut[c]).alias(c) for c in order])
    return df.where(F.struct(*[F.col(c) for c in order]) <= bound)


def group_cumulative_sum(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    weight: str,
    out: str = "cum_weight",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``, the running sum of ``weight`` within each group in ``order``
    (current row included; group keys non-null), again by a global range sort: a running window over
    (range partition, group) is bounded by the partition size, and the weight of
    the group in earlier partitions is added from a small table of spans."""
    spark = df.sparkSession
    checkpoint_root(spark)
    p = partitions or shuffle_partitions(spark)
    ordered = df.repartitionByRange(p, *[F.col(c) for c in keys + order])
    tagged = ordered.withColumn("__part", F.spark_partition_id())
    local = Window.partitionBy("__part", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    tagged = tagged.withColumn("__local", F.sum(weight).over(local)).checkpoint()
    spans = tagged.groupBy("__part", *keys).agg(F.sum(weight).alias("__w"))
    by_group = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    before = by_group.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select("__part", *keys, F.coalesce(F.sum("__w").over(before), F.lit(0.0)).alias("__before"))
    return (
        tagged.join(spans, ["__part", *keys])
        .withColumn(out, F.col("__before") + F.col("__local"))
        .drop("__part", "__local", "__before")
    )
