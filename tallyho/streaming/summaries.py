"""Summaries of sampler draws kept up to date while a run goes on.

The stored state of a parameter is its number of draws, mean, sum of squared deviations and a
quantile sketch. All of them can be merged, so a batch of new draws is summarised by itself and
joined with the last state; earlier draws are never read again. Every batch writes a
new state and then a mark, and a batch that is already marked is skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.operators.draws import BURNIN, retained
from tallyho.session import checkpoint_root, fresh_dir
from tallyho.sources.tables import read_table
from tallyho.streaming.feed import write_batch

# Values that a sketch keeps at its top level; quantiles are off by about 0.1% of the draws.
SKETCH_SIZE = 4096
BATCH_ITERATIONS = 1000
QUANTILES = {"q025": 0.025, "q50": 0.5, "q975": 0.975}

_KEYS = ["run_id", "parameter"]


def summary_state(draws: DataFrame) -> DataFrame:
    """(run_id, parameter, n, mean, m2, sketch) of draws, chains pooled."""
    return draws.groupBy(*_KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("mean"),
        (F.var_pop("value") * F.count(F.lit(1))).alias("m2"),
        F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"),
    )


def merged_state(left: DataFrame, right: DataFrame) -> DataFrame:
    """The state of all draws behind two states."""
    a, b = F.col("a.n"), F.col("b.n")
    gap = F.col("b.mean") - F.col("a.mean")
    both = left.alias("a").join(right.alias("b"), _KEYS, "full")

    def either(name: str, merged: Column) -> Column:
        return F.when(a.isNull(), F.col(f"b.{name}")).when(b.isNull(), F.col(f"a.{name}")).otherwise(merged).alias(name)

    return both.select(
        *_KEYS,
        either("n", a + b),
        either("mean", F.col("a.mean") + gap * b / (a + b)),
        either("m2", F.col("a.m2") + F.col("b.m2") + gap * gap * a * b / (a + b)),
        either("sketch", F.kll_sketch_merge_double("a.sketch", "b.sketch")),
    )


class SummaryStore:
    """States under ``folder``, one a batch; the last marked one counts."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder.rstrip("/")

    def last(self) -> tuple[int, str] | None:
        """The last batch applied and its folder."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}-commits")
        if not path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path):
            return None
        found = self.spark.read.parquet(f"{self.folder}-commits").agg(F.max(F.struct("batch_id", "attempt")).alias("last")).first().last
        return found and (found.batch_id, f"{self.folder}/batch_id={found.batch_id}/attempt={found.attempt}")

    def apply(self, draws: DataFrame, batch: int) -> None:
        """Add the draws of ``batch``; nothing happens if it, or a later one, was added before."""
        before = self.last()
        if before and before[0] >= batch:
            return
        state = summary_state(draws)
        if before:
            state = merged_state(self.spark.read.parquet(before[1]), state)
        write_batch(state, self.folder, batch)

    def summary(self) -> DataFrame:
        """(run_id, parameter, n, mean, sd, and one column a quantile) after the last batch."""
        last = self.last()
        if last is None:
            raise ValueError(f"no batch has been added to {self.folder}")
        sd = F.when(F.col("n") > 1, F.sqrt(F.col("m2") / (F.col("n") - 1)))
        quantiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias(name) for name, p in QUANTILES.items()]
        return self.spark.read.parquet(last[1]).select(*_KEYS, "n", "mean", sd.alias("sd"), *quantiles)


def incremental_posterior_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None, step: int = BATCH_ITERATIONS) -> DataFrame:
    """The summary of every parameter, updated once for each ``step`` further iterations that a run has saved."""
    checkpoint_root(spark)
    store = SummaryStore(spark, out_dir or fresh_dir(spark, "posterior-state"))
    draws = read_table(spark, data_dir, "posterior_draws")
    latest = draws.agg(F.max("iteration")).first()[0] or BURNIN
    for batch in range(1, max(-(-(latest - BURNIN) // step), 1) + 1):
        until = BURNIN + batch * step
        store.apply(retained(draws.where((F.col("iteration") > until - step) & (F.col("iteration") <= until))), batch)
    return store.summary()
