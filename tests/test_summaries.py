"""The summary kept up to date batch by batch against one over all draws."""

from __future__ import annotations

import math

import pytest
from helpers import duck
from pyspark.sql import functions as F

from tallyho.operators.draws import retained
from tallyho.streaming import summaries

DRAWS = "SELECT DISTINCT * FROM posterior_draws WHERE iteration > 10000 AND (iteration - 10000) % 50 = 0"


def check(rows: list, draws) -> None:
    groups = {k: g.value.sort_values().to_numpy() for k, g in draws.groupby(["run_id", "parameter"])}
    assert {(r.run_id, r.parameter) for r in rows} == set(groups) and len(rows) == len(groups)
    for row in rows:
        own = groups[row.run_id, row.parameter]
        n = len(own)
        assert row.n == n and row["mean"] == pytest.approx(own.mean())
        assert row.sd == (pytest.approx(own.std(ddof=1), abs=1e-9) if n > 1 else None)
        for name, p in summaries.QUANTILES.items():
            low, high = (min(max(r, 1), n) - 1 for r in (math.floor(p * n - 0.01 * n), math.ceil(p * n + 0.01 * n)))
            assert own[low] <= row[name] <= own[high]


def test_batches_equal_one_pass(spark, sf001, scratch):
    """With many batches, after a stop, and with batches that come twice."""
    draws = duck(sf001).execute(DRAWS).df()
    check(summaries.incremental_posterior_summary(spark, sf001).collect(), draws)
    store = summaries.SummaryStore(spark, f"{scratch}/state")
    kept = retained(spark.read.parquet(f"{sf001}/posterior_draws.parquet"))
    for batch, start in ((1, 10000), (2, 10100), (2, 10100), (1, 10000)):
        store.apply(kept.where((F.col("iteration") > start) & (F.col("iteration") <= start + 100)), batch)
    resumed = summaries.SummaryStore(spark, f"{scratch}/state")
    resumed.apply(kept.where(F.col("iteration") > 10200), 3)
    check(resumed.summary().collect(), draws)


def test_an_empty_store_has_no_summary(spark, scratch):
    with pytest.raises(ValueError):
        summaries.SummaryStore(spark, f"{scratch}/none").summary()
