"""Chain autocorrelation against plain sums and series of known dependence."""

from __future__ import annotations

import math

import numpy as np
import pytest
from helpers import duck

from tallyho.operators import chains
from tallyho.plans import posterior


def plain(series: list[np.ndarray]) -> tuple[float, float]:
    k = len(series[0])
    g = [np.mean([sum((x - x.mean())[: k - t] * (x - x.mean())[t:]) / k for x in series]) for t in range(k)]
    total = 0.0
    for u in range(k // 2):
        pair = (g[2 * u] + g[2 * u + 1]) / g[0]
        if pair <= 0:
            break
        total += pair
    return g[1] / g[0], max(1.0, 2 * total - 1)


def test_known_dependence():
    """A series that keeps 80% of each deviation needs (1 + 0.8) / (1 - 0.8) = 9 draws for an independent one."""
    rng = np.random.default_rng(1)
    series = []
    for _ in range(3):
        x = np.zeros(200_000)
        noise = rng.normal(size=len(x))
        for i in range(1, len(x)):
            x[i] = 0.8 * x[i - 1] + noise[i]
        series.append(x)
    lag1, tau = chains.integrated_time(series)
    assert abs(lag1 - 0.8) < 0.01 and abs(tau - 9) < 0.5


def test_odd_chains():
    x = np.arange(5.0)
    assert chains.integrated_time([x, x[:4]]) is None and chains.integrated_time([x[:1]]) is None
    assert chains.integrated_time([np.ones(4), np.ones(4)]) is None
    assert chains.integrated_time([np.ones(5), x]) == pytest.approx(plain([np.ones(5), x]))


def test_job_equals_plain_sums(spark, sf0001):
    rows = posterior.chain_autocorrelation(spark, sf0001).collect()
    draws = duck(sf0001).execute("SELECT DISTINCT * FROM posterior_draws WHERE iteration > 10000 AND (iteration - 10000) % 50 = 0 ORDER BY iteration").df()
    groups = dict(list(draws.groupby(["run_id", "parameter"])))
    assert len(rows) == len(groups)
    for row in rows:
        own = groups[row.run_id, row.parameter]
        series = [g.value.to_numpy() for _, g in own.groupby("chain")]
        if any((s != s[0]).any() for s in series):
            assert (row.lag1, row.tau) == pytest.approx(plain(series), abs=1e-9)
            assert row.ess == pytest.approx(len(own) / row.tau) and row.thin == math.ceil(row.tau)
        else:
            assert row.tau is None
