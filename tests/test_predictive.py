"""Predictive tails and mixed abundance distributions against direct sums."""

from __future__ import annotations

import math

import numpy as np
from helpers import duck

from tallyho.operators import predictive
from tallyho.operators.model import log_factorials
from tallyho.plans import model
from tallyho.sources.lookups import standardized_population


def binomial(n: int, p: float) -> np.ndarray:
    k = np.arange(n + 1)
    logs = np.array([math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) for i in k])
    return np.exp(logs + k * math.log(p) + (n - k) * math.log1p(-p))


def test_tails_equal_direct_sums():
    cases = [(n, k, x) for n in (0, 1, 7, 300, 40_000) for x in (-12.0, -3.0, 0.0, 1.5, 9.0) for k in (0, 1, 7, n // 20, n // 2, round(n / (1 + math.exp(-x))), n - 1, n, n + 3) if k >= 0]
    at_most, at_least = predictive.binomial_tails(*np.array(cases, float).T)
    for (n, k, x), low, high in zip(cases, at_most, at_least):
        mass = binomial(n, 1 / (1 + math.exp(-x)))
        assert abs(low - mass[: k + 1].sum()) < 1e-8 and abs(high - mass[k:].sum()) < 1e-8, (n, k, x, low, high)
        assert low + high >= 1 - 1e-12


def test_mixture_equals_full_support():
    lam, seen = np.array([30.0, 55.0, 400.0]), np.array([12.0, 3.0, 0.0])
    p = np.array([[0.3, 0.1, 0.01], [0.2, 0.05, 0.3], [0.02, 0.01, 0.001]])
    start, total = predictive.mixed_abundance(lam, np.log1p(-p).sum(axis=1), seen)
    expected = np.zeros(2000)
    for rate, own in zip(lam, p):
        logs = np.full(2000, -np.inf)
        for n in range(12, 2000):
            logs[n] = n * math.log(rate) - math.lgamma(n + 1) + sum(math.lgamma(n + 1) - math.lgamma(n - k + 1) + (n - k) * math.log1p(-q) for k, q in zip(seen, own))
        w = np.exp(logs - logs.max())
        expected += w / w.sum()
    found = np.zeros(2000)
    found[start : start + len(total)] = total
    np.testing.assert_allclose(found, expected, atol=1e-12)


def test_further_draws_need_no_further_factorials(monkeypatch):
    worked_out = []

    def counted(n):
        worked_out.append(np.size(n))
        return log_factorials(n)

    monkeypatch.setattr(predictive, "log_factorials", counted)
    needed = []
    for draws in (2, 500):
        worked_out.clear()
        predictive.mixed_abundance(np.linspace(4_000.0, 5_000.0, draws), np.full(draws, -0.1), np.array([40.0, 7.0]))
        needed.append(sum(worked_out))
    assert needed[0] == needed[1]


def test_count_check_on_tables(spark, odd):
    tails = model.predictive_count_check(spark, odd).toPandas()
    expected = model.expected_cell_counts(spark, odd).toPandas()
    assert len(tails) == len(expected) and not tails.duplicated(["run_id", "area", "provider"]).any()
    both = tails.merge(expected, on=["run_id", "area", "provider"]).dropna()
    assert (both.observed_x == both.observed_y).all() and (both.at_most + both.at_least >= 1 - 1e-9).all()
    assert (both.at_most[both.residual > 3 * np.sqrt(both.expected + 1)] > 0.5).all()


def test_abundance_over_draws_is_wider_than_at_the_means(spark, sf0001):
    mixed = model.area_abundance_over_draws(spark, sf0001).toPandas()
    plugged = model.conditional_area_abundance(spark, sf0001).toPandas()
    both = mixed.merge(plugged, on=["run_id", "area"])
    assert len(both) == len(mixed) == len(plugged)
    assert (both.lower95_x <= both.mean_n_x).all() and (both.mean_n_x <= both.upper95_x).all()
    assert both.sd_n_x.median() > both.sd_n_y.median()


def test_fit_criteria_equal_direct_sums(spark, sf0001):
    """From each cell's log-likelihood in every draw, computed here with numpy."""
    con = duck(sf0001)
    draws = con.execute("SELECT DISTINCT * FROM posterior_draws WHERE iteration > 10000 AND (iteration - 10000) % 50 = 0").df()
    wide = draws.pivot(index=["run_id", "chain", "iteration"], columns="parameter", values="value")
    levels = con.execute("SELECT DISTINCT * FROM model_levels").df()
    counts = con.execute("SELECT postcode_area AS area, provider, count(*) AS n FROM dog_register GROUP BY ALL").df().set_index(["area", "provider"]).n
    z = standardized_population(spark, sf0001).toPandas().set_index("area").z
    for row in model.model_fit_criteria(spark, sf0001).collect():
        own, lv = wide.loc[row.run_id], levels[levels.run_id == row.run_id]
        areas, providers = (lv[lv.dimension == d].set_index("idx").label for d in ("area", "provider"))
        terms = []
        for i, area in areas.items():
            if not math.isfinite(z.get(area, math.nan)):
                continue
            for j, provider in providers.items():
                n, size = int(counts.get((area, provider), 0)), own[f"N_i[{i}]"].to_numpy()
                p = 1 / (1 + np.exp(-(own[f"alpha[{j}]"] + own[f"beta[{j}]"] * z[area]).to_numpy()))
                choose = [math.lgamma(s + 1) - math.lgamma(n + 1) - math.lgamma(s - n + 1) if s >= n else -math.inf for s in size]
                terms.append(choose + n * np.log(p) + (size - n) * np.log1p(-p))
        terms = np.array(terms)
        top = terms.max(axis=1)
        lppd = (np.log(np.exp(terms - top[:, None]).mean(axis=1)) + top).sum()
        deviance = own["deviance"]
        pd = (deviance.groupby("chain").var() / 2).mean()
        assert row.draws == len(own)
        np.testing.assert_allclose([row.lppd, row.pd, row.dic], [lppd, pd, deviance.mean() + pd], rtol=1e-8)
        if np.isfinite(terms).all():
            spread = terms.var(axis=1, ddof=1).sum()
            np.testing.assert_allclose([row.p_waic, row.waic], [spread, -2 * (lppd - spread)], rtol=1e-8)
        else:
            assert row.p_waic is None and row.waic is None
