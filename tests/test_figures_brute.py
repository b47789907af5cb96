"""Figure data against direct numpy computations: kernel density, quadratic trend, draw vectors."""

from __future__ import annotations

import math

import numpy as np
from helpers import duck

from tallyho.operators.draws import gaussian_density
from tallyho.plans import posterior

AREA_DRAWS = r"""
SELECT l.label AS area, k.chain, k.iteration, k.value
FROM (SELECT DISTINCT * FROM posterior_draws WHERE iteration > 10000 AND (iteration - 10000) % 50 = 0) k
JOIN (SELECT DISTINCT run_id, dimension, idx, label FROM model_levels) l
  ON l.run_id = k.run_id AND l.dimension = 'area'
 AND l.idx = CAST(regexp_extract(k.parameter, '^N_i\[([0-9]+)\]$', 1) AS INTEGER)
WHERE regexp_full_match(k.parameter, 'N_i\[[0-9]+\]')
"""


def test_draw_density(spark, sf001):
    got = posterior.draw_density(spark, sf001).toPandas()
    draws = duck(sf001).execute(AREA_DRAWS).df()
    for area in sorted(draws.area.unique())[:5]:
        v = draws[draws.area == area].value.to_numpy()
        n = len(v)
        sd = v.std(ddof=1)
        iqr = np.quantile(v, 0.75) - np.quantile(v, 0.25)
        h = 0.9 * min(sd, iqr / 1.34) * n ** -0.2
        if h == 0:
            h = 0.9 * sd * n ** -0.2 or 1.0
        x = np.linspace(v.min() - 3 * h, v.max() + 3 * h, 512)
        dens = np.exp(-0.5 * ((x[:, None] - v[None, :]) / h) ** 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
        g = got[got.area == area].sort_values("point")
        assert list(g.point) == list(range(1, 513))
        np.testing.assert_allclose(g.x.to_numpy(), x, rtol=1e-9)
        np.testing.assert_allclose(g.density.to_numpy(), dens, rtol=1e-7, atol=1e-300)
        assert abs(np.trapezoid(g.density.to_numpy(), g.x.to_numpy()) - 1) < 0.01


def test_human_pop_trend(spark, sf001):
    got = posterior.human_pop_trend(spark, sf001).toPandas()
    x, y = got.x.to_numpy(), got.y.to_numpy()
    design = np.column_stack([np.ones_like(x), x, x * x])
    coef, *_ = np.linalg.lstsq(design, y, rcond=None)
    fitted = design @ coef
    s2 = ((y - fitted) ** 2).sum() / (len(x) - 3)
    cov = np.linalg.inv(design.T @ design)
    se = np.sqrt(s2 * np.einsum("ij,jk,ik->i", design, cov, design))
    np.testing.assert_allclose(got.fitted.to_numpy(), fitted, rtol=1e-6)
    np.testing.assert_allclose(got.se.to_numpy(), se, rtol=1e-4)


def test_draws_by_area(spark, sf001):
    got = posterior.draws_by_area(spark, sf001).toPandas().set_index("area")
    draws = duck(sf001).execute(AREA_DRAWS).df().sort_values(["area", "chain", "iteration"])
    for area, grp in draws.groupby("area"):
        assert list(got.loc[area, "values"]) == list(grp.value)
        assert got.loc[area, "draws"] == len(grp)


def test_density_with_a_far_value(spark):
    """Grid points far from every value have density 0, and each point still gets a row."""
    rows = [(1, float(v)) for v in range(200)] + [(1, 1e6), (2, 5.0)]
    got = gaussian_density(spark.createDataFrame(rows, "k int, v double"), ["k"], "v").toPandas()
    assert got.groupby("k")["point"].nunique().to_dict() == {1: 512, 2: 512}
    own = got[got.k == 1].sort_values("point")
    values = np.array([v for k, v in rows if k == 1])
    q1, q3 = np.quantile(values, [0.25, 0.75])
    h = 0.9 * min(values.std(ddof=1), (q3 - q1) / 1.34) * len(values) ** -0.2
    want = np.exp(-0.5 * ((own.x.to_numpy()[:, None] - values) / h) ** 2).sum(axis=1) / (len(values) * h * np.sqrt(2 * np.pi))
    np.testing.assert_allclose(own.density.to_numpy(), want, rtol=1e-7, atol=1e-300)
    assert (own.density == 0).any()
