"""The abundance distribution of every area against a numpy computation."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from tallyho.operators import model as M
from tallyho.operators.draws import levels, retained
from tallyho.plans import model as jobs
from tallyho.sources.lookups import standardized_population
from tallyho.sources.tables import read_table


def test_matches_full_support(spark, sf001):
    got = jobs.conditional_area_abundance(spark, sf001).toPandas().set_index("area")
    kept = retained(read_table(spark, sf001, "posterior_draws"))
    lv = levels(read_table(spark, sf001, "model_levels"))
    lam = M.area_values(kept, lv).groupBy("area").agg(F.avg("lam").alias("lam")).toPandas().set_index("area")["lam"]
    eff = M.provider_values(kept, lv).groupBy("provider").agg(F.avg("alpha").alias("a"), F.avg("beta").alias("b")).toPandas()
    z = standardized_population(spark, sf001).toPandas().set_index("area")["z"]
    cells = M.model_cells(lv, jobs.register_counts(spark, sf001), standardized_population(spark, sf001)).toPandas()
    cells = cells[cells.z.notna() & cells.area.isin(lam.index)]
    assert set(cells.area) == set(got.index)
    most = max(max(c["n"] for c in row) for row in cells.cells) + lam.max() + 10 * math.sqrt(lam.max())
    table = np.array([math.lgamma(v + 1.0) for v in range(int(most) + 2)])

    def _log_factorial(x: np.ndarray) -> np.ndarray:
        return table[x.astype(int)]

    for row in cells.itertuples():
        n = np.array([c["n"] for c in row.cells], dtype=float)
        e = eff.set_index("provider").loc[[c["provider"] for c in row.cells]]
        eta = e.a.values + e.b.values * z[row.area]
        lnp, ln1p = -np.log1p(np.exp(-eta)), -np.log1p(np.exp(eta))
        m = int(n.max())
        big = m + math.floor(lam[row.area] + 10 * math.sqrt(lam[row.area]))
        support = np.arange(m, big + 1, dtype=float)
        lw = support * math.log(lam[row.area]) - lam[row.area] - _log_factorial(support)
        for nj, a, b in zip(n, lnp, ln1p):
            lw += _log_factorial(support) - math.lgamma(nj + 1) - _log_factorial(support - nj) + nj * a + (support - nj) * b
        w = np.exp(lw - lw.max())
        w /= w.sum()
        mean = (w * support).sum()
        sd = math.sqrt((w * (support - mean) ** 2).sum())
        cum = np.cumsum(w)
        r = got.loc[row.area]
        assert math.isclose(r.mean_n, mean, rel_tol=1e-9)
        assert math.isclose(r.sd_n, sd, rel_tol=1e-6)
        assert r.lower95 == support[np.argmax(cum >= 0.025)]
        assert r.upper95 == support[np.argmax(cum >= 0.975)]
        assert math.isclose(r.tail_weight, w[-1], rel_tol=1e-6, abs_tol=1e-300)
