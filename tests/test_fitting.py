"""The fitted abundance model against direct sums, numerical slopes and effects that made-up counts were drawn from."""

from __future__ import annotations

import math

import numpy as np

from tallyho.operators import fitting
from tallyho.plans import model
from tallyho.schemas import REGISTER_SCHEMA


def made_up_counts(areas: int, providers: int):
    """Counts drawn from known effects, made up for the test."""
    rng = np.random.default_rng(11)
    z, alpha, beta = rng.normal(size=areas), rng.normal(-0.5, 0.8, providers), rng.normal(0, 0.3, providers)
    dogs = rng.poisson(np.exp(rng.normal(0, 1.8, areas)))
    counts = rng.binomial(dogs[:, None], 1 / (1 + np.exp(-(alpha + np.outer(z, beta)))))
    return z, alpha, beta, dogs, counts


def test_moments_equal_full_sums():
    for rate, odds, seen in [(3.0, [-1.0, 0.5], [4, 11]), (0.0, [-3.0, -2.0, 1.0], [0, 0, 0]), (6.5, [-4.0, -5.0], [9, 2])]:
        n = np.arange(max(seen), 4000)
        logs = [k * rate - math.lgamma(k + 1) for k in n]
        for x, s in zip(odds, seen):
            logs = [w + math.lgamma(k + 1) - math.lgamma(k - s + 1) - (k * math.log1p(math.exp(x))) for w, k in zip(logs, n)]
        highest = max(logs)
        weights = np.exp(np.array(logs) - highest)
        mean = weights @ n / weights.sum()
        got = fitting.abundance_moments(rate, -np.logaddexp(0, odds).sum(), np.array(seen, float))
        assert np.allclose(got, [highest + np.log(weights.sum()), mean, weights @ (n - mean) ** 2 / weights.sum()], rtol=1e-8)


def test_slopes_and_curvature_are_those_of_the_likelihood():
    effects, seen = np.array([-0.7, 0.2, -1.5, 0.3, -0.1, 0.2]), np.array([7.0, 12.0, 3.0])

    def sums(x: np.ndarray) -> np.ndarray:
        return fitting._sums(fitting.Fit(["a", "b", "c"], x), 0.8, seen)

    here = sums(effects)
    for i, step in enumerate(np.eye(6) * 1e-4):
        up, down = sums(effects + step), sums(effects - step)
        assert math.isclose((up[0] - down[0]) / 2e-4, here[4 + i], abs_tol=1e-5)
        assert np.allclose((down[4:10] - up[4:10]) / 2e-4, here[10:46].reshape(6, 6)[i], atol=1e-4)


def test_fit_recovers_known_effects(spark):
    z, alpha, beta, dogs, counts = made_up_counts(150, 6)
    rows = [("all", f"A{i}", float(x), [(f"P{j}", int(n)) for j, n in enumerate(own)]) for i, (x, own) in enumerate(zip(z, counts))]
    rows.append(("all", "unknown population", None, rows[0][3]))
    cells = spark.createDataFrame(rows, "fit string, area string, z double, cells array<struct<provider: string, n: long>>")
    areas, fits = fitting.fit_abundance(cells)
    fit, found = fits["all"], areas.toPandas()
    errors = np.sqrt(np.diag(fit.covariance))
    assert errors.max() < 0.25 and (np.abs(fit.effects - [*alpha, *beta]) < 4 * errors).all()
    assert len(found) == 150 and abs(found["dogs"].sum() / dogs.sum() - 1) < 0.05
    for climb in fit.log_likelihoods:
        assert all(later >= before - 1e-6 for before, later in zip(climb, climb[1:]))


def test_influence_keeps_areas_and_counts(spark, scratch):
    _, _, _, _, counts = made_up_counts(12, 3)
    counts[0] = [0, 0, 4]  # only the last provider lists dogs here
    places = [(f"A{i}", f"S{j}") for i, own in enumerate(counts) for j, n in enumerate(own) for _ in range(n)]
    odd = [("no such area", "S0"), (None, "S1"), ("A1", None)]
    register = [(i, p, None, None, None, a, None, None, None, None, None) for i, (a, p) in enumerate(places + odd)]
    spark.createDataFrame(register, REGISTER_SCHEMA).write.parquet(f"{scratch}/dog_register.parquet")
    people = [(f"A{i}", str(100_000 + 7_000 * i)) for i in range(12)]
    spark.createDataFrame(people, "area_label string, human_population_2011 string").write.parquet(f"{scratch}/area_population.parquet")
    got = {r.left_out: r for r in model.provider_influence(spark, scratch).collect()}
    assert set(got) == {"none", "S0", "S1", "S2"}
    assert got["none"].records == counts.sum() and got["none"].change == 0
    for j in range(3):
        own = got[f"S{j}"]
        assert own.records == counts.sum() - counts[:, j].sum()
        assert math.isclose(own.change, own.total_dogs / got["none"].total_dogs - 1)
    fitted = {(r.parameter, r.label): r.estimate for r in model.fit_abundance_model(spark, scratch).collect()}
    assert math.isclose(fitted["N_total", None], got["none"].total_dogs, rel_tol=1e-6)
    assert all(fitted["N_i", f"A{i}"] >= own.max() for i, own in enumerate(counts) if own.max())


def test_no_register_rows_give_no_fit(spark, scratch):
    spark.createDataFrame([], REGISTER_SCHEMA).write.parquet(f"{scratch}/dog_register.parquet")
    spark.createDataFrame([("A", "5")], "area_label string, human_population_2011 string").write.parquet(f"{scratch}/area_population.parquet")
    assert model.provider_influence(spark, scratch).count() == 0
    assert model.fit_abundance_model(spark, scratch).count() == 0
