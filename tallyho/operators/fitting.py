"""Fitting the abundance model to counts, without sampling.

Each area i holds N_i ~ Poisson(exp(u_i)) dogs, of which provider j lists
Binomial(N_i, inv_logit(alpha_j + beta_j z_i)). The effects u, alpha and beta have normal
priors around 0, whose standard deviations are estimated too, up to ``MAX_SD``.
A prior around u = 0 expects about one dog an area. Where areas hold thousands and the counts
say little about who goes unlisted, it draws the estimates down towards the dogs listed.

The unseen N_i are summed out. Newton's method then climbs the penalised likelihood of alpha
and beta, with each area's best u_i found inside its own task. A step needs sums over areas
only: the likelihood, its gradient and its curvature. Spark adds them up, and the driver
solves one small system in two numbers per provider. Between climbs the priors' spreads are
set from the effects and their uncertainty. Several fits, such as one without each
provider, share every pass over the areas.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.operators.model import log_factorials
from tallyho.session import fresh_dir, shuffle_partitions

MAX_SD = 2.0
_MIN_SD = 0.01
# A climb ends once a step promises to raise the log-likelihood by less than this.
_SETTLED = 1e-9
# Spreads are settled once they move by less than this share.
_SPREAD_SETTLED = 1e-3


@dataclass
class Fit:
    """One fit's providers, effects (alpha then beta of each provider) and prior spreads."""

    providers: list[str]
    effects: np.ndarray
    sd_area: float = MAX_SD
    sd_alpha: float = MAX_SD
    sd_beta: float = MAX_SD
    covariance: np.ndarray | None = None
    log_likelihoods: list[list[float]] = field(default_factory=list)

    def precision(self) -> np.ndarray:
        j = len(self.providers)
        return np.repeat([self.sd_alpha**-2, self.sd_beta**-2], j)


def abundance_moments(rate: float, missed: float, seen: np.ndarray) -> tuple[float, float, float]:
    """(log of the summed weights, mean, variance) of N given an area's counts.

    ``rate`` is u, ``missed`` the summed log-probabilities of going unlisted. Weights are
    log-concave in N, so all that matter lie around the mode, which bisection finds.
    """
    slope, top, k = rate + missed, float(seen.max()), len(seen)

    def rises(n: float) -> bool:  # whether N = n weighs more than n - 1
        return n <= top or slope + (k - 1) * np.log(n) > np.log(n - seen).sum()

    low, high = top, 2 * top + 2
    while rises(high):
        low, high = high, 2 * high
    while high - low > 1:
        middle = np.floor((low + high) / 2)
        low, high = (middle, high) if rises(middle) else (low, middle)
    mode = low
    bend = 1 / (mode + 1) + (seen / ((mode + 1) * (mode + 1 - seen))).sum()
    reach = np.ceil(12 / np.sqrt(bend)) + 40
    n = np.arange(max(top, mode - reach), mode + reach + 1)
    logs = n * slope + (k - 1) * log_factorials(n) - log_factorials(n[:, None] - seen).sum(axis=1)
    highest = logs.max()
    weights = np.exp(logs - highest)
    total = weights.sum()
    mean = float(weights @ n / total)
    return float(highest + np.log(total)), mean, float(weights @ (n - mean) ** 2 / total)


def area_rate(seen: np.ndarray, odds: np.ndarray, sd: float) -> tuple[float, float, float, float]:
    """(u, log of the summed weights, mean, variance) at the area's best u for given effects."""
    missed = -np.logaddexp(0, odds).sum()
    u = float(np.log((seen.sum() + 0.5) / np.exp(-np.logaddexp(0, -odds)).sum()))
    for _ in range(100):
        total, mean, variance = abundance_moments(u, missed, seen)
        slope, bend = mean - np.exp(u) - u / sd**2, np.exp(u) - variance + sd**-2
        step = np.clip(slope / max(bend, sd**-2), -2, 2)
        if abs(step) < 1e-10:
            break
        u += float(step)
    return u, total, mean, variance


def _sums(fit: Fit, z: float, seen: np.ndarray) -> np.ndarray:
    """What one area adds to its fit: log-likelihood, 1, u squared, variance of u, gradient, curvature,
    and how the effects' uncertainty carries over to u."""
    j = len(seen)
    odds = fit.effects[:j] + fit.effects[j:] * z
    u, total, mean, variance = area_rate(seen, odds, fit.sd_area)
    p = 1 / (1 + np.exp(-odds))
    bend = np.exp(u) - variance + fit.sd_area**-2
    value = total - np.exp(u) + seen @ odds - log_factorials(seen).sum() - u * u / (2 * fit.sd_area**2)
    slope = seen - mean * p
    both = np.concatenate([p, p * z])
    curve = -(variance + variance**2 / bend) * np.outer(both, both)
    own = mean * p * (1 - p)
    at = np.arange(j)
    curve[at, at] += own
    curve[at, at + j] += own * z
    curve[at + j, at] += own * z
    curve[at + j, at + j] += own * z * z
    pull = (variance / bend) ** 2 * np.outer(both, both)
    return np.concatenate([[value, 1, u * u, 1 / bend], slope, slope * z, curve.ravel(), pull.ravel()])


def _area_sums(fits: dict[str, Fit]):
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                if row["fit"] in fits:
                    own = _sums(fits[row["fit"]], row["z"], np.array(row["counts"], float))
                    sums[row["fit"]] = sums.get(row["fit"], 0) + own
        for name, total in sums.items():
            columns = [pa.repeat(pa.scalar(name), len(total)), pa.array(range(len(total)), pa.int32()), pa.array(total)]
            yield pa.RecordBatch.from_arrays(columns, names=["fit", "entry", "value"])

    return add_up


def _measure(areas: DataFrame, fits: dict[str, Fit]) -> dict[str, np.ndarray]:
    parts = areas.mapInArrow(_area_sums(fits), "fit string, entry int, value double")
    found = parts.groupBy("fit", "entry").agg(F.sum("value").alias("value")).toPandas()
    return {name: own.sort_values("entry")["value"].to_numpy() for name, own in found.groupby("fit")}


class _Climb:
    """One fit's way up: where it stands, the step it tries, and the spreads between climbs."""

    def __init__(self, fit: Fit):
        self.fit, self.best, self.moved, self.done = fit, None, np.full(3, np.inf), False
        fit.log_likelihoods.append([])

    def take(self, sums: np.ndarray) -> None:
        """Judge the effects just measured and choose the next ones."""
        fit, size = self.fit, len(self.fit.effects)
        prior = fit.precision()
        value = sums[0] - (prior * fit.effects**2).sum() / 2
        if self.best is not None and value < self.best - 1e-9 * abs(self.best):
            self.step = self.step / 4
            fit.effects = self.start + self.step
            return
        self.best, self.start = value, fit.effects
        fit.log_likelihoods[-1].append(value)
        slope = sums[4 : 4 + size] - prior * fit.effects
        curve, pull = sums[4 + size :].reshape(2, size, size)
        strengths, axes = np.linalg.eigh(curve + np.diag(prior))
        inverse = (axes / np.maximum(np.abs(strengths), prior.min() * 1e-3)) @ axes.T
        self.step = inverse @ slope
        if slope @ self.step > _SETTLED:
            self.step *= min(1, 2 / np.abs(self.step).max())
            fit.effects = self.start + self.step
            return
        fit.covariance = inverse
        self._spread(sums[1], sums[2], sums[3] + (inverse * pull).sum())

    def _spread(self, areas: float, squares: float, variance: float) -> None:
        """Set each prior's variance to the effects' squares over the number of effects that the counts settle."""
        fit, j = self.fit, len(self.fit.providers)
        effects, variances = (x.reshape(2, j).sum(axis=1) for x in (fit.effects**2, np.diag(fit.covariance)))
        old = np.array([fit.sd_area, fit.sd_alpha, fit.sd_beta])
        settled = np.array([areas, j, j]) - np.array([variance, *variances]) / old**2
        new = np.sqrt(np.array([squares, *effects]) / np.maximum(settled, 1e-9)).clip(_MIN_SD, MAX_SD)
        moved = np.log(new / old)
        # Moves that shrink evenly are taken at once, up to ten of them.
        kept = np.divide(moved, self.moved, out=np.zeros(3), where=self.moved != 0).clip(0, 0.9)
        self.moved, new = moved, (old * np.exp(moved / (1 - kept))).clip(_MIN_SD, MAX_SD)
        self.done = bool(np.abs(moved).max() < _SPREAD_SETTLED)
        if not self.done:
            fit.sd_area, fit.sd_alpha, fit.sd_beta = map(float, new)
            self.best = None
            fit.log_likelihoods.append([])


def fit_abundance(cells: DataFrame) -> tuple[DataFrame, dict[str, Fit]]:
    """Fit the model to ``cells`` (fit, area, z, cells), an area's ``cells`` being its (provider, n), sorted.

    All areas of a fit name the same providers; areas without z take no part. Returns
    (fit, area, z, u, dogs), dogs being the mean of N given the area's counts, and each fit's
    effects. Without any areas both are empty.
    """
    spark = cells.sparkSession
    rows = cells.where(F.col("z").isNotNull()).select(
        "fit", "area", "z", F.col("cells.provider").alias("providers"), F.col("cells.n").alias("counts")
    )
    path = fresh_dir(spark, "fit-areas")
    rows.repartition(shuffle_partitions(spark), "fit", "area").write.parquet(path)
    areas = spark.read.schema(rows.schema).parquet(path)
    listed = areas.select("fit", F.array_max("counts").alias("most"), F.explode(F.arrays_zip("providers", "counts")).alias("c"))
    totals = listed.groupBy("fit", "c.providers").agg(F.sum("c.counts").alias("n"), F.sum("most").alias("most")).toPandas()
    fits = {}
    for name, own in totals.sort_values("providers").groupby("fit"):
        share = ((own["n"] + 0.5) / (2 * own["most"] + 1)).to_numpy(float)
        fits[name] = Fit(list(own["providers"]), np.concatenate([np.log(share / (1 - share)), np.zeros(len(own))]))
    climbs = {name: _Climb(fit) for name, fit in fits.items()}
    while going := {name: climb for name, climb in climbs.items() if not climb.done}:
        for name, sums in _measure(areas, {name: climb.fit for name, climb in going.items()}).items():
            going[name].take(sums)
    return areas.mapInArrow(_fitted_areas(fits), "fit string, area string, z double, u double, dogs double"), fits


def _fitted_areas(fits: dict[str, Fit]):
    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rates = []
            for row in batch.to_pylist():
                fit, j = fits[row["fit"]], len(row["counts"])
                odds = fit.effects[:j] + fit.effects[j:] * row["z"]
                u, _, mean, _ = area_rate(np.array(row["counts"], float), odds, fit.sd_area)
                rates.append((u, mean))
            u, dogs = np.array(rates, float).reshape(-1, 2).T
            columns = [batch.column(c) for c in ("fit", "area", "z")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(u), pa.array(dogs)], names=["fit", "area", "z", "u", "dogs"])

    return fitted
