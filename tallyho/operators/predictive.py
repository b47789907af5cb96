"""How counts and abundances look under every saved draw, not only under their mean.

Tail probabilities of binomial counts come from the regularised incomplete beta
function, and abundance distributions are mixed over draws on a shared grid. Both are numpy
functions of whole Arrow batches; Spark shares the draws among tasks and combines their sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.operators.model import cell_log_lik, eta, log_factorials
from tallyho.operators.ranking import group_cumulative_sum
from tallyho.session import fresh_dir, shuffle_partitions

# A weight this far below the mode's, in logs, adds nothing in double precision.
NEGLIGIBLE = 45.0
_BISECTIONS = 60

_TINY = 1e-300
_AREA = ["run_id", "area"]


def _log_inv_logit(x: np.ndarray) -> np.ndarray:
    return -np.logaddexp(0.0, -x)


def _beta_fraction(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The continued fraction of the incomplete beta function (modified Lentz). Values that have
    settled leave the arrays; about the root of the larger parameter many steps are needed."""
    out = np.ones_like(x)
    c, d = np.ones_like(x), 1 - (a + b) * x / (a + 1)
    d = 1 / np.where(np.abs(d) < _TINY, _TINY, d)
    f, at, m = d.copy(), np.arange(len(x)), 0
    while len(at):
        m += 1
        for step in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)), -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
            d, c = 1 + step * d, 1 + step / c
            d = 1 / np.where(np.abs(d) < _TINY, _TINY, d)
            c = np.where(np.abs(c) < _TINY, _TINY, c)
            f = f * d * c
        going = np.abs(d * c - 1) > 1e-14
        if not going.all():
            out[at[~going]] = f[~going]
            a, b, x, c, d, f, at = (v[going] for v in (a, b, x, c, d, f, at))
    return out


def binomial_tails(size: np.ndarray, seen: np.ndarray, linear: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(P(X <= seen), P(X >= seen)) for X ~ Binomial(size, inv_logit(linear)), all of them arrays."""
    at_most, at_least = np.ones(len(size)), np.where(seen > size, 0.0, 1.0)
    inside = np.flatnonzero(seen < size)
    n, k, odds = size[inside], seen[inside], linear[inside]
    log_p, log_q = _log_inv_logit(odds), _log_inv_logit(-odds)
    p = np.exp(log_p)
    log_mass = log_factorials(n) - log_factorials(k) - log_factorials(n - k) + k * log_p + (n - k) * log_q
    # P(X > k) = I_p(k + 1, n - k); the fraction converges fast on one side of the mean only.
    a, b = k + 1, n - k
    left = p < (a + 1) / (a + b + 2)
    fraction = _beta_fraction(np.where(left, a, b), np.where(left, b, a), np.where(left, p, np.exp(log_q)))
    edge = np.exp(log_mass + log_p) * b * fraction  # p^a q^b / B(a, b) = mass p (n - k)
    above = np.where(left, edge / a, 1 - edge / b)
    at_most[inside] = 1 - above
    at_least[inside] = np.minimum(above + np.exp(log_mass), 1.0)
    whole = np.flatnonzero(seen == size)
    at_least[whole] = np.exp(size[whole] * _log_inv_logit(linear[whole]))
    return np.clip(at_most, 0, 1), np.clip(at_least, 0, 1)


def _tails(size: pa.Array, seen: pa.Array, linear: pa.Array) -> pa.Array:
    both = binomial_tails(*(v.to_numpy(zero_copy_only=False).astype(float) for v in (size, seen, linear)))
    return pa.StructArray.from_arrays([pa.array(v) for v in both], names=["at_most", "at_least"])


def predictive_tails(area_n: DataFrame, cells: DataFrame, effects: DataFrame) -> DataFrame:
    """(run_id, area, provider, observed, at_most, at_least) for every cell of the run's model.

    The two shares are the means over draws of the probability of a count of at most, and of at least, the
    observed one. Draws that lack the area's abundance or the provider's effects don't count; without
    any, or without the area's covariate, both are null."""
    own = cells.select(*_AREA, "z", F.explode("cells").alias("c")).select(*_AREA, "z", "c.provider", F.col("c.n").alias("observed"))
    draws = area_n.where("N is not null").join(cells.where("z is not null"), _AREA).join(effects, ["run_id", "chain", "iteration"])
    each = draws.select(*_AREA, "N", "z", "effects", F.explode("cells").alias("c"))
    each = each.select(*_AREA, "c.provider", "N", F.col("c.n").alias("seen"), eta(F.col("effects"), F.col("c.provider"), F.col("z")).alias("linear")).where("linear is not null")
    tails = F.arrow_udf(_tails, "struct<at_most: double, at_least: double>")
    scored = each.select(*_AREA, "provider", tails("N", "seen", "linear").alias("t"))
    path = fresh_dir(cells.sparkSession, "count-tails")
    scored.groupBy(*_AREA, "provider").agg(F.avg("t.at_most").alias("at_most"), F.avg("t.at_least").alias("at_least")).write.parquet(path)
    means = cells.sparkSession.read.parquet(path)
    return own.join(means, [*_AREA, "provider"], "left").select(*_AREA, "provider", "observed", "at_most", "at_least")


def _last_where(low: np.ndarray, high: np.ndarray, holds) -> np.ndarray:
    """The last whole number in [low, high) up to which ``holds``, which is true at ``low``, for arrays."""
    for _ in range(_BISECTIONS):
        if not (high - low > 1).any():
            break
        middle = np.floor((low + high) / 2)
        yes = (middle > low) & holds(middle)
        low, high = np.where(yes, middle, low), np.where(yes | (middle <= low), high, middle)
    return low


def mixed_abundance(lam: np.ndarray, missed: np.ndarray, seen: np.ndarray) -> tuple[int, np.ndarray]:
    """The sum of one area's abundance distributions, one a draw, as (least abundance, weights from there on).

    In a draw, N has weight Poisson(N; lam) times the binomial likelihood of the counts ``seen``; ``missed`` is the sum of
    ln(1 - p) over providers. Factors without N cancel, and draws differ only in N's ``slope``: the factorials are
    worked out once for all of them. The weight is log-concave, so bisection finds the mode and the two places where
    it becomes negligible; all three rise with the slope."""
    least, slope = float(seen.max(initial=0)), np.log(lam) + missed

    def factorials(n: np.ndarray) -> np.ndarray:
        return (len(seen) - 1) * log_factorials(n) - sum(log_factorials(np.maximum(n - k, 0)) for k in seen)

    def reach(slope: np.ndarray, bottom: np.ndarray, far: np.ndarray, terms) -> tuple[np.ndarray, ...]:
        """(first, last, log weight of the mode) of each draw's abundances from ``bottom`` to before ``far``."""
        mode = _last_where(bottom, far, lambda n: n * slope + terms(n) >= (n - 1) * slope + terms(np.maximum(n - 1, bottom)))
        top = mode * slope + terms(mode)
        last = _last_where(mode, far, lambda n: n * slope + terms(n) > top - NEGLIGIBLE)
        first = -_last_where(-mode, -bottom + 1, lambda n: -n * slope + terms(-n) > top - NEGLIGIBLE)
        return first, last, top

    ends = [slope.argmin(), slope.argmax()]
    first, last, _ = reach(slope[ends], np.full(2, least), np.ceil(least + lam + 40 * np.sqrt(lam) + 200)[ends], factorials)
    start, n = int(first[0]), np.arange(first[0], last[1] + 1)
    shared, total = factorials(n), np.zeros(len(n))
    inside = (np.full(len(lam), bound) for bound in (n[0], n[-1] + 1))
    first, last, top = reach(slope, *inside, lambda at: shared[np.clip(at - start, 0, len(n) - 1).astype(int)])
    for low, high, most, own in zip((first - start).astype(int), (last - start).astype(int) + 1, top, slope):
        weights = np.exp(n[low:high] * own + shared[low:high] - most)
        total[low:high] += weights / weights.sum()
    return start, total


def _log_missed(effects: pa.Array, z: pa.Array) -> pa.Array:
    """The sum of ln(1 - p) over a list of provider effects, null if one is missing."""
    sizes = effects.value_lengths().to_numpy()
    alpha, beta = (v.to_numpy(zero_copy_only=False) for v in effects.flatten().flatten())
    terms = _log_inv_logit(-(alpha + beta * np.repeat(z.to_numpy(zero_copy_only=False), sizes)))
    return pa.array(np.bincount(np.repeat(np.arange(len(sizes)), sizes), terms, len(sizes)), from_pandas=True)


def _mixed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The summed distributions of the draws of each area in a batch."""
    for batch in batches:
        for (run, area), draws in batch.to_pandas().groupby(_AREA):
            start, total = mixed_abundance(draws["lam"].to_numpy(), draws["missed"].to_numpy(), np.array(draws["seen"].iloc[0], float))
            at = np.flatnonzero(total)
            columns = [pa.repeat(pa.scalar(run, pa.int64()), len(at)), pa.repeat(pa.scalar(area, pa.string()), len(at)), pa.array(at + start), pa.array(total[at])]
            yield pa.RecordBatch.from_arrays(columns, names=[*_AREA, "abundance", "w"])


def abundance_over_draws(rates: DataFrame, cells: DataFrame, effects: DataFrame) -> DataFrame:
    """(run_id, area, draws, mean_n, sd_n, lower95, upper95): each area's abundance given its counts, as the
    equally weighted mixture of its distributions under every draw's own rate and provider effects.

    ``rates`` has (run_id, chain, iteration, area, lam). Draws without a positive rate or without an effect of some provider don't count."""
    spark = cells.sparkSession
    missed = F.arrow_udf(_log_missed, "double")(F.transform("cells", lambda c: F.element_at("effects", c["provider"])), "z")
    draws = rates.where("lam > 0").join(cells.where("z is not null"), _AREA).join(effects, ["run_id", "chain", "iteration"])
    rows = draws.select(*_AREA, "lam", missed.alias("missed"), F.transform("cells", lambda c: c["n"]).alias("seen")).where("missed is not null")
    slopes = fresh_dir(spark, "abundance-slopes")
    rows.withColumn("slope", F.log("lam") + F.col("missed")).write.parquet(slopes)
    # Neighbours have much the same distribution, so that their sum has few rows.
    order = [*_AREA, "slope"]
    near = spark.read.parquet(slopes).repartitionByRange(shuffle_partitions(spark), *order).sortWithinPartitions(*order)
    mixed = near.mapInArrow(_mixed, "run_id long, area string, abundance long, w double")
    path = fresh_dir(spark, "abundance-mixtures")
    mixed.groupBy(*_AREA, "abundance").agg(F.sum("w").alias("w")).write.parquet(path)
    weighted = spark.read.parquet(path)
    means = weighted.groupBy(*_AREA).agg(F.sum("w").alias("draws"), (F.sum(F.col("w") * F.col("abundance")) / F.sum("w")).alias("mean_n"))
    spread = F.sqrt(F.sum(F.col("w") * F.pow(F.col("abundance") - F.col("mean_n"), 2)) / F.max("draws"))
    moments = weighted.join(means, _AREA).groupBy(*_AREA, "draws", "mean_n").agg(spread.alias("sd_n"))
    reached = group_cumulative_sum(weighted, _AREA, ["abundance"], "w", "below").join(means, _AREA)
    bounds = reached.groupBy(*_AREA).agg(
        *[F.min(F.when(F.col("below") >= F.lit(p) * F.col("draws"), F.col("abundance"))).alias(name) for name, p in (("lower95", 0.025), ("upper95", 0.975))]
    )
    return moments.join(bounds, _AREA).select(*_AREA, F.round("draws").cast("long").alias("draws"), "mean_n", "sd_n", "lower95", "upper95")


def fit_criteria(area_n: DataFrame, cells: DataFrame, effects: DataFrame, deviance: DataFrame) -> DataFrame:
    """(run_id, draws, lppd, p_waic, waic, pd, dic) of each run: how well it predicts its counts, and how flexibly.

    ``deviance`` has the saved deviance (run_id, chain, iteration, value), null where it wasn't saved. A count above a draw's
    abundance is impossible in that draw, which leaves p_waic and waic null."""
    spark = cells.sparkSession
    draws = area_n.join(cells.where("z is not null"), _AREA).join(effects, ["run_id", "chain", "iteration"])
    each = draws.select(*_AREA, "N", "z", "effects", F.explode("cells").alias("c"))
    term = cell_log_lik(F.col("N"), F.col("c.n"), eta(F.col("effects"), F.col("c.provider"), F.col("z")))
    path = fresh_dir(spark, "cell-terms")
    each.select(*_AREA, "c.provider", term.alias("term")).write.parquet(path)
    terms = spark.read.parquet(path)

    cell = [*_AREA, "provider"]
    moments = terms.groupBy(*cell).agg(F.max("term").alias("top"), F.var_samp("term").alias("spread"), F.min("term").alias("least"))
    mean = F.log(F.avg(F.exp(F.col("term") - F.col("top")))) + F.max("top")  # relative to the largest, which never underflows
    density = F.when(F.max("top") == float("-inf"), F.lit(float("-inf"))).otherwise(mean)
    per_cell = terms.join(moments, cell).groupBy(*cell).agg(density.alias("density"), F.max("spread").alias("spread"), F.min("least").alias("least"))
    waic = per_cell.groupBy("run_id").agg(
        F.sum("density").alias("lppd"), F.when((F.min("least") > float("-inf")) & (F.count("spread") == F.count(F.lit(1))), F.sum("spread")).alias("p_waic")
    )
    chains = deviance.groupBy("run_id", "chain").agg(F.count(F.lit(1)).alias("k"), F.sum("value").alias("total"), (F.var_samp("value") / 2).alias("half"))
    saved = chains.groupBy("run_id").agg(F.sum("k").alias("draws"), F.avg("half").alias("pd"), (F.sum("total") / F.sum("k")).alias("mean"))
    return saved.join(waic, "run_id", "left").select(
        "run_id", "draws", "lppd", "p_waic", (F.lit(-2.0) * (F.col("lppd") - F.col("p_waic"))).alias("waic"), "pd", (F.col("mean") + F.col("pd")).alias("dic")
    )
