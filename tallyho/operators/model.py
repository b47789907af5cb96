"""The binomial N-mixture abundance model as table operators.

For area i, provider j and standardised human population z:
``n[i,j] ~ Binomial(N[i], p[i,j])``, ``logit p[i,j] = alpha[j] + beta[j] z[i]``,
``N[i] ~ Poisson(lambda[i])``, ``log lambda[i] = alpha.mu[i]``,
``alpha.mu[i] ~ Normal(0, sd.olre)``, ``alpha[j] ~ Normal(0, sd_p_intercept)``,
``beta[j] ~ Normal(0, sd_p_slope)`` and each sd ``~ Uniform(0, 2)``.

Parameter values come from saved draws. Per draw, provider effects are held in a
map keyed by provider (at most one entry per provider) and each area carries the
array of its provider cells, so scoring a draw is a many-to-one join of area
draws to the draw's effects followed by an array fold: no join multiplies rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyho.functions import numbers as N
from tallyho.operators.draws import DRAW_KEYS, SD_PARAMETERS, split_parameter
from tallyho.operators.ranking import group_cumulative_sum
from tallyho.session import checkpoint_root, fresh_dir, shuffle_partitions

NEG_INF = float("-inf")
# Abundance support beyond the largest count, in Poisson standard deviations.
SUPPORT_SDS = 10
# Abundances that one row spreads into, so that a large area's support is shared by many tasks.
SLICE = 10_000
_BISECTION_STEPS = 64
_SMALL = np.array([math.log(math.factorial(n)) for n in range(21)])


def _by_index(kept: DataFrame, bases: list[str]) -> DataFrame:
    """(run_id, chain, iteration, idx, <base>...) for the indexed parameters ``bases``."""
    base, idx = split_parameter()
    tagged = kept.select(*DRAW_KEYS, base.alias("__base"), idx.alias("idx"), "value").where(
        F.col("__base").isin(bases) & F.col("idx").isNotNull()
    )
    return tagged.groupBy(*DRAW_KEYS, "idx").agg(
        *[F.max(F.when(F.col("__base") == b, F.col("value"))).alias(b) for b in bases]
    )


def labelled_index(levels: DataFrame, dimension: str, label: str) -> DataFrame:
    """(run_id, idx, <label>) of one level dimension."""
    return levels.where(F.col("dimension") == dimension).select("run_id", "idx", F.col("label").alias(label))


def area_values(kept: DataFrame, levels: DataFrame | None = None) -> DataFrame:
    """Per draw and area index: N_i, lambda and alpha.mu (``N``, ``lam``, ``mu``),
    labelled with the area when ``levels`` is given."""
    vals = _by_index(kept, ["N_i", "lambda", "alpha.mu"]).select(
        *DRAW_KEYS, "idx", F.col("N_i").alias("N"), F.col("lambda").alias("lam"), F.col("`alpha.mu`").alias("mu")
    )
    if levels is None:
        return vals
    return vals.join(labelled_index(levels, "area", "area"), ["run_id", "idx"])


def provider_values(kept: DataFrame, levels: DataFrame | None = None) -> DataFrame:
    """Per draw and provider index: alpha and beta, labelled when ``levels`` is given."""
    vals = _by_index(kept, ["alpha", "beta"])
    if levels is None:
        return vals
    return vals.join(labelled_index(levels, "provider", "provider"), ["run_id", "idx"])


def scalar_values(kept: DataFrame) -> DataFrame:
    """Per draw: the three random-effect standard deviations."""
    return kept.where(F.col("parameter").isin(SD_PARAMETERS)).groupBy(*DRAW_KEYS).agg(
        *[F.max(F.when(F.col("parameter") == s, F.col("value"))).alias(s.replace(".", "_")) for s in SD_PARAMETERS]
    )


def effects_per_draw(providers: DataFrame) -> DataFrame:
    """(run_id, chain, iteration, effects): map provider -> struct(alpha, beta)."""
    return providers.groupBy(*DRAW_KEYS).agg(
        F.map_from_entries(F.collect_list(F.struct("provider", F.struct("alpha", "beta")))).alias("effects")
    )


def model_cells(levels: DataFrame, counts: DataFrame, covariate: DataFrame) -> DataFrame:
    """(run_id, area, z, cells): each model area of a run with its z and the array of
    struct(provider, n) over the run's model providers, n = 0 where the register has none."""
    providers = levels.where(F.col("dimension") == "provider").groupBy("run_id").agg(
        F.sort_array(F.collect_set("label")).alias("__providers")
    )
    areas = levels.where(F.col("dimension") == "area").select("run_id", F.col("label").alias("area")).distinct()
    grid = areas.join(providers, "run_id").select("run_id", "area", F.explode("__providers").alias("provider"))
    filled = grid.join(counts, ["area", "provider"], "left").select(
        "run_id", "area", "provider", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )
    cells = filled.groupBy("run_id", "area").agg(F.sort_array(F.collect_list(F.struct("provider", "n"))).alias("cells"))
    return cells.join(covariate.select("area", "z"), "area", "left")


def eta(effects: Column, provider: Column, z: Column) -> Column:
    """Linear predictor alpha[j] + beta[j] z of a provider, looked up in a draw's effects map."""
    e = F.element_at(effects, provider)
    return e["alpha"] + e["beta"] * z


def cell_log_lik(big_n: Column, n: Column, linear: Column) -> Column:
    """Binomial log-mass of n of N at p = inv_logit(linear); minus infinity if n > N."""
    term = (
        N.log_choose(big_n, n)
        + N.times_log(n, N.log_inv_logit(linear))
        + N.times_log(big_n - n, N.log1m_inv_logit(linear))
    )
    return F.when(n > big_n, F.lit(NEG_INF)).otherwise(term)


def log_likelihood(area_n: DataFrame, cells: DataFrame, effects: DataFrame) -> DataFrame:
    """(run_id, chain, iteration, loglik, deviance, cells) over cells with non-null z."""
    rows = area_n.join(cells.where(F.col("z").isNotNull()), ["run_id", "area"]).join(effects, DRAW_KEYS)
    fold = F.aggregate(
        "cells",
        F.lit(0.0),
        lambda acc, c: acc + cell_log_lik(F.col("N"), c["n"], eta(F.col("effects"), c["provider"], F.col("z"))),
    )
    per_area = rows.select(*DRAW_KEYS, fold.alias("__ll"), F.size("cells").alias("__cells"))
    return per_area.groupBy(*DRAW_KEYS).agg(
        F.sum("__ll").alias("loglik"), F.sum("__cells").cast("long").alias("cells")
    ).withColumn("deviance", F.lit(-2.0) * F.col("loglik")).select(*DRAW_KEYS, "loglik", "deviance", "cells")


def _all_or_null(term: Column) -> Column:
    """Sum of ``term`` over the group, null if any term is null."""
    return F.when(F.count(F.lit(1)) == F.count(term), F.sum(term))


def _complete(part: DataFrame, levels: DataFrame, dimension: str, value: str) -> DataFrame:
    """``part`` with ``value`` null where the draw lacks an index that its run has in ``dimension``."""
    expected = levels.where(F.col("dimension") == dimension).groupBy("run_id").agg(F.countDistinct("idx").alias("__expected"))
    whole = F.col("__expected").isNull() | (F.col("__n") == F.col("__expected"))
    return part.join(expected, "run_id", "left").withColumn(value, F.when(whole, F.col(value))).drop("__n", "__expected")


def log_prior(kept: DataFrame, levels: DataFrame) -> DataFrame:
    """(run_id, chain, iteration, logprior): the model's prior log-density of each draw;
    null when a parameter of any area or provider in the run's ``levels`` is absent."""
    sds = scalar_values(kept)
    areas = area_values(kept).join(sds, DRAW_KEYS, "left")
    area_term = N.poisson_log_pmf(F.col("N"), F.col("lam")) + N.normal_log_pdf(F.col("mu"), F.col("sd_olre"))
    area_part = areas.groupBy(*DRAW_KEYS).agg(_all_or_null(area_term).alias("__areas"), F.countDistinct("idx").alias("__n"))
    area_part = _complete(area_part, levels, "area", "__areas")
    provs = provider_values(kept).join(sds, DRAW_KEYS, "left")
    prov_term = N.normal_log_pdf(F.col("alpha"), F.col("sd_p_intercept")) + N.normal_log_pdf(
        F.col("beta"), F.col("sd_p_slope")
    )
    prov_part = provs.groupBy(*DRAW_KEYS).agg(_all_or_null(prov_term).alias("__providers"), F.countDistinct("idx").alias("__n"))
    prov_part = _complete(prov_part, levels, "provider", "__providers")
    sd_term = N.total([N.uniform_log_pdf(F.col(s.replace(".", "_")), 0.0, 2.0) for s in SD_PARAMETERS])
    sd_part = sds.select(*DRAW_KEYS, sd_term.alias("__sds"))
    draws = kept.select(*DRAW_KEYS).distinct()
    return (
        draws.join(area_part, DRAW_KEYS, "left")
        .join(prov_part, DRAW_KEYS, "left")
        .join(sd_part, DRAW_KEYS, "left")
        .select(*DRAW_KEYS, (F.col("__areas") + F.col("__providers") + F.col("__sds")).alias("logprior"))
    )


def detection(effects_long: DataFrame, areas: DataFrame) -> DataFrame:
    """(run_id, chain, iteration, area, provider, p) for every model area and provider."""
    per_draw = effects_long.groupBy(*DRAW_KEYS).agg(
        F.collect_list(F.struct("provider", "alpha", "beta")).alias("__e")
    )
    rows = per_draw.join(areas, "run_id").select(*DRAW_KEYS, "area", "z", F.explode("__e").alias("e"))
    linear = F.col("e.alpha") + F.col("e.beta") * F.col("z")
    return rows.select(*DRAW_KEYS, "area", F.col("e.provider").alias("provider"), N.inv_logit(linear).alias("p"))


def expected_counts(area_n: DataFrame, cells: DataFrame, effects: DataFrame) -> DataFrame:
    """(run_id, area, provider, observed, expected, residual): expected is the mean
    over draws of N_i p_ij."""
    rows = area_n.join(cells, ["run_id", "area"]).join(effects, DRAW_KEYS)
    exploded = rows.select("run_id", "area", "N", "z", "effects", F.explode("cells").alias("c"))
    mu = F.col("N") * N.inv_logit(eta(F.col("effects"), F.col("c.provider"), F.col("z")))
    per = exploded.groupBy("run_id", "area", F.col("c.provider").alias("provider")).agg(
        F.max("c.n").alias("observed"), F.avg(mu).alias("expected")
    )
    return per.select(
        "run_id", "area", "provider", "observed", "expected", (F.col("observed") - F.col("expected")).alias("residual")
    )


def _log_weight(abundance: Column, lam: Column, cells: Column) -> Column:
    """Unnormalised log-weight of abundance N: Poisson(N; lam) times the binomial
    likelihood of the area's counts (cells hold n and eta)."""
    fold = F.aggregate(cells, F.lit(0.0), lambda acc, c: acc + cell_log_lik(abundance, c["n"], c["eta"]))
    return N.poisson_log_pmf(abundance, lam) + fold


def _rises(abundance: Column, lam: Column, cells: Column) -> Column:
    """Whether w(N) >= w(N - 1), from the ratio lam / N * prod_j N (1 - p_j) / (N - n_j)."""
    fold = F.aggregate(
        cells,
        F.lit(0.0),
        lambda acc, c: acc + F.log(abundance) - F.log(abundance - c["n"]) + c["l1m"],
    )
    return (F.log(lam) - F.log(abundance) + fold) >= 0


def _last(lo: Column, hi: Column, test: Callable[[Column], Column]) -> Column:
    """The last whole number from ``lo`` and below ``hi`` up to which ``test`` holds, by bisection in an array fold."""

    def step(state, _):
        l, h = state["lo"], state["hi"]
        mid = F.shiftright(l + h, 1)
        go = (h - l) > 1
        holds = F.coalesce(test(mid), F.lit(False))
        return F.struct(F.when(go & holds, mid).otherwise(l).alias("lo"), F.when(go & ~holds, mid).otherwise(h).alias("hi"))

    start = F.struct(lo.cast("long").alias("lo"), hi.cast("long").alias("hi"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(_BISECTION_STEPS)), start, step)["lo"]


WEIGHTS = "run_id long, area string, abundance long, w double"


def log_factorials(n: np.ndarray) -> np.ndarray:
    """``ln(n!)`` of whole numbers: exact up to 20, Stirling's series above."""
    x = np.maximum(n, 21.0)
    r, r2 = 1 / x, 1 / (x * x)
    series = r * (1 / 12 - r2 * (1 / 360 - r2 * (1 / 1260 - r2 / 1680)))
    return np.where(n > 20, (x + 0.5) * np.log(x) - x + N.LOG_SQRT_2PI + series, _SMALL[np.minimum(n, 20).astype(int)])


def _weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The weight of every abundance of each slice, relative to the mode's; those that are zero
    as doubles add nothing and give no row."""
    for batch in batches:
        for s in batch.to_pylist():
            if s["top"] is None:
                continue
            n = np.arange(s["first"], s["last"] + 1, dtype=float)
            lw = n * (s["log_lam"] + s["S"]) - s["lam"] + s["C"] + (len(s["ns"]) - 1) * log_factorials(n)
            for seen in s["ns"]:
                lw -= log_factorials(n - seen)
            w = np.exp(lw - s["top"])
            at = np.flatnonzero(w)
            columns = [pa.repeat(pa.scalar(s["run_id"], pa.int64()), len(at)), pa.repeat(pa.scalar(s["area"], pa.string()), len(at))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(at + s["first"]), pa.array(w[at])], names=["run_id", "area", "abundance", "w"])


def conditional_abundance(cells: DataFrame, rates: DataFrame, effects: DataFrame) -> DataFrame:
    """Exact distribution of each area's abundance given counts and fixed parameters.

    ``rates``: (run_id, area, lam); ``effects``: (run_id, effects map). N runs from
    the largest count m to M = m + floor(lam + 10 sqrt(lam)), weighted by
    Poisson(N; lam) times the binomial likelihood of the area's counts (Royle's
    N-mixture), computed in logs relative to the mode. The weight is log-concave in N,
    so bisection finds the mode. Every N of the support is weighed, in slices that
    many tasks share.
    """
    base = (
        cells.where(F.col("z").isNotNull())
        .join(rates, ["run_id", "area"])
        .join(effects, "run_id")
        .select(
            "run_id",
            "area",
            "lam",
            F.transform(
                "cells",
                lambda c: F.struct(
                    c["n"].alias("n"),
                    eta(F.col("effects"), c["provider"], F.col("z")).alias("eta"),
                    N.log1m_inv_logit(eta(F.col("effects"), c["provider"], F.col("z"))).alias("l1m"),
                ),
            ).alias("cells"),
            F.array_max(F.transform("cells", lambda c: c["n"])).alias("n_min"),
        )
    )
    lam, cl = F.col("lam"), F.col("cells")
    base = base.withColumn(
        "n_max", F.col("n_min") + F.floor(lam + F.lit(float(SUPPORT_SDS)) * F.sqrt(lam)).cast("long")
    )
    checkpoint_root(base.sparkSession)
    # Materialised (one row per area), so that later folds read the mode instead of finding it again.
    base = base.withColumn("mode", _last(F.col("n_min"), F.col("n_max") + 1, lambda a: _rises(a, lam, cl))).checkpoint()
    # For N >= every n_j the log-weight splits into per-area constants and one N-dependent sum:
    #   lw(N) = ln Poisson(N; lam) + k ln N! - sum_j ln (N - n_j)! + C + N S,
    #   C = sum_j [n_j ln p_j - n_j ln(1 - p_j) - ln n_j!],  S = sum_j ln(1 - p_j).
    base = base.select(
        "run_id",
        "area",
        "lam",
        "n_min",
        "n_max",
        _log_weight(F.col("mode"), lam, cl).alias("top"),
        _log_weight(F.col("n_max"), lam, cl).alias("tail_lw"),
        F.aggregate(
            "cells",
            F.lit(0.0),
            lambda acc, c: acc + N.times_log(c["n"], N.log_inv_logit(c["eta"])) - c["n"] * c["l1m"] - N.log_factorial(c["n"]),
        ).alias("C"),
        F.aggregate("cells", F.lit(0.0), lambda acc, c: acc + c["l1m"]).alias("S"),
        F.transform("cells", lambda c: c["n"]).alias("ns"),
    ).checkpoint()
    slices = base.withColumn("first", F.explode(F.sequence("n_min", "n_max", F.lit(SLICE).cast("long"))))
    slices = slices.withColumn("last", F.least(F.col("first") + (SLICE - 1), F.col("n_max")))
    slices = slices.repartition(shuffle_partitions(base.sparkSession), "run_id", "area", "first")
    slices = slices.select("run_id", "area", "first", "last", F.log("lam").alias("log_lam"), "lam", "top", "C", "S", "ns")
    path = fresh_dir(base.sparkSession, "abundance-weights")
    slices.mapInArrow(_weigh, WEIGHTS).write.parquet(path)
    weighted = base.sparkSession.read.schema(WEIGHTS).parquet(path)
    keys = ["run_id", "area"]
    sums = weighted.groupBy(*keys).agg(
        F.sum("w").alias("__sw"), F.sum(F.col("w") * F.col("abundance")).alias("__swn")
    )
    mean = sums.select(*keys, "__sw", (F.col("__swn") / F.col("__sw")).alias("mean_n"))
    spread = (
        weighted.join(mean.select(*keys, "mean_n"), keys)
        .groupBy(*keys)
        .agg(F.sum(F.col("w") * F.pow(F.col("abundance") - F.col("mean_n"), 2)).alias("__sq"))
    )
    cum = group_cumulative_sum(weighted, keys, ["abundance"], "w", "__cw").join(mean.select(*keys, "__sw"), keys)
    bounds = cum.groupBy(*keys).agg(
        F.min(F.when(F.col("__cw") >= F.lit(0.025) * F.col("__sw"), F.col("abundance"))).alias("lower95"),
        F.min(F.when(F.col("__cw") >= F.lit(0.975) * F.col("__sw"), F.col("abundance"))).alias("upper95"),
    )
    tails = base.select(*keys, F.exp(F.col("tail_lw") - F.col("top")).alias("__wmax"))
    return (
        mean.join(spread, keys)
        .join(bounds, keys)
        .join(tails, keys)
        .select(
            *keys,
            "mean_n",
            F.sqrt(F.col("__sq") / F.col("__sw")).alias("sd_n"),
            F.col("lower95").cast("long"),
            F.col("upper95").cast("long"),
            (F.col("__wmax") / F.col("__sw")).alias("tail_weight"),
        )
    )
