"""Operators over saved sampler draws in long form (run_id, chain, iteration, parameter, value).

Retained draws drop burn-in and thin, and count re-exported blocks once.
Indexed parameters ``base[k]`` are labelled with the area or provider of index k
in the run's model levels. Per-parameter summaries use the exact, distributed
order statistics of ``tallyho.operators.ranking``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyho.operators.ranking import exact_quantiles

BURNIN = 10000
THIN = 50

# Parameter bases indexed by area and by provider.
AREA_BASES = ["N_i", "lambda", "alpha.mu"]
PROVIDER_BASES = ["alpha", "beta"]
# Standard deviations of the model's random effects, each Uniform(0, 2) a priori.
SD_PARAMETERS = ["sd.olre", "sd_p_intercept", "sd_p_slope"]

DRAW_KEYS = ["run_id", "chain", "iteration"]

# Bandwidths beyond which a Gaussian kernel is zero in double precision.
KERNEL_REACH = 39.0


def retained(draws: DataFrame, burnin: int = BURNIN, thin: int = THIN, pattern: str | None = None) -> DataFrame:
    """Draws after burn-in on the thinning grid, each distinct row once, optionally
    keeping only parameters matching the regular expression ``pattern``."""
    it = F.col("iteration")
    kept = draws.where((it > burnin) & (((it - burnin) % thin) == 0))
    if pattern is not None:
        kept = kept.where(F.col("parameter").rlike(pattern))
    return kept.distinct()


def draws_to_long(wide: DataFrame, ids: list[str], parameter: str = "parameter", value: str = "value") -> DataFrame:
    """Wide draws (one column per parameter) to long (ids..., parameter, value)."""
    cols = [c for c in wide.columns if c not in ids]
    return wide.select(*ids, *[F.col(f"`{c}`").cast("double").alias(c) for c in cols]).unpivot(ids, cols, parameter, value)


def split_parameter(c: Column | str = "parameter") -> tuple[Column, Column]:
    """(base, index) of ``base[k]``; index is null for scalar parameters."""
    p = F.col(c) if isinstance(c, str) else c
    base = F.regexp_extract(p, r"^([^\[]*)", 1)
    idx = F.regexp_extract(p, r"\[([0-9]+)\]$", 1)
    return base, F.when(idx != "", idx.try_cast("int"))


def levels(model_levels: DataFrame) -> DataFrame:
    """Distinct (run_id, dimension, idx, label)."""
    return model_levels.select("run_id", "dimension", "idx", "label").distinct()


def label_parameters(draws: DataFrame, model_levels: DataFrame) -> DataFrame:
    """Add ``base`` and ``label`` (area or provider of the index) to each draw."""
    base, idx = split_parameter()
    dim = F.when(base.isin(AREA_BASES), F.lit("area")).when(base.isin(PROVIDER_BASES), F.lit("provider"))
    tagged = draws.select("*", base.alias("base"), idx.alias("__idx"), dim.alias("__dim"))
    lv = levels(model_levels).select(
        "run_id", F.col("dimension").alias("__dim"), F.col("idx").alias("__idx"), "label"
    )
    return tagged.join(lv, ["run_id", "__dim", "__idx"], "left").drop("__dim", "__idx")


def indexed(draws: DataFrame, base: str, model_levels: DataFrame, dimension: str, label: str) -> DataFrame:
    """Draws of parameters named exactly ``base[k]``, with the level label of k as ``label``."""
    pattern = "^" + base.replace(".", r"\.") + r"\[([0-9]+)\]$"
    picked = draws.where(F.col("parameter").rlike(pattern)).withColumn(
        "__idx", F.regexp_extract("parameter", pattern, 1).cast("int")
    )
    lv = levels(model_levels).where(F.col("dimension") == dimension).select(
        "run_id", F.col("idx").alias("__idx"), F.col("label").alias(label)
    )
    return picked.join(lv, ["run_id", "__idx"]).drop("__idx")


def area_draws(draws: DataFrame, model_levels: DataFrame) -> DataFrame:
    """(run_id, chain, iteration, area, value) for every retained N_i draw."""
    return indexed(retained(draws), "N_i", model_levels, "area", "area").select(*DRAW_KEYS, "area", "value")


def national_totals(kept: DataFrame) -> DataFrame:
    """(run_id, chain, iteration, total, areas): sum of the N_i values within each draw."""
    return (
        kept.where(F.col("parameter").rlike(r"^N_i\[[0-9]+\]$"))
        .groupBy(*DRAW_KEYS)
        .agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("areas"))
    )


def convergence(kept: DataFrame, keys: list[str]) -> DataFrame:
    """Potential scale reduction and effective sample size per group of ``keys``.

    Chain moments are one grouped aggregate; the between/within variances are a
    second over the (few) chains of each group.
    """
    per_chain = kept.groupBy(*keys, "chain").agg(
        F.count(F.lit(1)).alias("k"), F.avg("value").alias("mean"), F.var_samp("value").alias("var")
    )
    g = per_chain.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("chains"),
        F.min("k").alias("k_min"),
        F.max("k").alias("per_chain"),
        F.avg("var").alias("W"),
        F.var_samp("mean").alias("B_over_k"),
    )
    k = F.col("per_chain").cast("double")
    w = F.col("W")
    b = k * F.col("B_over_k")
    v = (k - 1) / k * w + b / k
    ok = (F.col("chains") >= 2) & (F.col("per_chain") >= 2) & (F.col("k_min") == F.col("per_chain")) & (w != 0) & (b != 0)
    return g.select(
        *keys,
        F.col("chains").cast("int").alias("chains"),
        F.col("per_chain"),
        F.when(ok, F.sqrt(F.try_divide(v, w))).alias("rhat"),
        F.when(ok, F.col("chains") * k * F.least(F.try_divide(v, b), F.lit(1.0))).alias("n_eff"),
    )


def histogram(values: DataFrame, keys: list[str], value: str, bins: int) -> DataFrame:
    """Equal-width bins between each group's least and greatest value, empty bins included."""
    bounds = values.groupBy(*keys).agg(F.min(value).alias("lo"), F.max(value).alias("hi"))
    w = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    raw_bin = F.floor(F.try_divide(F.col(value) - F.col("lo"), w)) + 1
    binned = values.join(bounds, keys).select(
        *keys,
        F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.least(raw_bin, F.lit(bins))).cast("int").alias("bin"),
    )
    counts = binned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("draws"))
    cells = bounds.select(*keys, "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return cells.join(counts, [*keys, "bin"], "left").select(
        *keys,
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * w).alias("lower"),
        (F.col("lo") + F.col("bin") * w).alias("upper"),
        F.coalesce(F.col("draws"), F.lit(0)).cast("long").alias("draws"),
    )


def gaussian_density(
    values: DataFrame, keys: list[str], value: str, points: int = 512, tiebreak: tuple[str, ...] = ()
) -> DataFrame:
    """Gaussian kernel density of each group on an equally spaced grid.

    Bandwidth is Silverman's rule, 0.9 min(sd, IQR/1.34) n^(-1/5), falling back
    to 0.9 sd n^(-1/5) and then 1 when zero. The grid runs from min - 3h to
    max + 3h. Equal values are weighted together, and each meets only the grid
    points within ``KERNEL_REACH`` bandwidths, beyond which it would add zero.
    """
    q = exact_quantiles(values, keys, value, {"q1": 0.25, "q3": 0.75}, tiebreak=tiebreak)
    moments = values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp(value).alias("sd"), F.min(value).alias("lo"), F.max(value).alias("hi")
    )
    stats = moments.join(q.drop("n"), keys)
    scale = F.lit(0.9) * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    sd = F.coalesce(F.col("sd"), F.lit(0.0))
    h1 = scale * F.least(sd, (F.col("q3") - F.col("q1")) / F.lit(1.34))
    h2 = scale * sd
    h = F.when(h1 > 0, h1).when(h2 > 0, h2).otherwise(F.lit(1.0))
    stats = stats.select(*keys, "n", h.alias("h"), (F.col("lo") - 3 * h).alias("x0"), (F.col("hi") + 3 * h).alias("x1"))
    weights = values.groupBy(*keys, F.col(value).alias("v")).agg(F.count(F.lit(1)).alias("w"))
    gap = (F.col("x1") - F.col("x0")) / F.lit(points - 1)
    stats = stats.withColumn("gap", gap)
    x = F.col("x0") + (F.col("point") - 1) * F.col("gap")
    reach = F.lit(KERNEL_REACH) * F.col("h")
    first = F.greatest(F.ceil((F.col("v") - reach - F.col("x0")) / F.col("gap")) + 1, F.lit(1))
    last = F.least(F.floor((F.col("v") + reach - F.col("x0")) / F.col("gap")) + 1, F.lit(points))
    near = weights.join(stats, keys).select("*", F.explode(F.when(first <= last, F.sequence(first, last))).alias("point"))
    u = (x - F.col("v")) / F.col("h")
    kernel = F.exp(F.lit(-0.5) * u * u) / (F.col("h") * F.lit(math.sqrt(2 * math.pi)))
    sums = near.groupBy(*keys, "point").agg(F.sum(F.col("w") * kernel).alias("__s"))
    grid = stats.select("*", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(points).cast("long"))).alias("point"))
    density = F.coalesce(F.col("__s"), F.lit(0.0)) / F.col("n")
    return grid.join(sums, [*keys, "point"], "left").select(
        *keys, F.col("point").cast("int").alias("point"), x.alias("x"), density.alias("density")
    )


def quadratic_fit(df: DataFrame, keys: list[str], x: str, y: str, carry: list[str] | None = None) -> DataFrame:
    """Least squares ``y = a + b x + c x^2`` per group, with fitted values and their standard errors.

    x is standardised per group before the power sums are taken, which keeps the
    3 x 3 normal equations well conditioned; fitted values and standard errors
    do not depend on that reparametrisation. The system is solved with column
    expressions (cofactors); the work is grouped aggregates over the rows and
    joins of per-group constants, with no per-group collection.
    """
    base = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    loc = base.groupBy(*keys).agg(
        F.avg(x).alias("__m"), F.stddev_pop(x).alias("__s"), F.count_distinct(x).alias("__distinct")
    )
    t = ((F.col(x) - F.col("__m")) / F.when(F.col("__s") > 0, F.col("__s")).otherwise(F.lit(1.0)))
    std = base.join(loc, keys).withColumn("__t", t)
    tt = F.col("__t")
    sums = std.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("double").alias("S0"),
        F.sum(tt).alias("S1"),
        F.sum(tt * tt).alias("S2"),
        F.sum(tt * tt * tt).alias("S3"),
        F.sum(tt * tt * tt * tt).alias("S4"),
        F.sum(F.col(y)).alias("T0"),
        F.sum(tt * F.col(y)).alias("T1"),
        F.sum(tt * tt * F.col(y)).alias("T2"),
        F.sum(F.col(y) * F.col(y)).alias("YY"),
    )
    s0, s1, s2, s3, s4 = (F.col(c) for c in ("S0", "S1", "S2", "S3", "S4"))
    # Inverse of the symmetric matrix [[s0, s1, s2], [s1, s2, s3], [s2, s3, s4]] by cofactors.
    c00 = s2 * s4 - s3 * s3
    c01 = -(s1 * s4 - s2 * s3)
    c02 = s1 * s3 - s2 * s2
    c11 = s0 * s4 - s2 * s2
    c12 = -(s0 * s3 - s1 * s2)
    c22 = s0 * s2 - s1 * s1
    det = s0 * c00 + s1 * c01 + s2 * c02
    inv = {k: F.try_divide(v, det) for k, v in {"i00": c00, "i01": c01, "i02": c02, "i11": c11, "i12": c12, "i22": c22}.items()}
    t0, t1, t2 = F.col("T0"), F.col("T1"), F.col("T2")
    solved = sums.select("*", *[v.alias(k) for k, v in inv.items()])
    i = {k: F.col(k) for k in inv}
    a = i["i00"] * t0 + i["i01"] * t1 + i["i02"] * t2
    b = i["i01"] * t0 + i["i11"] * t1 + i["i12"] * t2
    c = i["i02"] * t0 + i["i12"] * t1 + i["i22"] * t2
    solved = solved.select("*", a.alias("a"), b.alias("b"), c.alias("c"))
    coef = solved.select(*keys, *inv.keys(), "a", "b", "c", "S0")
    fit = std.join(coef, keys)
    fitted = F.col("a") + F.col("b") * tt + F.col("c") * tt * tt
    fit = fit.withColumn("__fitted", fitted)
    rss = fit.groupBy(*keys).agg(F.sum(F.pow(F.col(y) - F.col("__fitted"), 2)).alias("__rss"))
    fit = fit.join(rss, keys).withColumn(
        "s2", F.when(F.col("S0") > 3, F.try_divide(F.col("__rss"), F.col("S0") - 3))
    )
    ok = F.col("__distinct") >= 3
    quad = (
        i["i00"] + 2 * i["i01"] * tt + (2 * i["i02"] + i["i11"]) * tt * tt + 2 * i["i12"] * tt * tt * tt + i["i22"] * tt * tt * tt * tt
    )
    se = F.sqrt(F.col("s2") * F.greatest(quad, F.lit(0.0)))
    return fit.select(
        *keys,
        *(carry or []),
        F.col(x).cast("double").alias("x"),
        F.col(y).cast("double").alias("y"),
        F.when(ok, F.col("__fitted")).alias("fitted"),
        F.when(ok, se).alias("se"),
    )
