"""Jobs that score saved draws under the abundance model and check its fit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.operators import model as M
from tallyho.operators import fitting, predictive
from tallyho.operators.draws import DRAW_KEYS, levels, retained
from tallyho.operators.grid import grid, zero_filled
from tallyho.plans.imports import provider_files_to_register
from tallyho.session import fresh_dir
from tallyho.sources import csv as csv_io
from tallyho.sources.lookups import estimates, standardized_population
from tallyho.sources.tables import read_register, read_table


def _inputs(spark: SparkSession, data_dir: str):
    kept = retained(read_table(spark, data_dir, "posterior_draws"))
    lv = levels(read_table(spark, data_dir, "model_levels"))
    return kept, lv


def register_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(area, provider, n): register rows per exact (postcode_area, provider)."""
    return count_register(read_register(spark, data_dir))


def count_register(register: DataFrame) -> DataFrame:
    """(area, provider, n) of a register's rows that have both."""
    return (
        register.where(F.col("postcode_area").isNotNull() & F.col("provider").isNotNull())
        .groupBy(F.col("postcode_area").alias("area"), "provider")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _cells(spark: SparkSession, data_dir: str, lv: DataFrame) -> DataFrame:
    return M.model_cells(lv, register_counts(spark, data_dir), standardized_population(spark, data_dir))


def detection_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per retained draw, area and provider: the detection probability."""
    kept, lv = _inputs(spark, data_dir)
    areas = (
        lv.where(F.col("dimension") == "area")
        .select("run_id", F.col("label").alias("area"))
        .distinct()
        .join(standardized_population(spark, data_dir).select("area", "z"), "area", "left")
    )
    return M.detection(M.provider_values(kept, lv), areas)


def count_log_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binomial log-likelihood of the register counts and deviance, per retained draw."""
    kept, lv = _inputs(spark, data_dir)
    area_n = M.area_values(kept, lv).select(*DRAW_KEYS, "area", "N")
    effects = M.effects_per_draw(M.provider_values(kept, lv))
    return M.log_likelihood(area_n, _cells(spark, data_dir, lv), effects)


def log_prior_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prior log-density of each retained draw."""
    kept, lv = _inputs(spark, data_dir)
    return M.log_prior(kept, lv)


def log_posterior_per_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unnormalised log posterior = log-likelihood + log prior, per retained draw."""
    ll = count_log_likelihood(spark, data_dir)
    lp = log_prior_density(spark, data_dir)
    return ll.join(lp, DRAW_KEYS, "full_outer").select(
        *DRAW_KEYS, "loglik", "logprior", (F.col("loglik") + F.col("logprior")).alias("logpost")
    )


def expected_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed register count against its posterior expected count, per model cell."""
    kept, lv = _inputs(spark, data_dir)
    area_n = M.area_values(kept, lv).select(*DRAW_KEYS, "area", "N")
    effects = M.effects_per_draw(M.provider_values(kept, lv))
    return M.expected_counts(area_n, _cells(spark, data_dir, lv), effects)


def conditional_area_abundance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact abundance distribution summary per area given posterior-mean rates and detection."""
    kept, lv = _inputs(spark, data_dir)
    rates = M.area_values(kept, lv).groupBy("run_id", "area").agg(F.avg("lam").alias("lam"))
    means = M.provider_values(kept, lv).groupBy("run_id", "provider").agg(
        F.avg("alpha").alias("alpha"), F.avg("beta").alias("beta")
    )
    effects = means.groupBy("run_id").agg(
        F.map_from_entries(F.collect_list(F.struct("provider", F.struct("alpha", "beta")))).alias("effects")
    )
    return M.conditional_abundance(_cells(spark, data_dir, lv), rates, effects)


def predictive_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """How extreme each register count is among the counts that the fitted model would produce."""
    kept, lv = _inputs(spark, data_dir)
    area_n = M.area_values(kept, lv).select(*DRAW_KEYS, "area", "N")
    return predictive.predictive_tails(area_n, _cells(spark, data_dir, lv), M.effects_per_draw(M.provider_values(kept, lv)))


def area_abundance_over_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's abundance given its counts, with the uncertainty of the model's parameters."""
    kept, lv = _inputs(spark, data_dir)
    rates = M.area_values(kept, lv).select(*DRAW_KEYS, "area", "lam")
    return predictive.abundance_over_draws(rates, _cells(spark, data_dir, lv), M.effects_per_draw(M.provider_values(kept, lv)))


def model_fit_criteria(spark: SparkSession, data_dir: str) -> DataFrame:
    """DIC and WAIC of each run, by which models of the same counts are compared."""
    kept, lv = _inputs(spark, data_dir)
    area_n = M.area_values(kept, lv).select(*DRAW_KEYS, "area", "N")
    deviance = kept.groupBy(*DRAW_KEYS).agg(F.max(F.when(F.col("parameter") == "deviance", F.col("value"))).alias("value"))
    return predictive.fit_criteria(area_n, _cells(spark, data_dir, lv), M.effects_per_draw(M.provider_values(kept, lv)), deviance)


FULL_FIT = "none"
ESTIMATE_SCHEMA = (
    "area string, register_dogs long, dogs double, lower95 long, upper95 long, human_pop long, "
    "previous_estimate double, dogs_per_person double"
)


def _cells_to_fit(register: DataFrame, covariate: DataFrame) -> DataFrame:
    """(area, z, cells): the register's areas of known population with every provider's count, zeros included."""
    counts = count_register(register).join(covariate.where("z is not null").select("area"), "area", "left_semi").checkpoint()
    filled = zero_filled(grid(counts, "area", counts, "provider"), counts, ["area", "provider"])
    cells = filled.groupBy("area").agg(F.sort_array(F.collect_list(F.struct("provider", "n"))).alias("cells"))
    return cells.join(covariate.select("area", "z"), "area")


def fit_abundance_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The abundance model fitted to the register's counts: one row per parameter.

    ``N_i`` and ``alpha.mu`` (the log of the expected dogs) carry an area as ``label``, ``alpha``
    and ``beta`` a provider with the standard error of its effect; ``N_total`` and the priors'
    standard deviations have none."""
    cells = _cells_to_fit(read_register(spark, data_dir), standardized_population(spark, data_dir))
    areas, fits = fitting.fit_abundance(cells.withColumn("fit", F.lit(FULL_FIT)))
    rows = []
    for fit in fits.values():
        errors = fit.covariance.diagonal() ** 0.5
        names = [("alpha", p) for p in fit.providers] + [("beta", p) for p in fit.providers]
        rows += [(*name, float(value), float(error)) for name, value, error in zip(names, fit.effects, errors)]
        spreads = {"sd.olre": fit.sd_area, "sd_p_intercept": fit.sd_alpha, "sd_p_slope": fit.sd_beta}
        rows += [(name, None, value, None) for name, value in spreads.items()]
    schema = "parameter string, label string, estimate double, std_error double"
    parts = areas.selectExpr("stack(3, 'N_i', area, dogs, 'alpha.mu', area, u, 'N_total', NULL, dogs) AS (parameter, label, estimate)")
    per_area = parts.groupBy("parameter", "label").agg(F.sum("estimate").alias("estimate"))
    return per_area.withColumn("std_error", F.lit(None).cast("double")).union(spark.createDataFrame(rows, schema))


def provider_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the national dog estimate hangs on each provider: the model fitted again without it.

    ``left_out`` is 'none' for the fit to all providers. All fits keep the same areas."""
    cells = _cells_to_fit(read_register(spark, data_dir), standardized_population(spark, data_dir))
    names = F.concat(F.array(F.lit(FULL_FIT)), F.transform("cells", lambda c: c["provider"]))
    each = cells.withColumn("fit", F.explode(names))
    each = each.withColumn("cells", F.filter("cells", lambda c: c["provider"] != F.col("fit"))).where(F.size("cells") > 0)
    areas, _ = fitting.fit_abundance(each)
    records = each.select("fit", "area", F.aggregate("cells", F.lit(0).cast("long"), lambda n, c: n + c["n"]).alias("n"))
    sums = areas.join(records, ["fit", "area"]).groupBy("fit").agg(F.sum("n").alias("records"), F.sum("dogs").alias("total_dogs")).checkpoint()
    full = sums.where(F.col("fit") == FULL_FIT).select("total_dogs").scalar()
    return sums.select(F.col("fit").alias("left_out"), "records", "total_dogs", (F.col("total_dogs") / full - 1).alias("change"))


def provider_files_to_dog_estimates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw provider files to each area's dogs, with a 95% interval, and its dogs per person.

    The files are merged into a register under ``out_dir``, the abundance model is fitted to its
    counts, and the estimates are written to ``<out_dir>/estimates`` as CSV."""
    root = out_dir or fresh_dir(spark, "dog-estimates")
    register = provider_files_to_register(spark, data_dir, root)
    people = standardized_population(spark, data_dir)
    cells = _cells_to_fit(register, people).withColumn("fit", F.lit(FULL_FIT)).checkpoint()
    areas, fits = fitting.fit_abundance(cells)
    areas = areas.checkpoint()
    effects = [(0, {p: (float(a), float(b)) for p, a, b in zip(f.providers, *f.effects.reshape(2, -1))}) for f in fits.values()]
    effects = spark.createDataFrame(effects, "run_id long, effects map<string, struct<alpha: double, beta: double>>")
    rates = areas.select(F.lit(0).cast("long").alias("run_id"), "area", F.exp("u").alias("lam"))
    spread = M.conditional_abundance(cells.select(F.lit(0).cast("long").alias("run_id"), "area", "z", "cells"), rates, effects)
    held = register.groupBy(F.col("postcode_area").alias("area")).agg(F.count(F.lit(1)).alias("register_dogs"))
    found = (
        areas.select("area", "dogs")
        .join(held, "area")
        .join(spread.select("area", "lower95", "upper95"), "area")
        .join(people.select("area", "human_pop"), "area", "left")
        .join(estimates(spark, data_dir).select("area", "previous_estimate"), "area", "left")
        .select(
            "area", "register_dogs", "dogs", "lower95", "upper95", "human_pop", "previous_estimate",
            F.try_divide("dogs", "human_pop").alias("dogs_per_person"),
        )
    )
    csv_io.write_csv(found, f"{root}/estimates")
    return csv_io.read_csv(spark, f"{root}/estimates", ESTIMATE_SCHEMA)
