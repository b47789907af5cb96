"""Jobs over saved posterior draws: retention, labels, per-area and national
summaries, intervals, convergence and the data behind the report figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.functions.numbers import inv_logit, with_commas
from tallyho.operators import chains
from tallyho.operators import draws as D
from tallyho.operators.ranking import exact_quantiles, hpd_interval
from tallyho.session import fresh_dir
from tallyho.sources.csv import read_labelled, write_labelled
from tallyho.sources.lookups import estimates, population
from tallyho.sources.tables import read_register, read_table

AREA_KEYS = ["run_id", "area"]
PARAMETER_KEYS = ["run_id", "parameter"]
HPD_PROB = 0.95
# Unique within a parameter's retained draws: spreads equal values over range partitions.
TIE = ("chain", "iteration")
HISTOGRAM_BINS = 30
DENSITY_POINTS = 512
# Interval widths of the interval plots.
POINT_INTERVAL_WIDTHS = [0.66, 0.95]


def _draws(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posterior_draws")


def _levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_levels")


def _area_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.area_draws(_draws(spark, data_dir), _levels(spark, data_dir))


def _model_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """(run_id, area) of every area in each run's model levels."""
    return (
        D.levels(_levels(spark, data_dir))
        .where(F.col("dimension") == "area")
        .select("run_id", F.col("label").alias("area"))
        .distinct()
    )


def retain_draws(
    spark: SparkSession, data_dir: str, burnin: int = D.BURNIN, thin: int = D.THIN, pattern: str | None = None
) -> DataFrame:
    """Draws after burn-in and thinning, re-exported blocks counted once, chains separate."""
    return D.retained(_draws(spark, data_dir), burnin, thin, pattern).select(
        "run_id", "chain", "iteration", "parameter", "value"
    )


def label_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct draw with its parameter's base name and area or provider label."""
    labelled = D.label_parameters(_draws(spark, data_dir).distinct(), _levels(spark, data_dir))
    return labelled.select("run_id", "chain", "iteration", "parameter", "base", "label", "value")


def area_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retained N_i draws in long form, labelled by area."""
    return _area_draws(spark, data_dir)


def posterior_mean_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posterior mean abundance and draw count per model area."""
    return _area_draws(spark, data_dir).groupBy(*AREA_KEYS).agg(
        F.avg("value").alias("posterior_mean"), F.count(F.lit(1)).alias("draws")
    )


def quantile_interval_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-tailed 95% interval of each area's abundance."""
    q = exact_quantiles(
        _area_draws(spark, data_dir), AREA_KEYS, "value", {"lower95": 0.025, "upper95": 0.975}, tiebreak=TIE
    )
    return q.select(*AREA_KEYS, "lower95", "upper95")


def hpd_interval_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """95% highest posterior density interval of each area's abundance."""
    return hpd_interval(_area_draws(spark, data_dir), AREA_KEYS, "value", HPD_PROB, "lower", "upper", tiebreak=TIE)


def chain_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly successive draws of each parameter depend on each other, and the thinning that would do."""
    return chains.chain_autocorrelation(D.retained(_draws(spark, data_dir)))


def convergence_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """R-hat and effective sample size per parameter across chains."""
    return D.convergence(D.retained(_draws(spark, data_dir)), PARAMETER_KEYS)


def total_per_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """National total per draw, summed within the draw."""
    return D.national_totals(D.retained(_draws(spark, data_dir)))


def national_total_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median, 66% and 95% equal-tailed and 95% highest-density intervals of the national total."""
    totals = D.national_totals(D.retained(_draws(spark, data_dir)))
    q = exact_quantiles(
        totals,
        ["run_id"],
        "total",
        {"median": 0.5, "q17": 0.17, "q83": 0.83, "q025": 0.025, "q975": 0.975},
        n="draws",
        tiebreak=TIE,
    )
    mean = totals.groupBy("run_id").agg(F.avg("total").alias("mean"))
    hpd = hpd_interval(totals, ["run_id"], "total", HPD_PROB, "hpd_lower", "hpd_upper", tiebreak=TIE)
    return (
        q.join(mean, "run_id")
        .join(hpd, "run_id", "left")
        .select("run_id", "draws", "mean", "median", "q17", "q83", "q025", "q975", "hpd_lower", "hpd_upper")
    )


def point_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median with 66% and 95% equal-tailed intervals for every parameter."""
    probs = {"median": 0.5}
    for w in POINT_INTERVAL_WIDTHS:
        tag = str(int(round(w * 100)))
        probs[f"lo{tag}"] = (1 - w) / 2
        probs[f"hi{tag}"] = (1 + w) / 2
    q = exact_quantiles(D.retained(_draws(spark, data_dir)), PARAMETER_KEYS, "value", probs, tiebreak=TIE)
    rows = F.array(
        *[
            F.struct(
                F.lit(w).alias("width"),
                F.col(f"lo{int(round(w * 100))}").alias("lower"),
                F.col(f"hi{int(round(w * 100))}").alias("upper"),
            )
            for w in POINT_INTERVAL_WIDTHS
        ]
    )
    return q.select(*PARAMETER_KEYS, "median", F.explode(rows).alias("r")).select(
        *PARAMETER_KEYS, "r.width", "median", "r.lower", "r.upper"
    )


def conflicting_runs(draws: DataFrame) -> DataFrame:
    """(run_id) of runs in which a (chain, iteration, parameter) key holds different values."""
    return (
        draws.groupBy("run_id", "chain", "iteration", "parameter")
        .agg(F.min("value").alias("__low"), F.max("value").alias("__high"))
        .where(F.col("__low") != F.col("__high"))
        .select("run_id")
        .distinct()
    )


def posterior_summary(draws: DataFrame) -> DataFrame:
    """Mean, sd, five quantiles and convergence of every parameter's retained draws.

    Runs with conflicting draws are left out; ``validate_draws`` reports them."""
    kept = D.retained(draws).join(conflicting_runs(draws), "run_id", "left_anti")
    q = exact_quantiles(
        kept, PARAMETER_KEYS, "value", {"q025": 0.025, "q25": 0.25, "q50": 0.5, "q75": 0.75, "q975": 0.975}, tiebreak=TIE
    )
    moments = kept.groupBy(*PARAMETER_KEYS).agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"))
    conv = D.convergence(kept, PARAMETER_KEYS).select(*PARAMETER_KEYS, "rhat", "n_eff")
    return q.join(moments, PARAMETER_KEYS).join(conv, PARAMETER_KEYS).select(
        *PARAMETER_KEYS, "n", "mean", "sd", "q025", "q25", "q50", "q75", "q975", "rhat", "n_eff"
    )


SUMMARY_SCHEMA = (
    "parameter string, run_id bigint, n bigint, mean double, sd double, q025 double, q25 double, "
    "q50 double, q75 double, q975 double, rhat double, n_eff double"
)


def summarize_posterior(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Posterior summary per (run, parameter), saved as CSV with the parameter as a labelled column."""
    path = out_dir or fresh_dir(spark, "posterior_summary")
    write_labelled(posterior_summary(_draws(spark, data_dir)), path, "parameter")
    back = read_labelled(spark, path, SUMMARY_SCHEMA)
    return back.select(*PARAMETER_KEYS, "n", "mean", "sd", "q025", "q25", "q50", "q75", "q975", "rhat", "n_eff")


def validate_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: chains, parameters, iteration counts per chain, repeated rows,
    conflicting keys and missing (chain, iteration, parameter) cells."""
    draws = _draws(spark, data_dir)
    rows = draws.groupBy("run_id").agg(F.count(F.lit(1)).alias("__rows"))
    distinct_rows = draws.distinct()
    unique = distinct_rows.groupBy("run_id").agg(F.count(F.lit(1)).alias("__distinct"))
    keys = distinct_rows.groupBy("run_id", "chain", "iteration", "parameter").agg(F.count(F.lit(1)).alias("__values"))
    key_stats = keys.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("__keys"), F.count(F.when(F.col("__values") > 1, 1)).alias("conflicting_keys")
    )
    per_chain = (
        draws.select("run_id", "chain", "iteration").distinct().groupBy("run_id", "chain").agg(F.count(F.lit(1)).alias("its"))
    )
    chains = per_chain.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("chains"),
        F.min("its").alias("min_iterations"),
        F.max("its").alias("max_iterations"),
        F.sum("its").alias("__chain_its"),
    )
    params = draws.select("run_id", "parameter").distinct().groupBy("run_id").agg(F.count(F.lit(1)).alias("parameters"))
    out = rows.join(unique, "run_id").join(key_stats, "run_id").join(chains, "run_id").join(params, "run_id")
    return out.select(
        "run_id",
        "chains",
        "parameters",
        "min_iterations",
        "max_iterations",
        (F.col("__rows") - F.col("__distinct")).alias("repeated_rows"),
        "conflicting_keys",
        (F.col("__chain_its") * F.col("parameters") - F.col("__keys")).alias("missing_cells"),
    )


def draw_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """30 equal-width bins of each run's national-total draws."""
    totals = D.national_totals(D.retained(_draws(spark, data_dir)))
    return D.histogram(totals, ["run_id"], "total", HISTOGRAM_BINS)


def draw_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of each area's abundance draws on a 512-point grid."""
    return D.gaussian_density(_area_draws(spark, data_dir), AREA_KEYS, "value", DENSITY_POINTS, tiebreak=TIE)


def draws_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (run, area): its retained draws as a vector ordered by (chain, iteration)."""
    ordered = F.array_sort(F.collect_list(F.struct("chain", "iteration", "value")))
    return (
        _area_draws(spark, data_dir)
        .groupBy(*AREA_KEYS)
        .agg(ordered.alias("__d"))
        .select(
            *AREA_KEYS,
            F.size("__d").cast("long").alias("draws"),
            F.transform("__d", lambda d: d["value"]).alias("values"),
        )
    )


def approx_draw_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 2.5%, 50% and 97.5% quantiles per parameter; rank error at most n / accuracy."""
    kept = D.retained(_draws(spark, data_dir))
    q = F.percentile_approx("value", [0.025, 0.5, 0.975], accuracy)
    return kept.groupBy(*PARAMETER_KEYS).agg(F.count(F.lit(1)).alias("n"), q.alias("__q")).select(
        *PARAMETER_KEYS, "n", F.col("__q")[0].alias("q025"), F.col("__q")[1].alias("q50"), F.col("__q")[2].alias("q975")
    )


def _nonzero_population(spark: SparkSession, data_dir: str) -> DataFrame:
    pop = population(spark, data_dir, check_unique=True)
    return pop.select("area", F.when(F.col("human_pop") != 0, F.col("human_pop")).alias("human_pop"))


def per_capita_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each retained area draw divided by the area's human population."""
    pop = population(spark, data_dir)
    return _area_draws(spark, data_dir).join(pop, "area", "left").select(
        "run_id", "chain", "iteration", "area", F.try_divide(F.col("value"), F.col("human_pop")).alias("per_capita")
    )


def per_capita_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean dogs per person with an equal-tailed 95% interval, per model area."""
    pop = _nonzero_population(spark, data_dir)
    ratios = (
        _area_draws(spark, data_dir)
        .join(pop.where(F.col("human_pop").isNotNull()), "area")
        .select(*AREA_KEYS, *TIE, (F.col("value") / F.col("human_pop")).alias("ratio"))
    )
    q = exact_quantiles(ratios, AREA_KEYS, "ratio", {"lower95": 0.025, "upper95": 0.975}, tiebreak=TIE)
    mean = ratios.groupBy(*AREA_KEYS).agg(F.avg("ratio").alias("posterior_mean"))
    return (
        _model_areas(spark, data_dir)
        .join(mean, AREA_KEYS, "left")
        .join(q, AREA_KEYS, "left")
        .join(pop, "area", "left")
        .select(*AREA_KEYS, "posterior_mean", "lower95", "upper95", "human_pop")
    )


def _mean_and_hpd(spark: SparkSession, data_dir: str) -> DataFrame:
    draws = _area_draws(spark, data_dir)
    mean = draws.groupBy(*AREA_KEYS).agg(F.avg("value").alias("posterior_mean"))
    hpd = hpd_interval(draws, AREA_KEYS, "value", HPD_PROB, "lower95", "upper95", tiebreak=TIE)
    return _model_areas(spark, data_dir).join(mean, AREA_KEYS, "left").join(hpd, AREA_KEYS, "left")


def area_abundance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model area: posterior mean, 95% HPD interval, raw register count,
    previous estimate and human population, all attached by area label."""
    raw = (
        read_register(spark, data_dir)
        .where(F.col("postcode_area").isNotNull())
        .groupBy(F.col("postcode_area").alias("area"))
        .agg(F.count(F.lit(1)).alias("raw_data"))
    )
    est = estimates(spark, data_dir, check_unique=True).select("area", "previous_estimate")
    pop = population(spark, data_dir, check_unique=True)
    return (
        _mean_and_hpd(spark, data_dir)
        .join(raw, "area", "left")
        .join(est, "area", "left")
        .join(pop, "area", "left")
        .select(
            *AREA_KEYS,
            "posterior_mean",
            "lower95",
            "upper95",
            F.coalesce(F.col("raw_data"), F.lit(0)).cast("long").alias("raw_data"),
            "previous_estimate",
            "human_pop",
        )
    )


def estimate_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model estimate and HPD interval against the previous estimate: the gap from the
    identity line and whether the interval covers the previous value."""
    est = estimates(spark, data_dir, check_unique=True).select("area", "previous_estimate")
    prev = F.col("previous_estimate")
    return (
        _mean_and_hpd(spark, data_dir)
        .join(est, "area", "left")
        .select(
            *AREA_KEYS,
            "posterior_mean",
            "lower95",
            "upper95",
            "previous_estimate",
            (F.col("posterior_mean") - prev).alias("gap_to_previous"),
            F.when(prev.isNotNull(), (F.col("lower95") <= prev) & (prev <= F.col("upper95"))).alias("covers"),
        )
    )


def human_pop_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quadratic least-squares trend of posterior mean abundance on human population, per run."""
    means = _area_draws(spark, data_dir).groupBy(*AREA_KEYS).agg(F.avg("value").alias("y"))
    data = means.join(population(spark, data_dir, check_unique=True), "area").select(*AREA_KEYS, F.col("human_pop").cast("double").alias("x"), "y")
    return D.quadratic_fit(data, ["run_id"], "x", "y", carry=["area"])


def report_number_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posterior mean abundance and human population written with thousands separators."""
    means = _area_draws(spark, data_dir).groupBy(*AREA_KEYS).agg(F.avg("value").alias("posterior_mean"))
    return (
        _model_areas(spark, data_dir)
        .join(means, AREA_KEYS, "left")
        .join(population(spark, data_dir), "area", "left")
        .select(*AREA_KEYS, with_commas("posterior_mean").alias("mean_label"), with_commas("human_pop").alias("pop_label"))
    )


def provider_detection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each provider's detection probability at average human population across draws."""
    kept = D.retained(_draws(spark, data_dir))
    p0 = D.indexed(kept, "alpha", _levels(spark, data_dir), "provider", "provider").select(
        "run_id", "provider", *TIE, inv_logit("value").alias("p0")
    )
    q = exact_quantiles(p0, ["run_id", "provider"], "p0", {"q025": 0.025, "q975": 0.975}, tiebreak=TIE)
    mean = p0.groupBy("run_id", "provider").agg(F.avg("p0").alias("mean"))
    return mean.join(q, ["run_id", "provider"]).select("run_id", "provider", "mean", "q025", "q975")
