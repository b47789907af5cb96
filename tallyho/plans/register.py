"""Jobs over the de-duplicated register: count tables, totals, cohort, level codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.operators.grid import grid, zero_filled
from tallyho.operators.ranking import group_cumulative_sum, group_positions
from tallyho.schemas import REGISTER_CATEGORIES
from tallyho.session import fresh_dir
from tallyho.sources.csv import read_labelled, write_labelled
from tallyho.sources.tables import read_register

# The anonymised provider codes the abundance model takes as matrix columns.
MODEL_PROVIDERS = [f"S{i:02d}" for i in range(1, 12)]

COHORT_MAX_AGE = 18.3

# Dogs without a death are known to be alive on the day of the extract.
EXTRACT_DATE = "2020-09-16"
# The lifespan limit is the age that this share of dogs outlives.
SURVIVAL_LIMIT = 0.05


def _keyed(register: DataFrame) -> DataFrame:
    return register.where(F.col("postcode_area").isNotNull() & F.col("provider").isNotNull())


def area_provider_counts(register: DataFrame) -> DataFrame:
    """(area, provider, n) for every non-null area crossed with every non-null provider, zeros included."""
    counts = (
        _keyed(register).groupBy(F.col("postcode_area").alias("area"), "provider").agg(F.count(F.lit(1)).alias("n"))
    )
    cells = grid(register.select(F.col("postcode_area").alias("area")), "area", register, "provider")
    return zero_filled(cells, counts, ["area", "provider"])


def wide_counts(register: DataFrame, providers: list[str]) -> DataFrame:
    """One row per non-null area, one count column per listed provider."""
    area = F.col("postcode_area")
    return (
        register.where(area.isNotNull())
        .groupBy(area.alias("area"))
        .agg(*[F.count(F.when(F.col("provider") == p, F.lit(1))).alias(p) for p in providers])
    )


def living_cohort(register: DataFrame, max_age: float = COHORT_MAX_AGE) -> DataFrame:
    """Alive (exactly) and at most ``max_age`` years old; null ages and statuses drop out."""
    return register.where(
        F.col("age_yrs").isNotNull() & (F.col("age_yrs") <= max_age) & (F.col("status") == F.lit("Alive"))
    )


def tabulate_area_provider(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Register counts per (area, provider), zeros included; the area-by-provider
    matrix is also written as CSV with the area as a labelled first column."""
    register = read_register(spark, data_dir)
    long = area_provider_counts(register).cache()
    providers = [r[0] for r in long.select("provider").distinct().orderBy("provider").collect()]
    matrix = long.groupBy("area").pivot("provider", providers).agg(F.first("n"))
    write_labelled(matrix, out_dir or fresh_dir(spark, "area_provider_matrix"), "area")
    return long


def count_matrix_wide(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Area-by-provider matrix with columns S01..S11, written as CSV and read back."""
    register = read_register(spark, data_dir)
    path = out_dir or fresh_dir(spark, "count_matrix")
    write_labelled(wide_counts(register, MODEL_PROVIDERS), path, "area")
    schema = "area string, " + ", ".join(f"{p} bigint" for p in MODEL_PROVIDERS)
    return read_labelled(spark, path, schema)


def area_row_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register rows per area (area and provider non-null) and the starting abundance, one above."""
    return (
        _keyed(read_register(spark, data_dir))
        .groupBy(F.col("postcode_area").alias("area"))
        .agg(F.count(F.lit(1)).alias("raw_total"))
        .withColumn("start_value", F.col("raw_total") + 1)
    )


def grand_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of all area-by-provider cells: rows with both keys non-null."""
    return _keyed(read_register(spark, data_dir)).agg(F.count(F.lit(1)).alias("total"))


def cohort_area_provider_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Living-cohort counts on the whole register's grid of areas and providers."""
    register = read_register(spark, data_dir)
    counts = (
        _keyed(living_cohort(register))
        .groupBy(F.col("postcode_area").alias("area"), "provider")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    cells = grid(register.select(F.col("postcode_area").alias("area")), "area", register, "provider")
    return zero_filled(cells, counts, ["area", "provider"])


def living_cohort_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register dogs alive and at most 18.3 years old, all columns unchanged."""
    return living_cohort(read_register(spark, data_dir))


def encode_register_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """(column_name, level, code, records): sorted levels of each categorical column
    with 1-based codes. One scan feeds all columns; codes come from distributed ranks."""
    register = read_register(spark, data_dir)
    pairs = register.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("level")) for c in REGISTER_CATEGORIES])
        ).alias("p")
    ).select("p.*")
    levels = pairs.where(F.col("level").isNotNull()).groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("records"))
    coded = group_positions(levels, ["column_name"], ["level"], pos="code")
    return coded.select("column_name", "level", F.col("code").cast("int").alias("code"), "records")


def lifespan_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product-limit survival of register dogs by age in days, one row per age at which a dog died.

    Dogs still alive leave the sample at the date of the extract. ``is_limit`` marks the
    first age by which 95% have died. Rows without two real dates in order are skipped."""
    birth, end = _real_date("date_of_birth"), _real_date("termination_date")
    dead = F.col("status") == "Dead"
    leaves = F.when(dead, end).when(F.col("status") == "Alive", F.lit(EXTRACT_DATE).cast("date"))
    ages = (
        read_register(spark, data_dir)
        .select(F.date_diff(leaves, birth).alias("age_days"), dead.alias("dead"))
        .where(F.col("age_days") >= 0)
        .groupBy("age_days")
        .agg(F.count(F.lit(1)).alias("leaving"), F.count(F.when(F.col("dead"), 1)).alias("deaths"))
    )
    so_far = group_cumulative_sum(ages, [], ["age_days"], "leaving", "so_far")
    total = ages.select(F.sum("leaving")).scalar()
    at_risk = so_far.where(F.col("deaths") > 0).select(
        "age_days", (total - F.col("so_far") + F.col("leaving")).cast("long").alias("at_risk"), "deaths"
    )
    # The product is taken as a sum of logarithms; ln 0 is written out, as Spark's log gives null.
    survived = F.when(F.col("deaths") < F.col("at_risk"), F.log1p(-F.col("deaths") / F.col("at_risk"))).otherwise(float("-inf"))
    curve = group_cumulative_sum(at_risk.withColumn("log", survived), [], ["age_days"], "log", "log_survival")
    curve = curve.select("age_days", "at_risk", "deaths", F.exp("log_survival").alias("survival"))
    # Rounding in the logarithms must not move a survival of exactly the limit above it.
    reached = F.col("survival") <= SURVIVAL_LIMIT * (1 + 1e-9)
    limit = curve.where(reached).select(F.min("age_days")).scalar()
    return curve.withColumn("is_limit", F.coalesce(F.col("age_days") == limit, F.lit(False)))


def _real_date(c: str) -> Column:
    return F.when(F.col(c).rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.col(c).try_cast("date"))
