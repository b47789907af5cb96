"""Jobs over the two area lookups and their agreement with the register and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.sources.lookups import estimates, population, standardized_population
from tallyho.sources.tables import read_register, read_table


def area_covariates(spark: SparkSession, data_dir: str) -> DataFrame:
    """(area, human_pop, z, previous_estimate) for every label in either lookup.
    A repeated label in a lookup is an error."""
    population(spark, data_dir, check_unique=True)
    est = estimates(spark, data_dir, check_unique=True).select("area", "previous_estimate")
    pop = standardized_population(spark, data_dir)
    return pop.join(est, "area", "full_outer").select("area", "human_pop", "z", "previous_estimate")


def lookup_integer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of the truncated lookup values: null when any value is missing,
    with the sum of known values and the count of missing ones beside it."""

    def totals(df: DataFrame, value: str, prefix: str) -> DataFrame:
        v = F.col(value)
        missing = F.count(F.lit(1)) - F.count(v)
        known = F.coalesce(F.sum(v), F.lit(0).cast("long"))
        return df.agg(
            F.when(missing == 0, known).alias(f"{prefix}_total"),
            known.alias(f"{prefix}_known"),
            missing.alias(f"{prefix}_missing"),
        )

    dogs = totals(estimates(spark, data_dir), "previous_whole", "dogs")
    human = totals(population(spark, data_dir), "human_pop", "human")
    return dogs.select(
        "*", *[human.select(c).scalar().alias(c) for c in ("human_total", "human_known", "human_missing")]
    )


def lookup_alignment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area label found anywhere: register rows and presence in each lookup and model run."""
    register = read_register(spark, data_dir).where(F.col("postcode_area").isNotNull())
    sources = (
        register.select(F.col("postcode_area").alias("area"), F.lit("register").alias("src"))
        .unionByName(read_table(spark, data_dir, "area_population").select(F.col("area_label").alias("area"), F.lit("population").alias("src")))
        .unionByName(read_table(spark, data_dir, "prior_dog_estimates").select(F.col("area_label").alias("area"), F.lit("estimates").alias("src")))
        .unionByName(
            read_table(spark, data_dir, "model_levels")
            .where(F.col("dimension") == "area")
            .select(F.col("label").alias("area"), F.lit("model").alias("src"))
        )
    )
    src = F.col("src")
    return (
        sources.where(F.col("area").isNotNull())
        .groupBy("area")
        .agg(
            F.count(F.when(src == "register", 1)).alias("register_rows"),
            (F.count(F.when(src == "population", 1)) > 0).alias("in_population"),
            (F.count(F.when(src == "estimates", 1)) > 0).alias("in_estimates"),
            (F.count(F.when(src == "model", 1)) > 0).alias("in_model"),
            F.count(F.when(src == "population", 1)).alias("population_rows"),
            F.count(F.when(src == "estimates", 1)).alias("estimate_rows"),
        )
    )
