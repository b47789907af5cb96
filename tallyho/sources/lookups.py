"""Area lookups: previous dog estimates and human population per area.

Lookup values arrive as text. ``NA``, blanks and anything that is not a plain
decimal number are missing; populations are truncated toward zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.functions.numbers import parse_double, parse_whole
from tallyho.sources.tables import read_table


class RepeatedLookupKey(ValueError):
    pass


def require_unique(df: DataFrame, key: str, what: str) -> DataFrame:
    """Fail when ``key`` repeats in ``df``; attaching by key would otherwise fan out rows.
    Lookups are attached by key, never by position, and must be unique in it."""
    repeated = df.groupBy(key).count().where(F.col("count") > 1).limit(3).collect()
    if repeated:
        raise RepeatedLookupKey(f"{what}: repeated {key} {[r[key] for r in repeated]}")
    return df


def population(spark: SparkSession, data_dir: str, check_unique: bool = False) -> DataFrame:
    """(area, human_pop): human population per area label, parsed and truncated."""
    raw = read_table(spark, data_dir, "area_population")
    if check_unique:
        require_unique(raw, "area_label", "area_population")
    return raw.select(F.col("area_label").alias("area"), parse_whole("human_population_2011").alias("human_pop"))


def estimates(spark: SparkSession, data_dir: str, check_unique: bool = False) -> DataFrame:
    """(area, previous_estimate, previous_whole): the earlier dog estimate per area label."""
    raw = read_table(spark, data_dir, "prior_dog_estimates")
    if check_unique:
        require_unique(raw, "area_label", "prior_dog_estimates")
    return raw.select(
        F.col("area_label").alias("area"),
        parse_double("total_dogs").alias("previous_estimate"),
        parse_whole("total_dogs").alias("previous_whole"),
    )


def standardized_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """(area, human_pop, z): z is (human_pop - mean) / sd over the non-null populations,
    sd with divisor n - 1. The two moments are scalar subqueries, not a join."""
    pop = population(spark, data_dir)
    mean = pop.select(F.avg("human_pop")).scalar()
    sd = pop.select(F.stddev_samp("human_pop")).scalar()
    return pop.select("area", "human_pop", F.try_divide(F.col("human_pop") - mean, sd).alias("z"))
