"""Jobs that profile and check pooled provider records before merging."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.functions.records import is_sparse, is_year_month, missing_count
from tallyho.schemas import PAYLOAD_COLUMNS, RECORD_SCHEMA
from tallyho.session import fresh_dir
from tallyho.sources import csv as csv_io
from tallyho.sources.tables import read_records

# Statuses a usable record may carry, exactly as written.
VALID_STATUSES = ["Alive", "Dead"]
PREVIEW_ROWS = 6


def record_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of the pooled records."""
    records = read_records(spark, data_dir)
    return records.agg(F.count(F.lit(1)).alias("rows"), F.lit(len(records.columns)).cast("int").alias("columns"))


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """(column_name, present, fraction) for every column, from one aggregate pass."""
    records = read_records(spark, data_dir)
    cols = records.columns
    counts = records.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(c)).alias(c) for c in cols])
    long = counts.unpivot("__rows", cols, "column_name", "present")
    return long.select(
        "column_name",
        F.col("present").cast("long").alias("present"),
        F.try_divide(F.col("present").cast("double"), F.col("__rows").cast("double")).alias("fraction"),
    )


def birth_month_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every birth-month value (null included) with its record count and validity."""
    return (
        read_records(spark, data_dir)
        .groupBy("birth_month")
        .agg(F.count(F.lit(1)).alias("records"))
        .withColumn("valid", is_year_month("birth_month"))
    )


def preview_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first six records in input order."""
    return read_records(spark, data_dir).orderBy("record_id").limit(PREVIEW_ROWS)


def failed_rules() -> Column:
    """Names of the match-field rules that a record fails."""
    status = F.col("status")
    bad_status = status.isNotNull() & ~status.isin(VALID_STATUSES)
    return F.array_compact(F.array(F.when(~is_year_month("birth_month"), F.lit("birth_month")), F.when(bad_status, F.lit("status"))))


def validate_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Failed rules per record; failing records go to a quarantine table and the
    others pass on unchanged to a clean table, both under ``out_dir``."""
    root = out_dir or fresh_dir(spark, "validate_records")
    records = read_records(spark, data_dir)
    records.where(F.size(failed_rules()) > 0).write.parquet(f"{root}/quarantine")
    records.where(F.size(failed_rules()) == 0).write.parquet(f"{root}/passed")
    quarantined = spark.read.schema(records.schema).parquet(f"{root}/quarantine")
    return quarantined.select("record_id", F.explode(failed_rules()).alias("rule"))


def sparse_record_split(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Missing-field count per record; dense and sparse records are written to separate
    outputs, and the result is read back from both."""
    root = out_dir or fresh_dir(spark, "sparse_split")
    tagged = read_records(spark, data_dir).withColumn("missing", missing_count(PAYLOAD_COLUMNS)).withColumn(
        "sparse", is_sparse("missing")
    )
    tagged.write.partitionBy("sparse").parquet(root)
    back = spark.read.parquet(root)
    return back.select("record_id", F.col("missing").cast("int").alias("missing"), F.col("sparse").cast("boolean"))


def export_records_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write records as headed CSV without an index column and read them back with their types."""
    path = out_dir or fresh_dir(spark, "records_csv")
    csv_io.write_records(read_records(spark, data_dir), path)
    return csv_io.read_records(spark, path, RECORD_SCHEMA)


def approx_distinct_chips_per_area(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct chips per area; one partial-aggregated pass."""
    records = read_records(spark, data_dir)
    return (
        records.where(F.col("postcode_area").isNotNull())
        .groupBy(F.col("postcode_area").alias("area"))
        .agg(F.approx_count_distinct("chip", rsd).cast("long").alias("chips_estimate"))
    )


def provider_pair_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chips reported by both providers, for every unordered pair of providers.

    Each chip's set of providers (at most the number of providers) is built
    once; identical sets are counted together before pairs are expanded, so the
    pair expansion runs over distinct provider sets, not over chips.
    """
    records = read_records(spark, data_dir)
    held = (
        records.select("provider", F.explode(F.array("chip", "chip2")).alias("chip"))
        .where(F.col("chip").isNotNull())
        .distinct()
    )
    sets = held.groupBy("chip").agg(F.sort_array(F.collect_set("provider")).alias("ps"))
    set_sizes = sets.groupBy("ps").agg(F.count(F.lit(1)).alias("chips"))
    shared = (
        set_sizes.select(F.explode(_pairs(F.col("ps"))).alias("pair"), "chips")
        .groupBy(F.col("pair.a").alias("provider_a"), F.col("pair.b").alias("provider_b"))
        .agg(F.sum("chips").alias("shared_chips"))
    )
    all_pairs = (
        records.agg(F.sort_array(F.collect_set("provider")).alias("ps"))
        .select(F.explode(_pairs(F.col("ps"))).alias("pair"))
        .select(F.col("pair.a").alias("provider_a"), F.col("pair.b").alias("provider_b"))
    )
    return all_pairs.join(shared, ["provider_a", "provider_b"], "left").select(
        "provider_a", "provider_b", F.coalesce(F.col("shared_chips"), F.lit(0)).cast("long").alias("shared_chips")
    )


def _pairs(arr):
    """Array of structs (a, b) for every a before b in the sorted array ``arr``."""
    return F.flatten(
        F.transform(
            arr,
            lambda x, i: F.transform(
                F.slice(arr, i + 2, F.greatest(F.size(arr) - i - 1, F.lit(0))),
                lambda y: F.struct(x.alias("a"), y.alias("b")),
            ),
        )
    )
