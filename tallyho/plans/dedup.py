"""De-duplication jobs over pooled provider records.

The literal jobs reproduce the original four-phase workflow as it computes;
the clustered jobs link records into clusters of the same dog and merge them.
See ``tallyho.operators.dedup`` for both readings.
"""

from __future__ import annotations

import unicodedata
from functools import reduce
from operator import and_

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from tallyho.functions.records import has_several_values, record_order
from tallyho.operators import dedup as ops
from tallyho.operators import near_matches
from tallyho.operators.components import connected_components
from tallyho.operators.grid import grid, zero_filled
from tallyho.schemas import RECORD_COLUMNS, RECORD_SCHEMA
from tallyho.session import checkpoint_root, fresh_dir
from tallyho.sources import csv as csv_io
from tallyho.sources.tables import read_records

LITERAL_SCHEMA = StructType(
    RECORD_SCHEMA.fields + [StructField("missing", IntegerType()), StructField("chip_yes", BooleanType())]
)


def exact_copy_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phase 1: exact dense copies removed, sparse rows spared, ``missing`` and ``sparse`` added."""
    return ops.exact_copy_removal(read_records(spark, data_dir))


def chip_key_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phase 2: first record per chip key with a conflict-aware status."""
    return ops.chip_key_merge(read_records(spark, data_dir)).select(*RECORD_COLUMNS)


def alias_merge_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phase 3 as originally computed, over the phase-2 output."""
    checkpoint_root(spark)
    merged = ops.chip_key_merge(read_records(spark, data_dir)).checkpoint()
    return ops.alias_merge_literal(merged).select(*RECORD_COLUMNS)


def postcode_merge_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phase 4 as originally computed, over the output of the first three phases."""
    return ops.literal_output(ops.literal_phases(read_records(spark, data_dir))["postcode"])


def dedup_records_literal(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All four literal phases; the survivors are written as headed CSV and read back."""
    path = out_dir or fresh_dir(spark, "dedup_literal")
    final = ops.literal_output(ops.literal_phases(read_records(spark, data_dir))["postcode"])
    csv_io.write_records(final, path)
    return csv_io.read_records(spark, path, LITERAL_SCHEMA)


def dedup_phase_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows remaining after each literal phase, starting with the input."""
    records = read_records(spark, data_dir)
    phases = ops.literal_phases(records)
    sizes = [("input", records.count())] + [(name, df.count()) for name, df in phases.items()]
    return spark.createDataFrame(
        [(i, name, n) for i, (name, n) in enumerate(sizes)], "phase int, phase_name string, rows bigint"
    )


def alias_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of records linked through first and second chips within equal B."""
    records = read_records(spark, data_dir).where(F.col("chip").isNotNull() | F.col("chip2").isNotNull())
    members = records.select(
        F.col("record_id").alias("node"),
        *ops.B,
        F.explode(F.array_distinct(F.filter(F.array("chip", "chip2"), lambda v: v.isNotNull()))).alias("value"),
    )
    labels = connected_components(members, "node", ops.B + ["value"])
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("record_id"), F.col("label").alias("component_id"), "component_size"
    )


def postcode_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target of each chipless record at a postcode: first chipped record, else first chipless one."""
    return ops.postcode_targets(read_records(spark, data_dir))


def _clustered(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    records = ops.with_missing(read_records(spark, data_dir))
    return records, ops.cluster_labels(records)


def merged_register(records: DataFrame) -> DataFrame:
    """Cluster and merge records: one row per dog with ``members``."""
    r = ops.with_missing(records)
    return ops.merge_clusters(r, ops.cluster_labels(r))


def dedup_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merged register, one row per cluster. Raw records are read with an explicit
    schema; the register is written as a Parquet table with a per-phase row-count log."""
    root = out_dir or fresh_dir(spark, "dedup")
    records = ops.with_missing(read_records(spark, data_dir))
    labels, phases = ops.labels_and_phase_rows(records)
    ops.merge_clusters(records, labels).write.parquet(f"{root}/register")
    register = spark.read.parquet(f"{root}/register")
    log = [(i, *phase) for i, phase in enumerate([("input", records.count()), *phases, ("postcode", register.count())])]
    spark.createDataFrame(log, "phase int, phase_name string, rows bigint").coalesce(1).write.parquet(f"{root}/row_counts")
    return register


def dedup_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record mapped to its cluster's surviving record."""
    records, labels = _clustered(spark, data_dir)
    return ops.crosswalk(records, labels)


def provider_merge_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider: records, survivors, records merged away and clusters shared with other providers."""
    records, labels = _clustered(spark, data_dir)
    held = (
        records.select("record_id", "sparse", "provider")
        .join(labels, "record_id")
        .groupBy("label", "provider")
        .agg(F.count(F.lit(1)).alias("__records"), F.min(record_order()).alias("__first"))
    )
    clusters = held.groupBy("label").agg(F.min("__first").alias("__head"), F.count("provider").alias("__providers"))
    survivors = F.count_if(F.col("__first") == F.col("__head"))
    counts = held.join(clusters, "label").groupBy("provider").agg(
        F.sum("__records").alias("records"),
        survivors.alias("survivors"),
        F.count_if((F.col("__providers") >= 2) & F.col("provider").isNotNull()).alias("shared_clusters"),
    )
    return counts.select(
        "provider", "records", "survivors", (F.col("records") - F.col("survivors")).alias("merged_away"), "shared_clusters"
    )


def records_to_area_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge raw records, then count survivors per (area, provider), zero cells included."""
    records, labels = _clustered(spark, data_dir)
    first = F.min_by(F.struct("postcode_area", "provider"), record_order())
    survivors = (
        records.join(labels, "record_id")
        .groupBy("label")
        .agg(first.alias("first"))
        .select(F.col("first.postcode_area").alias("area"), "first.provider")
        .checkpoint()
    )
    counts = (
        survivors.where(F.col("area").isNotNull() & F.col("provider").isNotNull())
        .groupBy("area", "provider")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return zero_filled(grid(survivors, "area", survivors, "provider"), counts, ["area", "provider"])


def status_conflict_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chip keys whose records disagree on status, for review before merging."""
    return ops.status_conflict_groups(read_records(spark, data_dir))


def mark_chip_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with the size of its chip-key group; nothing is removed."""
    return ops.mark_chip_key_duplicates(read_records(spark, data_dir))


def alias_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second-chip entries that break alias merging: self, swapped and colliding aliases."""
    return ops.alias_anomalies(read_records(spark, data_dir))


def chipless_identity_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identities whose chipless records sit at two or more postcodes."""
    return ops.chipless_identity_collisions(read_records(spark, data_dir))


def cluster_status_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters whose records disagree on status: survivor, size, the sorted distinct
    non-null statuses, whether any status is missing, and the merged status, so the
    rule that a recorded death wins can be reviewed before the register is used."""
    records, labels = _clustered(spark, data_dir)
    status = F.col("status")
    grouped = records.join(labels, "record_id").groupBy("label").agg(
        F.min_by("record_id", record_order()).alias("survivor_id"),
        F.count(F.lit(1)).alias("members"),
        F.sort_array(F.collect_set(status)).alias("statuses"),
        F.max(status.isNull()).alias("null_status"),
        F.max((status == F.lit("Dead")).cast("int")).alias("__dead"),
        F.min_by(status, F.when(status.isNotNull(), record_order())).alias("__first"),
        has_several_values("status").alias("__conflict"),
    )
    merged = F.when(F.col("__dead") == 1, F.lit("Dead")).otherwise(F.col("__first"))
    return grouped.where("__conflict").select(
        "survivor_id", "members", "statuses", "null_status", merged.alias("merged_status")
    )


def capture_recapture_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower bound on each area's dogs, those that no provider reported included.

    A dog is captured once by each provider that reports it. The bias-corrected Chao2
    estimator infers the unseen dogs from those captured once and twice."""
    records, labels = _clustered(spark, data_dir)
    providers = read_records(spark, data_dir).select(F.count_distinct("provider").cast("double")).scalar()
    dogs = records.join(labels, "record_id").groupBy("label").agg(
        F.min_by("postcode_area", record_order()).alias("area"), F.size(F.collect_set("provider")).alias("captures")
    )
    counts = dogs.where(F.col("area").isNotNull()).groupBy("area").agg(
        F.count(F.lit(1)).alias("dogs"),
        F.count(F.when(F.col("captures") == 1, 1)).alias("f1"),
        F.count(F.when(F.col("captures") == 2, 1)).alias("f2"),
    )
    f1, f2 = F.col("f1"), F.col("f2")
    unseen = (providers - 1) / providers * f1 * (f1 - 1) / (2 * (f2 + 1))
    return counts.select("area", "dogs", "f1", "f2", (F.col("dogs") + unseen).alias("estimate"))


def _plain_chip(chip: Column) -> Column:
    return F.upper(F.regexp_replace(chip, r"(?U)\s+", ""))


@F.pandas_udf(BooleanType())
def _spelled_alike(values: pd.Series) -> pd.Series:
    """Whether texts are equal apart from case, white space and accents."""

    def plain(text: str) -> str:
        letters = unicodedata.normalize("NFD", text)
        return "".join(c for c in letters if not (unicodedata.combining(c) or c.isspace())).casefold()

    return values.map(lambda texts: len({plain(t) for t in texts}) <= 1)


def residual_chip_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Microchips that several merged dogs still share, with the identity fields that kept
    the dogs apart and whether these differ in spelling only."""
    merged = dedup_records(spark, data_dir)
    chips = F.array_distinct(F.transform(F.array_compact(F.array("chip", "chip2")), _plain_chip))
    held = merged.select("record_id", *ops.B, F.explode(chips).alias("plain")).where(F.col("plain") != "")
    shared = held.groupBy("plain").agg(
        F.count(F.lit(1)).alias("dogs"),
        F.sort_array(F.collect_list("record_id")).alias("record_ids"),
        *[F.collect_set(c).alias(c) for c in ops.B],
        *[has_several_values(c).alias(f"{c}_differs") for c in ops.B],
        *[F.max(F.col(c).isNull()).alias(f"{c}_missing") for c in ops.B],
    ).where(F.col("dogs") >= 2)
    differs = F.array_compact(F.array(*[F.when(F.col(f"{c}_differs"), F.lit(c)) for c in ops.B]))
    alike = [~F.col(f"{c}_differs") | (~F.col(f"{c}_missing") & _spelled_alike(c)) for c in ops.B]
    return shared.select(
        F.col("plain").alias("chip"), "dogs", "record_ids", differs.alias("differs"), reduce(and_, alike).alias("spelling_only")
    )


def likely_missed_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of merged dogs that a typing difference in name, postcode or birth month may have kept apart."""
    return near_matches.likely_missed_duplicates(dedup_records(spark, data_dir))
