"""Streaming intake counts: records and distinct chips per provider and arrival day,
and registrations per area in weekly event-time windows with late arrivals counted.

Each micro-batch is reduced to exact partial aggregates keyed finely enough to
merge (chip-level for distinct counts); the result table sums the partials. No
watermark is set, so rows arriving long after their window are counted, and
state never sits in one task: the partials are ordinary grouped aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.functions.records import is_sparse, missing_count
from tallyho.schemas import PAYLOAD_COLUMNS
from tallyho.session import fresh_dir
from tallyho.streaming.feed import MICROS_PER_DAY, committed_batches, run_available, stored_records, utc_day, write_batch

WINDOW = "7 days"
LATE_AFTER_DAYS = 14


def intake_partials(batch: DataFrame) -> DataFrame:
    """(provider, day, chip, records, sparse_records) for one batch."""
    return (
        batch.select(
            "provider",
            utc_day("received_at").alias("day"),
            "chip",
            is_sparse(missing_count(PAYLOAD_COLUMNS)).cast("long").alias("sparse"),
        )
        .groupBy("provider", "day", "chip")
        .agg(F.count(F.lit(1)).alias("records"), F.sum("sparse").alias("sparse_records"))
    )


def intake_table(partials: DataFrame) -> DataFrame:
    """Merge partials into (provider, day, records, chips, sparse_records)."""
    per_chip = partials.groupBy("provider", "day", "chip").agg(
        F.sum("records").alias("records"), F.sum("sparse_records").alias("sparse_records")
    )
    return per_chip.groupBy("provider", "day").agg(
        F.sum("records").cast("long").alias("records"),
        F.count("chip").cast("long").alias("chips"),
        F.sum("sparse_records").cast("long").alias("sparse_records"),
    )


def window_partials(batch: DataFrame) -> DataFrame:
    """(window_start, area, records, late) for one batch; rows without an event time are skipped."""
    w = F.window("registered_on", WINDOW)
    # In exact time: a day across a clock change still has 24 hours.
    late = F.unix_micros("received_at") > F.unix_micros("w.end") + F.lit(LATE_AFTER_DAYS * MICROS_PER_DAY)
    return (
        batch.where(F.col("registered_on").isNotNull())
        .select(w.alias("w"), F.col("postcode_area").alias("area"), "received_at")
        .groupBy(F.col("w.start").alias("window_start"), "area")
        .agg(F.count(F.lit(1)).alias("records"), F.sum(late.cast("long")).alias("late"))
    )


def window_table(partials: DataFrame) -> DataFrame:
    """Merge window partials into (window_start, area, records, late)."""
    return partials.groupBy("window_start", "area").agg(
        F.sum("records").cast("long").alias("records"), F.sum("late").cast("long").alias("late")
    )


def run_partials(stream: DataFrame, reduce, sink: str, checkpoint: str) -> None:
    """Run ``reduce`` over each micro-batch of ``stream``, writing exactly-once partials to ``sink``."""
    run_available(stream, lambda df, batch_id: write_batch(reduce(df), sink, batch_id), checkpoint)


def _stream_job(spark: SparkSession, data_dir: str, label: str, reduce, merge, out_dir: str | None) -> DataFrame:
    root = out_dir or fresh_dir(spark, label)
    run_partials(stored_records(spark, data_dir), reduce, f"{root}/partials", f"{root}/checkpoint")
    return merge(read_partials(spark, f"{root}/partials"))


def read_partials(spark: SparkSession, sink: str) -> DataFrame:
    """The partial aggregates of every batch, one attempt each."""
    return committed_batches(spark, sink).drop("batch_id")


def stream_daily_intake(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Records, distinct chips and sparse records per provider and UTC arrival day."""
    return _stream_job(spark, data_dir, "daily_intake", intake_partials, intake_table, out_dir)


def stream_registration_windows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Registrations per area in weekly event-time windows, with late arrivals counted."""
    return _stream_job(spark, data_dir, "registration_windows", window_partials, window_table, out_dir)
