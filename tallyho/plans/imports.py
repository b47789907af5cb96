"""Jobs that take in raw exports: provider CSV files and wide tables of saved draws."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyho.functions.records import is_year_month
from tallyho.operators import dedup
from tallyho.operators.draws import label_parameters
from tallyho.operators.grid import level_array
from tallyho.operators.ranking import group_positions
from tallyho.schemas import RECORD_COLUMNS, RECORD_SCHEMA, REGISTER_SCHEMA
from tallyho.session import fresh_dir
from tallyho.sources import csv as csv_io
from tallyho.sources.folders import read_records_in_order
from tallyho.sources.lines import AFTER_HEADER, number, split_files, typed_columns
from tallyho.sources.tables import read_table

# Ages are counted to the month in which the records were extracted.
EXTRACT_YEAR, EXTRACT_MONTH = 2020, 9
# How far a saved value may be from the derived one: dogs for the total, a share for rates.
TOTAL_TOLERANCE = 0.5
RATE_TOLERANCE = 0.0001

_EXPORT = ["run_id", "export_no"]
_DELIVERED = StructType([f for f in RECORD_SCHEMA.fields if f.name != "record_id"])


def import_provider_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed records from the providers' raw CSV lines, with file and line number to keep
    their order. Unreadable lines are written to ``<out_dir>/unreadable_lines``."""
    root = out_dir or fresh_dir(spark, "provider-csv")
    split = split_files(read_table(spark, data_dir, "provider_csv"), ["file_id"], names=_DELIVERED.names)
    line = F.when(~F.col("readable"), F.col("line")).alias("line")
    read = _stored(split.lines.select("file_id", "line_no", "readable", line, *typed_columns(_DELIVERED)), "provider-lines")
    read.where("not readable").select("file_id", "line_no", "line").write.parquet(f"{root}/unreadable_lines")
    return read.where(AFTER_HEADER).select("file_id", "line_no", *_DELIVERED.names)


def import_provider_folder(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Typed records from a folder of the providers' raw CSV files, with file and record number to keep
    their order. Quoted fields may hold line breaks.

    ``file_id`` is that of the sub-folder ``file_id=<n>`` if there are such, else the file's path.
    Unreadable records are written to ``<out_dir>/unreadable_records``."""
    root = out_dir or fresh_dir(spark, "provider-folder")
    found = read_records_in_order(spark, folder)
    found = found.drop("file") if "file_id" in found.columns else found.withColumnRenamed("file", "file_id")
    found.write.parquet(f"{root}/records")
    split = split_files(spark.read.schema(found.schema).parquet(f"{root}/records"), ["file_id"], names=_DELIVERED.names)
    split.unreadable.withColumnRenamed("line_no", "record_no").write.parquet(f"{root}/unreadable_records")
    return split.rows.select("file_id", F.col("line_no").alias("record_no"), *typed_columns(_DELIVERED))


def provider_files_to_register(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw provider files to the merged, anonymised register, one row per dog.

    Records are numbered in file order, merged into dogs, and written to
    ``<out_dir>/register`` as tab-separated text with a header."""
    root = out_dir or fresh_dir(spark, "register")
    delivered = import_provider_csv(spark, data_dir, root)
    numbered = group_positions(delivered, [], ["file_id", "line_no"], pos="record_id").select(*RECORD_COLUMNS)
    register = register_rows(dedup.deduplicate(_stored(numbered, "numbered-records"), "clustered"))
    csv_io.write_delimited(register, f"{root}/register")
    return csv_io.read_delimited(spark, f"{root}/register", REGISTER_SCHEMA, null_tokens=())


def _stored(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` written once, so that the steps that follow read only the columns they need and parse or merge nothing again."""
    path = fresh_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def register_rows(merged: DataFrame) -> DataFrame:
    """The register's columns for merged records, with each provider's name replaced by a code."""
    year, month = F.substring("birth_month", 1, 4).try_cast("int"), F.substring("birth_month", 6, 2).try_cast("int")
    months = (F.lit(EXTRACT_YEAR) - year) * 12 + F.lit(EXTRACT_MONTH) - month
    chipped = F.col("chip").isNotNull() | F.col("chip2").isNotNull()
    rows = merged.select(
        F.col("record_id").alias("reg_id"),
        "provider",
        F.coalesce("breed", F.lit("")).alias("breed"),
        F.when(F.col("crossbreed") == "Y", "Yes").when(F.col("crossbreed") == "N", "No").alias("crossbreed"),
        F.when(F.col("sex") == "F", "Female").when(F.col("sex") == "M", "Male").otherwise("").alias("sex"),
        "postcode_area",
        "status",
        F.when(chipped, "Yes").otherwise("No").alias("microchip"),
        F.when(is_year_month("birth_month"), months / 12).alias("age_yrs"),
        _iso_date("date_of_birth").alias("date_of_birth"),
        _iso_date("termination_date").alias("termination_date"),
    )
    rows = _stored(rows, "register-rows")
    # A join would send all rows of a provider to one task.
    code = F.format_string("S%02d", F.array_position(level_array(rows, "provider"), F.col("provider")))
    return rows.withColumn("provider", F.when(F.col("provider").isNotNull(), code))


def _iso_date(c: str) -> Column:
    """``DD/MM/YYYY`` rewritten as ``YYYY-MM-DD``; null unless it is a real date."""
    text = F.when(F.col(c).rlike(r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), F.col(c))
    iso = F.concat_ws("-", F.substring(text, 7, 4), F.substring(text, 4, 2), F.substring(text, 1, 2))
    return F.when(iso.try_cast("date").isNotNull(), iso)


def import_wide_draws(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Saved draws, exported with one column per parameter, as labelled rows.

    The column without a name numbers the draws. Lines that do not fit their header are
    written to ``<out_dir>/unreadable_lines``."""
    root = out_dir or fresh_dir(spark, "wide-draws")
    split = split_files(read_table(spark, data_dir, "draws_csv"), _EXPORT, exact_width=True)
    split.unreadable.write.parquet(f"{root}/unreadable_lines")
    draw = F.get("fields", F.array_position("header", "").cast("int") - 1)
    cells = split.rows.select(
        *_EXPORT,
        "line_no",
        F.when(draw.rlike(r"\A[0-9]+\z"), draw.try_cast("long")).alias("draw"),
        F.explode(F.arrays_zip(F.col("header").alias("name"), F.col("fields").alias("text"))).alias("cell"),
    ).where(F.col("cell.name") != "")
    name = F.col("cell.name")
    long = cells.select(
        *_EXPORT,
        "line_no",
        "draw",
        F.when(name == "N", "N_total").otherwise(name).alias("parameter"),
        number(F.col("cell.text")).alias("value"),
    )
    return label_parameters(long, read_table(spark, data_dir, "model_levels")).select(
        *_EXPORT, "line_no", "draw", "parameter", "label", "value"
    )


def derive_rates_and_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area rates ``exp(alpha.mu[k])`` and the total of ``N_i[k]`` derived from each saved draw,
    with the number of draws whose saved value disagrees."""
    draws = import_wide_draws(spark, data_dir)
    parameter, value = F.col("parameter"), F.col("value")
    effect, abundance = parameter.startswith("alpha.mu["), parameter.startswith("N_i[")
    target = F.when(effect, F.replace(parameter, F.lit("alpha.mu["), F.lit("lambda["))).when(abundance, "N_total").otherwise(parameter)
    source = effect | abundance
    part = F.when(effect, F.exp(value)).when(abundance, value)
    per_draw = (
        draws.where(source | parameter.startswith("lambda[") | (parameter == "N_total"))
        .groupBy(*_EXPORT, "line_no", target.alias("parameter"))
        .agg(
            F.count(F.when(source, 1)).alias("sources"),
            F.when(F.count(F.when(source, 1)) == F.count(part), F.sum(part)).alias("derived"),
            F.max(F.when(~source, value)).alias("saved"),
            F.max(F.when(parameter != "N_total", F.col("label"))).alias("label"),
        )
        .where(F.col("sources") > 0)
    )
    total = F.col("parameter") == "N_total"
    allowed = F.when(total, F.lit(TOTAL_TOLERANCE)).otherwise(F.lit(RATE_TOLERANCE) * F.col("derived"))
    return per_draw.groupBy(*_EXPORT, "parameter").agg(
        F.max(F.when(~total, F.col("label"))).alias("label"),
        F.count("derived").alias("draws"),
        F.avg("derived").alias("derived_mean"),
        F.count(F.col("saved") + F.col("derived")).alias("saved"),
        F.count(F.when(F.abs(F.col("saved") - F.col("derived")) > allowed, 1)).alias("mismatches"),
    )
