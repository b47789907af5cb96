"""Reading the input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyho.schemas import RECORD_SCHEMA, REGISTER_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table, ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled provider records, read with their explicit schema (no inference)."""
    return spark.read.schema(RECORD_SCHEMA).parquet(table_path(data_dir, "pet_records"))


def read_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """The de-duplicated register, read with its explicit schema."""
    return spark.read.schema(REGISTER_SCHEMA).parquet(table_path(data_dir, "dog_register"))
