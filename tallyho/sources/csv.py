"""CSV writers and readers that round-trip records losslessly.

Spark's CSV writer trims leading and trailing white space by default and its
default escape character is a backslash; both are switched off so that spaces,
quotes, commas and line breaks survive. Nulls are written as empty fields and
empty strings as ``""``; the reader tells them apart through a null token that
only unquoted empty fields take. Timestamps keep
microseconds and an explicit UTC offset. Files carry a header and no index
column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyho.schemas import RECORD_SCHEMA

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# On read, an unquoted empty field (how nulls are written) becomes this text and
# is then turned into null; a quoted empty field stays the empty string. Spark
# nulls any field equal to the null token, so the token must not be "".
NULL_TOKEN_IN_READ = "\u0000tallyho-null\u0000"

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}
_WRITE = {**_COMMON, "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "quoteAll": "false"}
_READ = {
    **_COMMON,
    "multiLine": "true",
    "nullValue": NULL_TOKEN_IN_READ,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "emptyValue": "",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write headed CSV with the lossless options above."""
    df.write.mode(mode).options(**_WRITE).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV written by ``write_csv`` with an explicit schema."""
    return spark.read.schema(schema).options(**_READ).csv(path)


def write_records(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write records as headed CSV without an index column."""
    return write_csv(df, path, mode)


def read_records(spark: SparkSession, path: str, schema: StructType = RECORD_SCHEMA) -> DataFrame:
    """Read records written by ``write_records`` with their column types."""
    return read_csv(spark, path, schema)


def write_labelled(df: DataFrame, path: str, label: str, mode: str = "errorifexists") -> str:
    """Write a matrix or summary with its row label as the first, named column."""
    cols = [label] + [c for c in df.columns if c != label]
    return write_csv(df.select(*cols), path, mode)


def read_labelled(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a matrix or summary written by ``write_labelled``."""
    return read_csv(spark, path, schema)


def write_delimited(df: DataFrame, path: str, sep: str = "\t") -> str:
    """Write a headed, delimited text table (tab-separated by default)."""
    df.write.options(**_WRITE, sep=sep).csv(path)
    return path


def read_delimited(
    spark: SparkSession, path: str, schema: StructType | str, sep: str = "\t", null_tokens: tuple[str, ...] = ("NA",)
) -> DataFrame:
    """Read a headed, delimited text table (tab-separated by default).

    Empty unquoted fields and text equal to one of ``null_tokens`` are null; quoted
    blank text stays ``""``.
    """
    df = spark.read.schema(schema).options(**_READ, sep=sep).csv(path)
    return _null_tokens(df, list(null_tokens))


def read_lookup(spark: SparkSession, path: str, schema: StructType | str, null_tokens: tuple[str, ...] = ("", "NA")) -> DataFrame:
    """Read a headed CSV lookup with its headers kept verbatim; every text value equal
    to one of ``null_tokens`` (compared untrimmed) is read as null."""
    df = spark.read.schema(schema).options(**_READ).csv(path)
    return _null_tokens(df, list(null_tokens))


def _null_tokens(df: DataFrame, tokens: list[str]) -> DataFrame:
    if not tokens:
        return df
    out = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if field.dataType.typeName() == "string":
            c = F.when(~c.isin(tokens), c)
        out.append(c.alias(field.name))
    return df.select(*out)
