"""Reading CSV lines that arrive as rows of a table, many files in one table.

Each file has its own header line, so files may differ in their columns and
column order. Lines are split into fields by expressions, and each line meets
its own file's header in a many-to-one join. Lines meet it by blocks, so that many
tasks share a long file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType, TimestampType

# Field texts that mean "missing" in provider files, matched exactly.
NULL_TOKENS = [
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None", "<NA>", "#NA", "#N/A", "#N/A N/A",
    "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

# A field is quoted text, in which quotes are doubled, or text up to the next comma.
# The repeats are possessive, so that very long fields need no deep recursion.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_WELL_FORMED = rf'\A(?:,(?:{_QUOTED}(?=,|\z)|(?!")[^,]*+))*+\z'
_FIELD = rf",({_QUOTED}|[^,]*+)"
_NUMBER = r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
_STARTS_WITH_YEAR = r"\A[0-9]{4}-"
_ENDS_WITH_OFFSET = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"
# How many successive line numbers of a file stay together when its lines meet their header.
_BLOCK_LINES = 5_000
# Which split lines are rows of their file.
AFTER_HEADER = "readable and line_no <> 1"


def split_line(line: Column | str) -> Column:
    """The fields of a CSV line, outer quotes removed; null if a quote is not closed."""
    # A leading comma gives every field, the first too, the same shape.
    led = F.concat(F.lit(","), F.col(line) if isinstance(line, str) else line)
    fields = F.transform(
        F.regexp_extract_all(led, F.lit(_FIELD), F.lit(1)),
        lambda f: F.when(f.startswith('"'), F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f),
    )
    return F.when(led.rlike(_WELL_FORMED), fields)


def number(text: Column) -> Column:
    """Text written as a decimal number, as a double; null for anything else."""
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def utc_timestamp(text: Column) -> Column:
    """Text as a timestamp, read as UTC unless it names another offset; null if unreadable."""
    readings = [F.concat(text, F.lit("Z")), F.concat(text, F.lit("T00:00:00Z")), text]
    # A second offset is never readable, and finding that out takes far longer than reading the text.
    read = F.when(text.rlike(_ENDS_WITH_OFFSET), text.try_cast("timestamp")).otherwise(F.coalesce(*[r.try_cast("timestamp") for r in readings]))
    return F.when(text.rlike(_STARTS_WITH_YEAR), read)


@dataclass
class SplitLines:
    """``lines``: every line with its file keys, ``line_no``, ``line``, ``header``, ``places``, ``fields`` and whether it is ``readable``."""

    lines: DataFrame
    file_keys: list[str]

    @property
    def rows(self) -> DataFrame:
        """The file keys, ``line_no``, ``header``, ``places`` and ``fields`` of every readable line after its file's header."""
        return self.lines.where(AFTER_HEADER).select(*self.file_keys, "line_no", "header", "places", "fields")

    @property
    def unreadable(self) -> DataFrame:
        """The file keys, ``line_no`` and ``line`` of the lines that cannot be read."""
        return self.lines.where("not readable").select(*self.file_keys, "line_no", "line")


def split_files(lines: DataFrame, file_keys: list[str], exact_width: bool = False, names: list[str] | None = None) -> SplitLines:
    """Split the lines of all files in ``lines`` (file keys, line_no, line).

    Line 1 of a file is its header. A line is unreadable when its file has no
    readable header, when a quote in it is not closed, or when it has more fields than
    the header (with ``exact_width``, any other number of fields).

    ``places`` are those of ``names`` in the header, from 1, and 0 for a name that it lacks. They are
    looked up once for each file.
    """
    first = F.col("line_no") == 1
    headers = lines.where(first).groupBy(*file_keys).agg(split_line(F.min("line")).alias("header"))
    headers = headers.withColumn("places", F.array(*[F.array_position("header", F.lit(n)).cast("int") for n in names or []]).cast("array<int>"))
    blocked = lines.withColumn("__block", F.expr(f"coalesce(line_no div {_BLOCK_LINES}, 0)"))
    met_by = [*file_keys, "__block"]
    headers = blocked.select(*met_by).distinct().join(headers, file_keys)
    parsed = blocked.withColumn("fields", split_line("line")).join(headers, met_by, "left")
    fits = F.size("fields") == F.size("header") if exact_width else F.size("fields") <= F.size("header")
    readable = F.coalesce(F.col("header").isNotNull() & F.col("fields").isNotNull() & fits, F.lit(False))
    return SplitLines(parsed.withColumn("readable", readable).drop("__block"), file_keys)


def typed_columns(schema: StructType, null_tokens: list[str] = NULL_TOKENS) -> list[Column]:
    """One column per field of ``schema``, taken from ``fields`` by its exact name in the header,
    for lines split with ``names=schema.names``.

    Null when the header lacks the name, the line ends before it, the text is one of
    ``null_tokens``, or a timestamp or number cannot be read."""
    out = []
    for i, field in enumerate(schema.fields):
        text = F.get("fields", F.get("places", F.lit(i)) - 1)
        text = F.when(~text.isin(null_tokens), text)
        if isinstance(field.dataType, TimestampType):
            text = utc_timestamp(text)
        elif isinstance(field.dataType, DoubleType):
            text = number(text)
        out.append(text.alias(field.name))
    return out
