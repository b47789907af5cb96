"""Column expressions over pooled records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyho.schemas import PAYLOAD_COLUMNS, SPARSE_THRESHOLD

# Four digits, a hyphen and a month 01..12, and nothing else.
YEAR_MONTH = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"


def quoted(c: str) -> str:
    """A column name quoted for use inside a SQL expression."""
    return "`" + c.replace("`", "``") + "`"


def text_digest(text: Column) -> Column:
    """16 bytes that stand for a text where only equality matters."""
    return F.substring(F.unhex(F.sha2(text, 256)), 1, 16)


def key_digest(columns: list[str]) -> Column:
    """16 bytes that stand for the values of ``columns``, null equal to null."""
    return text_digest(F.expr("to_json(array(" + ", ".join(f"CAST({quoted(c)} AS STRING)" for c in columns) + "))"))


def missing_count(columns: list[str] = PAYLOAD_COLUMNS) -> Column:
    """Number of null values among ``columns`` (empty strings are values).

    Written as one SQL expression: a single call builds the whole sum."""
    return F.expr(" + ".join(f"CAST({quoted(c)} IS NULL AS INT)" for c in columns))


def row_struct(columns: list[str]) -> Column:
    """``struct(columns...)`` keeping the column names, as one SQL expression."""
    return F.expr("struct(" + ", ".join(quoted(c) for c in columns) + ")")


def is_sparse(missing: Column | str = "missing", threshold: int = SPARSE_THRESHOLD) -> Column:
    """Whether a record's missing-field count exceeds the sparse threshold."""
    m = F.col(missing) if isinstance(missing, str) else missing
    return m > threshold


def is_year_month(c: Column | str) -> Column:
    """True for exactly ``YYYY-MM`` with a real month; false for null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.rlike(YEAR_MONTH), F.lit(False))


def record_order(sparse: str = "sparse", record_id: str = "record_id") -> Column:
    """The processing order of records: dense before sparse, then by record id."""
    return F.struct(F.col(sparse).alias("sparse"), F.col(record_id).alias("record_id"))


def has_several_values(status: str = "status") -> Column:
    """Aggregate: two or more distinct status values in the group, null counted as one."""
    s = F.col(status)
    distinct_values = F.min(s) != F.max(s)
    null_and_value = (F.count(s) > 0) & (F.count(s) < F.count(F.lit(1)))
    return F.coalesce(distinct_values, F.lit(False)) | null_and_value
