"""Zero-filled count grids.

A grid row for every pair of row level and column level is built by exploding
the sorted array of column levels against each distinct row level. The column
levels come from a scalar subquery, so the plan holds no cross join; their
number is a domain size (providers), not a data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def level_array(df: DataFrame, col: str):
    """A scalar column: the sorted distinct non-null values of ``df[col]``."""
    return df.select(F.sort_array(F.collect_set(F.col(col)))).scalar()


def grid(rows: DataFrame, row_col: str, columns: DataFrame, col_col: str) -> DataFrame:
    """Every distinct non-null ``row_col`` value paired with every distinct non-null ``col_col`` value."""
    return (
        rows.select(row_col)
        .where(F.col(row_col).isNotNull())
        .distinct()
        .select(row_col, F.explode(level_array(columns, col_col)).alias(col_col))
    )


def zero_filled(cells: DataFrame, counts: DataFrame, keys: list[str], value: str = "n") -> DataFrame:
    """Attach ``counts[value]`` to every grid cell, 0 where the cell has no count."""
    return cells.join(counts, keys, "left").select(*keys, F.coalesce(F.col(value), F.lit(0)).cast("long").alias(value))
