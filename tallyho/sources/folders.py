"""Raw CSV files of a folder as records in file order, quoted line breaks included.

Spark splits files by size, so a split may begin anywhere, even inside a quoted field. Every line is
therefore read for both cases, as if it began outside and inside quotes, which leaves it
outside or inside. Whichever way a line maps the one to the other, lines combine:
the last line that ends alike in both cases fixes the state, and later ones keep or turn it. Each
split is combined by itself, then the few splits of a file, so no file is read in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyho.session import fresh_dir

_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
# Complete fields, then one whose quote stays open. Text after a closing quote belongs to its field.
_OPEN = rf'\A(?:,(?:{_QUOTED}[^,]*+|(?!")[^,]*+))*+,"[^"]*+(?:""[^"]*+)*+\z'


def _opens(line: Column) -> Column:
    """Whether a quote is open after ``line``, which begins with a comma."""
    return line.rlike(_OPEN)


def _combined(rows: DataFrame, by: list[str], order: list[str], outside: str, inside: str) -> DataFrame:
    """``rows`` with ``before_outside`` and ``before_inside``: whether quotes are open before a row if they were not,
    or were, before the first of its group. ``outside`` and ``inside`` say the same of the row alone."""
    earlier = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    turns = F.count_if(F.col(outside) & ~F.col(inside))
    so_far = F.coalesce(turns.over(earlier), F.lit(0))
    rows = rows.withColumn("__turns", so_far)
    fixed = F.when(F.col(outside) == F.col(inside), F.struct(F.col(outside).alias("open"), F.col("__turns").alias("turns")))
    rows = rows.withColumn("__fixed", F.last(fixed, ignorenulls=True).over(earlier))

    def state(at_start: bool) -> Column:
        turned = (F.col("__turns") - F.coalesce(F.col("__fixed.turns"), F.lit(0))) % 2 == 1
        return F.coalesce(F.col("__fixed.open"), F.lit(at_start)) != turned

    return rows.withColumns({"before_outside": state(False), "before_inside": state(True)}).drop("__turns", "__fixed")


def read_records_in_order(spark: SparkSession, folder: str) -> DataFrame:
    """(file, line_no, line, and the folder's partition columns) for every CSV record of the files in ``folder``.

    A record ends at a line feed outside double quotes; ``line_no`` numbers a file's records from 1. A quote opens
    only at the start of a field. One that never closes makes the rest of its file one record, of which ``line``
    holds the first line only, so that no task gathers it. An empty folder or file has no records.
    """
    text = spark.read.option("lineSep", "\n").text(folder)
    keys = [c for c in text.columns if c != "value"]
    led = F.concat(F.lit(","), F.col("value"))
    lines = text.select(
        *keys,
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("at"),
        F.col("value").alias("line"),
        _opens(led).alias("outside"),
        _opens(F.concat(F.lit(',"'), F.col("value"))).alias("inside"),
    )
    path = fresh_dir(spark, "csv-lines")  # a line's place must not change once it is numbered
    lines.write.parquet(path)
    lines = _combined(spark.read.parquet(path), ["file", "split"], ["at"], "outside", "inside")

    # How each split as a whole maps the state before it, and how many records begin in it.
    after = {name: F.when(F.col(before), F.col("inside")).otherwise(F.col("outside")) for name, before in (("outside", "before_outside"), ("inside", "before_inside"))}
    splits = lines.groupBy("file", "split").agg(
        *[F.max_by(value, "at").alias(name) for name, value in after.items()],
        F.count_if(~F.col("before_outside")).alias("from_outside"),
        F.count_if(~F.col("before_inside")).alias("from_inside"),
    )
    splits = _combined(splits, ["file"], ["split"], "outside", "inside").withColumnRenamed("before_outside", "open")
    begun = F.when(F.col("open"), F.col("from_inside")).otherwise(F.col("from_outside"))
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("file")
    ends_open = F.when(F.col("open"), F.col("inside")).otherwise(F.col("outside"))
    splits = splits.select(
        "file", "split", "open",
        F.coalesce(F.sum(begun).over(earlier), F.lit(0)).alias("earlier"),
        F.sum(begun).over(whole).alias("records"),
        F.max_by(ends_open, "split").over(whole).alias("unclosed"),
    )

    begins = ~F.when(F.col("open"), F.col("before_inside")).otherwise(F.col("before_outside"))
    lines = lines.join(splits, ["file", "split"]).withColumn("begins", begins)
    running = Window.partitionBy("file", "split").orderBy("at")
    lines = lines.withColumn("line_no", F.col("earlier") + F.count_if("begins").over(running))
    ends_outside = ~F.when(F.col("begins"), F.col("outside")).otherwise(F.col("inside"))
    columns = [*keys, "file", "line_no"]
    rest = F.col("unclosed") & (F.col("line_no") == F.col("records"))
    single = lines.where(F.col("begins") & (ends_outside | rest)).select(*columns, "line")
    parts = lines.where(~rest & ~(F.col("begins") & ends_outside)).groupBy(*columns)
    ordered = F.array_sort(F.collect_list(F.struct("split", "at", "line")))
    return single.union(parts.agg(F.array_join(ordered["line"], "\n").alias("line")))
