"""Mixing sources to target weights by repeating and thinning documents.

Sizes are summed per source; the mix shares a total among the sources by weight,
with no source repeated more than ``max_repeats`` times. A source's rate is its
target over its size. Each document is taken floor(rate) times, plus once more
with the fraction as probability, decided by a hash of its id, so that reruns and
retried tasks agree and no state is shared between tasks.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm.words import WORD_PATTERN
from tallyho.operators.ranking import group_positions
from tallyho.sources.tables import read_table


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_totals(docs: DataFrame, size: str, source: str = "source") -> DataFrame:
    """(source, source_size, position): one row a source, in code point order from 1, null last."""
    totals = docs.groupBy(F.col(source).alias("source")).agg(F.sum(size).alias("source_size"))
    totals = totals.select("source", "source_size", F.col("source").isNull().alias("missing"), F.coalesce("source", F.lit("")).alias("name"))
    return group_positions(totals, [], ["missing", "name"], pos="position").select("source", "source_size", "position")


def source_targets(totals: DataFrame, weight: Column, share: Fraction, max_repeats: int) -> DataFrame:
    """``totals`` with the ``target`` of each source.

    Targets share ``share`` times all sizes by ``weight``. One above ``max_repeats`` times its
    source's size stops there, and the excess is shared again until none is above: every
    target is min(ceiling, level * weight) for one level, which rises in each pass.
    """
    if share > max_repeats:
        raise ValueError("the mix asks for more than every source can give")
    at = totals.withColumns({"weight": weight.cast("long"), "ceiling": F.col("source_size") * max_repeats}).checkpoint()
    size = at.agg(F.sum("source_size")).first()[0] or 0
    total, level = share * size, Fraction(0)
    full = F.lit(False)
    while size:
        row = at.agg(F.sum(F.when(full, F.col("ceiling")).otherwise(0)), F.sum(F.when(full, 0).otherwise(F.col("weight")))).first()
        raised = (total - row[0]) / row[1] if row[1] else level
        if raised <= level:
            break
        level = raised
        full = F.col("ceiling") * F.lit(level.denominator).cast("decimal(38,0)") <= F.col("weight") * F.lit(level.numerator).cast("decimal(38,0)")
    target = F.when(full, F.col("ceiling").cast("double")).otherwise(F.col("weight") * F.lit(float(level)))
    return at.select("source", "source_size", target.alias("target"))


def copies(rate: Column, key: Column, seed: int = 0) -> Column:
    """floor(``rate``), plus 1 with its fraction as probability, by a hash of ``key`` and ``seed``."""
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / F.lit(float(1 << 53))
    return F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")


def mix_plan(
    docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: Fraction = Fraction(3, 2), max_repeats: int = 2, seed: int = 0
) -> DataFrame:
    """How often the mix takes each document: ``docs`` (doc_id, source, size) plus
    ``source_size``, ``target`` of its source and ``n_copies``.

    Sources in code point order, null last, weigh ``weights``, repeating. Null and empty texts
    have size 0 and weigh nothing; a source of size 0 has target 0. Rows that repeat a doc_id
    are drawn alike. Null ids are drawn by one common draw.
    """
    totals = source_totals(docs, "size")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("position") - 1).cast("int") % len(weights) + 1)
    targets = source_targets(totals, weight, share, max_repeats).withColumnRenamed("source", "of_source")
    joined = docs.join(targets, F.col("source").eqNullSafe(F.col("of_source")), "left").drop("of_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    return joined.withColumn("n_copies", copies(rate, F.col("doc_id"), seed))


def mix_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as the mix takes it, with its columns
    unchanged. ``settings`` are those of ``mix_plan``."""
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    taken = mix_plan(row, **settings).where(F.col("n_copies") > 0)
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("n_copies"))).alias("copy")).select("row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from every document, with its source's size and target."""
    docs = read_table(spark, data_dir, "documents")
    plan = mix_plan(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("n_copies")).alias("taken"))
