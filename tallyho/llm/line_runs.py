"""Removal of repeated line runs, found by prefix doubling over line ids.

The corpus is one sequence of lines per document. Suffixes that begin with the same
2^k lines share a rank: the place where those lines first occur. Ranks for 2^(k+1)
lines come from pairs of ranks, one grouped minimum and one join a round. Equal
ranks are the longest-common-prefix intervals of the suffix array, and a suffix whose
rank lies before its own place repeats earlier lines there. Lines that occur once
end every run and leave after the first round, as do suffixes whose run ends.

A run counts from ``min_lines`` lines on, or as a single line of ``min_chars``
characters; doubling stops at ``min_lines``, since longer runs are unions of those.
Later copies go, the first stays. Only DataFrame functions are used. A line held by
much of the corpus is a hot key only of grouped minimums, which combine before the
shuffle, and of joins with one row per key, which adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm.storage import saved
from tallyho.sources.tables import read_table

_LAST = (1 << 63) - 1


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with the order (``at``) and content (``version``) that identify a document."""
    return docs.withColumns({"__at": F.coalesce("doc_id", F.lit(_LAST)), "__version": F.xxhash64("text")})


def _lines(docs: DataFrame) -> DataFrame:
    """(at, version, seq, line, chars, id1, id2): lines with something on them, numbered by ``seq``; ``line`` counts all."""
    numbered = F.transform(F.split("text", "\n", -1), lambda text, i: F.struct(i.alias("line"), text.alias("text")))
    filled = F.filter(numbered, lambda x: F.length(F.trim(x["text"])) > 0)
    lines = docs.select(F.col("__at").alias("at"), F.col("__version").alias("version"), F.posexplode(filled).alias("seq", "x"))
    text = F.col("x.text")
    return lines.select("at", "version", "seq", "x.line", F.length(text).alias("chars"), F.xxhash64(text).alias("id1"), F.xxhash64(F.lit(1), text).alias("id2"))


def _ranked(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` whose ``keys`` occur at several places, with ``rank``, the first of those places."""
    place = F.struct("at", "version", "seq")
    ranks = rows.groupBy(*keys).agg(F.min(place).alias("rank"), F.max(place).alias("last")).where("rank < last").drop("last")
    return rows.join(ranks, keys).drop(*keys)


def repeated_lines(docs: DataFrame, min_lines: int = 3, min_chars: int = 20) -> DataFrame:
    """(at, version, lines): the line numbers, from 0, that later copies of runs take in each document of ``_keyed``."""
    own = F.struct("at", "version", "seq")
    ranked = saved(_ranked(_lines(docs).distinct(), ["id1", "id2"]), "line-ranks")
    gone = ranked.where((F.col("chars") >= min_chars) & (F.col("rank") < own)).select("at", "version", "line")
    level, width = ranked.select("at", "version", "seq", "rank"), 1
    while width < min_lines:
        step = min(width, min_lines - width)  # the last blocks overlap if min_lines is no power of two
        following = level.select("at", "version", (F.col("seq") - step).alias("seq"), F.col("rank").alias("next"))
        pairs = level.withColumnRenamed("rank", "this").join(following, ["at", "version", "seq"])
        level, width = saved(_ranked(pairs, ["this", "next"]), "line-ranks"), width + step
    later = level.where(F.col("rank") < own)
    covered = later.select("at", "version", F.explode(F.sequence("seq", F.col("seq") + width - 1)).alias("seq"))
    covered = covered.distinct().join(ranked, ["at", "version", "seq"]).select("at", "version", "line")
    return gone.union(covered).groupBy("at", "version").agg(F.array_sort(F.collect_set("line")).alias("lines"))


def _without(text: Column, gone: Column) -> Column:
    """``text`` without the lines whose sorted numbers ``gone`` lists: the slices between them, joined."""
    held = F.array(F.struct(F.split(text, "\n", -1).alias("lines"), F.concat(F.array(F.lit(-1)), gone).alias("cuts")))

    def rest(x: Column) -> Column:
        ends = F.concat(F.slice(x["cuts"], 2, F.size(x["cuts"])), F.array(F.size(x["lines"])))
        parts = F.transform(F.arrays_zip(x["cuts"].alias("after"), ends.alias("end")), lambda c: F.slice(x["lines"], c["after"] + 2, c["end"] - c["after"] - 1))
        return F.array_join(F.flatten(parts), "\n")

    return F.element_at(F.transform(held, rest), 1)


def remove_repeated_lines(docs: DataFrame, min_lines: int = 3, min_chars: int = 20, removed: str | None = None) -> DataFrame:
    """``docs`` with later copies of repeated line runs cut out of ``text``; all other columns and rows stay.

    Needs doc_id and text. Earlier means a smaller doc_id, then a higher place in the document;
    documents without doc_id come last. Rows equal in doc_id and text are one document, so all get
    the same text. Blank lines belong to no run. Null texts stay null; a text of which nothing is left
    becomes empty. ``removed`` names a column for the numbers, from 0, of the lines cut.
    """
    keyed = _keyed(docs)
    gone = repeated_lines(keyed.select("__at", "__version", "text"), min_lines, min_chars)
    gone = gone.select(F.col("at").alias("__at"), F.col("version").alias("__version"), F.col("lines").alias("__lines"))
    cut = keyed.join(gone, ["__at", "__version"], "left")
    text = F.when(F.col("__lines").isNull(), F.col("text")).otherwise(_without(F.col("text"), F.col("__lines")))
    columns = [text.alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns if c != removed]
    return cut.select(*columns, *([F.coalesce("__lines", F.array().cast("array<int>")).alias(removed)] if removed else []))


def document_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without later copies of repeated line runs, and the lines it lost."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs, removed="removed_lines").select("doc_id", F.size("removed_lines").alias("n_removed"), "removed_lines", "text")
