"""Fixity audit of WARC archives with Merkle trees.

Each replica hashes its records once. Records whose offsets fall into one range of
``RANGE_BYTES`` form a leaf node, ``FANOUT`` neighbouring nodes their parent, up to one
root an archive; a node's digest covers its children's places and digests in order.
The audit compares roots and then only looks below nodes that differ, down to the
records. Trees hold a digest per range, so replicas in different places
compare a small fraction of their data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyho.llm.storage import saved

RANGE_BYTES = 1 << 20
FANOUT = 16
ARCHIVE_BYTES = 1 << 26


def warc_record(url: Column, html: Column, record_id: Column) -> Column:
    """A page as the bytes of a WARC response record; a null url or page is empty."""
    body = F.coalesce(html, F.lit(""))
    header = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:"), F.coalesce(record_id.cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")), F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(body).cast("string"), F.lit("\r\n\r\n"),
    )
    return F.concat(header, body, F.lit("\r\n\r\n")).cast("binary")


def pack_archives(pages: DataFrame) -> DataFrame:
    """(archive, offset, record_id, content): ``pages`` (page_id, url, html) as WARC records, laid one after
    another into archives of about ``ARCHIVE_BYTES``. Every row becomes a record, repeated ones too."""
    records = pages.select(F.col("page_id").alias("record_id"), warc_record(F.col("url"), F.col("html"), F.col("page_id")).alias("content"))
    size = pages.agg(F.sum(F.octet_length("html") + 256)).first()[0] or 0
    archive = F.pmod(F.xxhash64("record_id", F.substring("content", -64, 64)), F.lit(size // ARCHIVE_BYTES + 1))
    before = Window.partitionBy("archive").orderBy("record_id", F.xxhash64("content")).rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum(F.octet_length("content")).over(before), F.lit(0))
    return records.withColumn("archive", archive).select("archive", offset.alias("offset"), "record_id", "content")


def record_digests(records: DataFrame) -> DataFrame:
    """(archive, offset, record_id, length, digest, copies) of one replica's records. Rows that repeat
    another are counted in ``copies``; a null content has a digest of its own."""
    digest = F.coalesce(F.sha2("content", 256), F.lit("missing"))
    rows = records.select("archive", "offset", "record_id", F.octet_length("content").alias("length"), digest.alias("digest"))
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))


def _level(nodes: DataFrame, place: Column, *parts: str) -> DataFrame:
    """The nodes above ``nodes``: digests of their ordered parts."""
    ordered = F.array_sort(F.collect_list(F.struct(*parts)))
    return nodes.groupBy("archive", place.alias("node")).agg(F.sha2(F.to_json(ordered).cast("binary"), 256).alias("digest"))


def merkle_levels(digests: DataFrame, height: int) -> list[DataFrame]:
    """The tree's levels of (archive, node, digest), from offset ranges up to the roots."""
    ranges = _level(digests, F.floor(F.col("offset") / RANGE_BYTES), "offset", "record_id", "length", "digest", "copies")
    levels = [saved(ranges, "merkle-level")]
    for _ in range(height):
        levels.append(saved(_level(levels[-1], F.floor(F.col("node") / FANOUT), "node", "digest"), "merkle-level"))
    return levels


def _height(*replicas: DataFrame) -> int:
    last = max((r.agg(F.max("offset")).first()[0] or 0) // RANGE_BYTES for r in replicas)
    height = 0
    while last:
        last, height = last // FANOUT, height + 1
    return height


def _differing(left: DataFrame, right: DataFrame) -> DataFrame:
    """(archive, node) whose digests differ or that only one side has."""
    both = left.withColumnRenamed("digest", "own").join(right.withColumnRenamed("digest", "other"), ["archive", "node"], "full")
    return both.where(~F.col("own").eqNullSafe(F.col("other"))).select("archive", "node")


def audit_replicas(left: DataFrame, right: DataFrame) -> DataFrame:
    """(archive, offset, record_id, status, left_length, right_length) of the records on which two replicas disagree.

    Both hold (archive, offset, record_id, content). ``status`` is ``changed``, ``missing`` (only on the left)
    or ``extra`` (only on the right), or ``copies`` if only the number of equal rows differs. Rows without archive
    or offset belong to no archive and are left out. Empty replicas agree.
    """
    placed = F.col("archive").isNotNull() & F.col("offset").isNotNull()
    sides = [saved(record_digests(r.where(placed)), "record-digests") for r in (left, right)]
    trees = [merkle_levels(side, _height(*sides)) for side in sides]
    suspects = _differing(trees[0][-1], trees[1][-1])
    for own, other in list(zip(*trees))[-2::-1]:
        parents = saved(suspects.select("archive", F.col("node").alias("parent")), "merkle-suspects")
        below = [t.withColumn("parent", F.floor(F.col("node") / FANOUT)).join(parents, ["archive", "parent"], "left_semi").drop("parent") for t in (own, other)]
        suspects = _differing(*below)
    suspects = saved(suspects, "merkle-suspects")
    at = F.floor(F.col("offset") / RANGE_BYTES)
    own, other = (side.withColumn("node", at).join(suspects, ["archive", "node"], "left_semi").drop("node") for side in sides)
    keys = ["archive", "offset", "record_id"]
    same = reduce(Column.__and__, (F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}")) for k in keys))
    both = own.alias("l").join(other.alias("r"), (F.col("l.archive") == F.col("r.archive")) & (F.col("l.offset") == F.col("r.offset")) & same, "full")
    status = (
        F.when(F.col("r.digest").isNull(), "missing")
        .when(F.col("l.digest").isNull(), "extra")
        .when(F.col("l.digest") != F.col("r.digest"), "changed")
        .when(F.col("l.copies") != F.col("r.copies"), "copies")
    )
    found = both.select(*[F.coalesce(f"l.{k}", f"r.{k}").alias(k) for k in keys], status.alias("status"), F.col("l.length").alias("left_length"), F.col("r.length").alias("right_length"))
    return found.where("status is not null")
