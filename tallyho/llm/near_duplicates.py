"""Near-duplicate documents by an LSH forest of MinHash signatures.

Each document's set of word shingles is sketched in several trees. A tree orders
documents by a sequence of minimum hashes; those with a common prefix of
``MIN_DEPTH`` hashes form a region and are candidates for each other. Most regions
hold a few documents. Crowded ones are taken deeper: documents that share a longer
prefix are compared first, in blocks of bounded size, and differently in each tree,
so that large families of copies grow together. Whatever then still lies apart in a
crowded region is compared with all of that region, block by block.

Every link is confirmed on the two full shingle sets. Documents already in one
component are not compared again, which finds the same components as comparing all
candidates. Equal sets are one candidate.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm import words as W
from tallyho.llm.storage import saved
from tallyho.operators.components import component_labels
from tallyho.sources.tables import read_table

# Two documents of similarity 0.8 share a region in one tree at least with probability 1 - (1 - 0.8^4)^20 = 0.99997.
TREES, MIN_DEPTH, DEPTH = 20, 4, 6
BLOCK_DOCUMENTS = 512
OUTSIDERS = 256

_random = np.random.Generator(np.random.PCG64(7))
_FACTORS = _random.integers(1, 1 << 63, TREES * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _random.integers(0, 1 << 63, TREES * DEPTH, dtype=np.uint64)


def shingles(data: np.ndarray | None, size: int) -> np.ndarray:
    """The sorted hashes of a text's distinct shingles of ``size`` words, A-Z lower-cased; with fewer
    words the whole sequence is one shingle; without words there is none."""
    if data is None:
        return np.zeros(0, np.uint64)
    hashes = W.words(data, lower=True)[0]
    return np.unique(W.windows(hashes, min(size, len(hashes)))) if len(hashes) else np.zeros(0, np.uint64)


def signature(hashes: np.ndarray) -> bytes:
    """16 bits of the minimum hash for each level of each tree."""
    lowest = np.full(TREES * DEPTH, np.iinfo(np.uint64).max)
    for at in range(0, len(hashes), 1024):
        lowest = np.minimum(lowest, (hashes[at : at + 1024, None] * _FACTORS + _OFFSETS).min(axis=0))
    return (lowest & np.uint64(0xFFFF)).astype(">u2").tobytes()


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(data, size) for data in W.byte_views(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array([signature(s) if len(s) else None for s in sets], pa.binary()),
                ],
                names=["doc_id", "n_shingles", "digest", "signature"],
            )

    return docs.select("doc_id", "text").mapInArrow(sketch, "doc_id long, n_shingles long, digest binary, signature binary")


def _regions(signatures: DataFrame) -> DataFrame:
    """(tree, region, deep, doc_id, n_region, n_deep) for documents that share a region."""

    def prefix(tree: int, depth: int) -> Column:
        return F.xxhash64(F.lit(tree), F.substring("signature", 1 + 2 * DEPTH * tree, 2 * depth))

    places = [F.struct(F.lit(t).alias("tree"), prefix(t, MIN_DEPTH).alias("region"), prefix(t, DEPTH).alias("deep")) for t in range(TREES)]
    rows = signatures.select("doc_id", F.explode(F.array(*places)).alias("place")).select("place.*", "doc_id")
    shared = rows.groupBy("region").agg(F.count(F.lit(1)).alias("n_region")).where("n_region > 1")
    rows = saved(rows.join(shared, "region"), "near-duplicate-regions")
    deep = rows.where(F.col("n_region") > BLOCK_DOCUMENTS).groupBy("deep").agg(F.count(F.lit(1)).alias("n_deep"))
    return rows.join(deep, "deep", "left")


def _sets(docs: DataFrame, candidates: DataFrame, size: int) -> DataFrame:
    """(doc_id, n, hashes) of the documents that are candidates."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(data, size) for data in W.byte_views(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([s.tobytes() for s in sets], pa.binary())], names=["doc_id", "hashes"])

    texts = docs.select("doc_id", "text").join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")
    return texts.mapInArrow(collect, "doc_id long, hashes binary")


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether 100 * intersection >= percent * union."""
    if len(a) > len(b):
        a, b = b, a
    if 100 * len(a) < percent * len(b):
        return False
    both = int((b[np.minimum(b.searchsorted(a), len(b) - 1)] == a).sum())
    return 100 * both >= percent * (len(a) + len(b) - both)


def _confirmed(blocks: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (node, hub) that join the components within each block. ``blocks``: (block, doc_id,
    component, outside); two documents are compared if one at least is ``outside``."""

    def link(block: pa.Table) -> pa.Table:
        ids, of, outside = (block.column(c).to_pylist() for c in ("doc_id", "component", "outside"))
        hashes = [np.frombuffer(h, np.uint64) for h in block.column("hashes").to_pylist()]
        groups: dict[int, list[int]] = {}  # component: its documents seen so far, by place
        moved: dict[int, int] = {}
        links = []

        def now(component: int) -> int:
            while component in moved:
                component = moved[component]
            return component

        for i in range(len(ids)):
            own = now(of[i])
            for other in [g for g in groups if g != own]:
                near = (j for j in groups[other] if (outside[i] or outside[j]) and _similar(hashes[i], hashes[j], percent))
                j = next(near, None)
                if j is not None:
                    links.append((ids[i], ids[j]))
                    groups.setdefault(own, []).extend(groups.pop(other))
                    moved[other] = own
            groups.setdefault(own, []).append(i)
        return pa.table({"node": pa.array([a for a, _ in links], pa.int64()), "hub": pa.array([b for _, b in links], pa.int64())})

    return blocks.join(sets, "doc_id").groupBy("block").applyInArrow(link, "node long, hub long")


def _apart(rows: DataFrame, labels: DataFrame, key: str) -> DataFrame:
    """``rows`` with each document's ``component``, where a ``key`` holds several components."""
    rows = rows.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    rows = rows.withColumn("component", F.coalesce("label", "doc_id")).drop("label")
    mixed = rows.groupBy(key).agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return rows.join(mixed.select(key), key, "left_semi")


def _blocks(regions: DataFrame) -> DataFrame:
    """Each row's block: its region, or in a crowded one those with the same longer prefix."""

    def part(n: str, *by: str) -> Column:
        return F.pmod(F.xxhash64(*by), F.ceil(F.col(n) / BLOCK_DOCUMENTS))

    return regions.withColumn(
        "block",
        F.when(F.col("n_region") <= BLOCK_DOCUMENTS, F.col("region"))
        .when(F.col("n_deep") <= BLOCK_DOCUMENTS, F.xxhash64("region", part("n_region", "deep")))
        .otherwise(F.xxhash64("deep", part("n_deep", "doc_id", "tree"))),
    )


def _rest(regions: DataFrame, labels: DataFrame) -> DataFrame:
    """Blocks that compare, in crowded regions, all documents outside the region's largest component with all of it."""
    rows = _apart(regions.where(F.col("n_region") > BLOCK_DOCUMENTS), labels, "region")
    sizes = rows.groupBy("region", "component").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.groupBy("region").agg(F.max_by("component", F.struct("n", "component")).alias("largest"), (F.sum("n") - F.max("n")).alias("n_outside"))
    rows = rows.join(largest, "region").withColumn("outside", F.col("component") != F.col("largest"))
    inner, outer = F.ceil(F.col("n_region") / BLOCK_DOCUMENTS), F.ceil(F.col("n_outside") / OUTSIDERS)
    mine = F.xxhash64("doc_id")

    def every(n: Column) -> Column:
        return F.sequence(F.lit(0).cast("long"), n - 1)

    as_inner = rows.select("region", "doc_id", "component", F.lit(False).alias("outside"), F.pmod(mine, inner).alias("x"), F.explode(every(outer)).alias("y"))
    as_outer = rows.where("outside").select("region", "doc_id", "component", "outside", F.explode(every(inner)).alias("x"), F.pmod(mine, outer).alias("y"))
    return as_inner.union(as_outer).withColumn("block", F.xxhash64("region", "x", "y"))


def near_duplicate_components(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``docs`` (doc_id, text).

    Documents are linked if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of ``percent`` or more; ``component_id`` is the smallest doc_id reachable, and the
    document with that id is ``kept``. Null and empty texts are linked with nothing. Rows that
    repeat a doc_id are one document; rows without doc_id are linked with nothing and kept.
    """
    sketches = saved(_sketches(docs, shingle_words), "near-duplicate-sketches")
    filled = sketches.where("n_shingles > 0 and doc_id is not null")
    distinct = filled.groupBy("digest").agg(F.min("doc_id").alias("hub"), F.min_by("signature", "doc_id").alias("signature"))
    copies = filled.join(distinct.select("digest", "hub"), "digest").where("doc_id <> hub").select(F.col("doc_id").alias("node"), "hub")
    regions = saved(_regions(distinct.select(F.col("hub").alias("doc_id"), "signature")), "near-duplicate-places")
    sets = saved(_sets(docs, regions, shingle_words), "near-duplicate-sets")
    links = saved(copies, "near-duplicate-links")
    labels = links.withColumnRenamed("hub", "label")  # each copy hangs on its first
    for trees in ("tree < 2", "tree >= 2"):
        rows = _apart(_blocks(regions.where(trees)), labels, "block").withColumn("outside", F.lit(True))
        links = saved(links.union(_confirmed(rows.select("block", "doc_id", "component", "outside"), sets, percent)), "near-duplicate-links")
        labels = component_labels(links).checkpoint()
    rest = saved(_confirmed(_rest(regions, labels).select("block", "doc_id", "component", "outside"), sets, percent), "near-duplicate-links")
    if not rest.isEmpty():
        labels = component_labels(links.union(rest))
    found = sketches.select("doc_id", "n_shingles").join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    component = F.coalesce("label", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id").isNull() | (component == F.col("doc_id"))).alias("kept"))


def drop_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with one document of each component; ``settings`` are those of ``near_duplicate_components``."""
    gone = near_duplicate_components(docs, **settings).where("not kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's component of near copies, on shingles of four words."""
    return near_duplicate_components(read_table(spark, data_dir, "documents"), shingle_words=4)
