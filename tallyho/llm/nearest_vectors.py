"""Nearest vectors by inner product, with cross-polytope hashing.

A table rotates the vectors at random (three rounds of sign flips and a fast Hadamard
transform) and puts each on the nearest signed axis, whatever its length. A query probes
the ``PROBES`` axes nearest to it in each of ``TABLES`` tables, and what it meets there is
ranked by exact inner products of the original vectors.

A long vector can have a large inner product at a wide angle. It is therefore put on more
axes: as many as it is times longer than usual, up to ``PROBES``.

Equal vectors are hashed once. Each axis' vectors and queries meet in blocks of
bounded size, however many there are. Queries that met fewer vectors than asked for
are compared with all, in the same blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyho.llm.storage import saved
from tallyho.sources.tables import read_table

TABLES, PROBES = 8, 24
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 2048
_EVERYTHING = -1  # the table in which all vectors share one place


@lru_cache(maxsize=64)
def _signs(table: int, size: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64([table, size])).choice([-1.0, 1.0], (3, size))


def rotate(vectors: np.ndarray, table: int) -> np.ndarray:
    """Pseudo-random rotation of the rows, padded to a power of two."""
    size = 1 << (vectors.shape[1] - 1).bit_length()
    x = np.pad(vectors, ((0, 0), (0, size - vectors.shape[1])))
    for signs in _signs(table, size):
        x, half = x * signs, 1
        while half < size:
            pairs = x.reshape(len(x), -1, 2, half)
            x, half = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2), 2 * half
        x = x.reshape(len(x), size) / np.sqrt(size)
    return x


def _axes(rotated: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` signed axes nearest to each row, nearest first, as numbers from 0."""
    both = np.concatenate([-rotated, rotated], axis=1)
    n = min(n, both.shape[1])
    found = np.argpartition(both, n - 1, axis=1)[:, :n]
    return np.take_along_axis(found, np.take_along_axis(both, found, axis=1).argsort(axis=1), axis=1)


def _places(vectors: DataFrame, usual: float) -> DataFrame:
    """(id, vector, query, dim, table, axis): where each vector lies, and where each query looks.
    ``usual`` is the length of vectors that lie on one axis a table."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("vector").value_lengths().to_numpy()
            for dim in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == dim))
                x = rows.column("vector").flatten().to_numpy().reshape(-1, dim)
                asked = rows.column("asked").to_numpy(zero_copy_only=False)
                wide = np.pad(x, ((0, 0), (0, 1)))  # a power of two of components gets twice the axes, which halves the work
                n_axes = np.clip(np.nan_to_num(np.rint(np.linalg.norm(x, axis=1) / usual), nan=1), 1, PROBES)
                for table in range(TABLES):
                    rotated = rotate(wide, table)
                    near, looks = _axes(rotated, int(n_axes.max())), _axes(rotated[asked], PROBES)
                    lies = np.arange(near.shape[1]) < n_axes[:, None]
                    at_query = np.repeat(np.flatnonzero(asked), looks.shape[1])
                    for query, axes, at in ((False, near[lies], np.nonzero(lies)[0]), (True, looks.reshape(-1), at_query)):
                        taken = rows.take(pa.array(at))
                        n = len(taken)
                        yield pa.RecordBatch.from_arrays(
                            [taken.column("id"), taken.column("vector"), pa.array(np.full(n, query)), pa.array(np.full(n, dim, np.int32)),
                             pa.array(np.full(n, table, np.int32)), pa.array(axes.astype(np.int32))],
                            names=["id", "vector", "query", "dim", "table", "axis"],
                        )  # one batch a table keeps memory to one table's probes

    return vectors.mapInArrow(place, "id long, vector array<double>, query boolean, dim int, table int, axis int")


def _largest(scores: np.ndarray, n: int) -> np.ndarray:
    """The places of the ``n`` largest scores of each row, ties to the first."""
    scores = np.where(np.isnan(scores), -np.inf, scores)  # sums of huge components
    cut = np.partition(scores, -n, axis=1)[:, -n, None]
    above, tied = scores > cut, scores == cut
    taken = above | (tied & (tied.cumsum(axis=1) <= n - above.sum(axis=1, keepdims=True)))
    return np.nonzero(taken)[1].reshape(-1, n)


def _ranked_in_blocks(places: DataFrame, k: int) -> DataFrame:
    """(query_id, id, score): for each query the best ``k`` vectors of each block it meets."""
    key = ["dim", "table", "axis"]

    def best(block: pa.Table) -> pa.Table:
        asks = block.column("query").to_numpy()
        ids = block.column("id").to_numpy()
        x = block.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        queries, vectors = np.flatnonzero(asks), np.flatnonzero(~asks)
        vectors = vectors[ids[vectors].argsort()]
        n = min(k, len(vectors))
        if not n or not len(queries):
            return pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        base = x[vectors]
        found = [_largest(x[queries[i : i + 256]] @ base.T, n) for i in range(0, len(queries), 256)]
        left, right = np.repeat(queries, n), vectors[np.concatenate(found).reshape(-1)]
        return pa.table({"query_id": ids[left], "id": ids[right], "score": np.einsum("ij,ij->i", x[left], x[right])})

    def every(n: Column) -> Column:
        return F.when(n > 0, F.sequence(F.lit(0).cast("long"), n - 1))

    counts = places.groupBy(*key).agg(
        F.ceil(F.count_if(~F.col("query")) / BLOCK_VECTORS).alias("nx"), F.ceil(F.count_if("query") / BLOCK_QUERIES).alias("ny")
    )
    rows = places.join(counts, key)
    vectors = rows.where("not query").withColumns({"x": F.pmod(F.xxhash64("id"), "nx"), "y": F.explode(every(F.col("ny")))})
    queries = rows.where("query").withColumns({"y": F.pmod(F.xxhash64("id"), "ny"), "x": F.explode(every(F.col("nx")))})
    columns = ["id", "vector", "query", *key, "x", "y"]
    blocks = vectors.select(columns).union(queries.select(columns))
    return blocks.groupBy(*key, "x", "y").applyInArrow(best, "query_id long, id long, score double")


def _top(rows: DataFrame, by: str, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows of each ``by``, numbered in ``rank``."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(by).orderBy(*order))).where(F.col("rank") <= k)


def nearest_vectors(vectors: DataFrame, queries: Column, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of ``vectors`` (vec_id, embedding) where ``queries``
    holds, the ``k`` other rows found with the largest inner products, ties to the smaller vec_id.

    Null and zero vectors and those with null or non-finite components take no part, nor do
    rows without vec_id; vectors are compared with those of their own length. Rows equal in
    vec_id and vector count once. With fewer than ``k`` other rows all are returned.
    """
    vector = F.col("embedding").cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.where(F.col("vec_id").isNotNull() & usable).select("vec_id", vector.alias("vector"), F.coalesce(queries, F.lit(False)).alias("asked"))
    same = saved(rows.groupBy("vector").agg(F.min("vec_id").alias("id"), F.max("asked").alias("asked")), "distinct-vectors")
    rows = saved(rows.join(same.select("vector", "id"), "vector").select("id", "vec_id", "asked").distinct(), "vector-copies")
    copies = _top(rows, "id", k + 1, F.col("vec_id")).select("id", "vec_id")  # no more of them can be among the nearest
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda n, x: n + x * x))
    usual = same.agg(F.exp(F.avg(F.log(length)))).first()[0] or 1.0  # geometric mean, which a few odd lengths hardly move

    met = saved(_ranked_in_blocks(saved(_places(same, usual), "vector-places"), k + 1), "vector-candidates")
    total = same.groupBy(F.size("vector").alias("dim")).agg(F.count(F.lit(1)).alias("total"))
    enough = met.select("query_id", "id").distinct().groupBy("query_id").agg(F.count(F.lit(1)).alias("met"))
    asked = same.where("asked").withColumn("dim", F.size("vector")).join(total, "dim").join(enough, F.col("id") == F.col("query_id"), "left")
    few = asked.where(F.coalesce("met", F.lit(0)) < F.least(F.col("total"), F.lit(k + 1))).select("id", "vector", F.lit(True).alias("query"))
    everything = few.union(same.select("id", "vector", F.lit(False))).select(
        "*", F.size("vector").alias("dim"), F.lit(_EVERYTHING).alias("table"), F.lit(0).alias("axis")
    )
    met = met.union(_ranked_in_blocks(everything, k + 1)).groupBy("query_id", "id").agg(F.max("score").alias("score"))
    met = _top(met, "query_id", k + 1, F.desc("score"), F.col("id")).drop("rank")

    asking = rows.where("asked").select(F.col("id").alias("query_id"), F.col("vec_id").alias("asking"))
    pairs = met.join(copies, "id").select("query_id", "vec_id", "score").join(asking, "query_id").where("vec_id <> asking")
    best = _top(pairs.select(F.col("asking").alias("query_id"), "vec_id", "score"), "query_id", k, F.desc("score"), F.col("vec_id"))
    return best.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
