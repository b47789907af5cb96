"""Merkle manifest of a dataset: one root digest, and for every row a proof that it belongs to it.

Rows are the leaves of one tree a source, in the order of their ids; ``FANOUT`` neighbouring
nodes form their parent, the last run of a level also if it is shorter. The sources' roots are
the leaves of one more tree, whose root stands for the dataset.

Only every ``LEVELS``-th level is stored. To extract proofs, each aligned subtree
between two stored levels is built again from the stored nodes below it, hands every one of
them its siblings on the way up, and is dropped. Subtrees hold at most ``FANOUT ** LEVELS`` nodes, so
a source with most of the rows is shared by as many tasks as any other rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyho.llm.storage import saved
from tallyho.operators.ranking import group_positions

FANOUT = 3
LEVELS = 3

_SPAN = FANOUT**LEVELS


def record_digest(*fields: Column) -> Column:
    """SHA-256 of the fields, each ``-`` if null, else its length in bytes, a colon and the value."""
    texts = [f.cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _joined(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, "").cast("binary"), 256)


def _placed(nodes: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """``nodes`` with ``at``, their place in their tree from 0, and ``height``, the levels above them."""
    spans = F.array(*[F.lit(FANOUT**i).cast("long") for i in range(39)])
    ranked = group_positions(nodes, keys, order)
    return ranked.select("*", (F.col("pos") - 1).alias("at"), F.size(F.filter(spans, lambda n: n < F.col("group_rows"))).alias("height")).drop("pos", "group_rows")


def _subtrees(level: DataFrame) -> DataFrame:
    """(tree, at, height, steps, members, rungs): the aligned subtrees above a stored level. ``rungs`` has
    the digests of each of their levels, from the members' own to the subtree's root."""
    place = F.floor(F.col("at") / _SPAN)
    members = F.array_sort(F.collect_list(F.struct("at", "node", "row")))
    groups = level.groupBy("tree", place.alias("at")).agg(F.first("height").alias("height"), members.alias("members"))
    above = F.slice(F.array(*map(F.lit, range(LEVELS))), 1, F.col("steps"))

    def up(nodes: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(nodes), F.lit(FANOUT)), lambda i: _joined(F.slice(nodes, i, FANOUT)))

    groups = groups.withColumn("steps", F.least("height", F.lit(LEVELS)))
    return groups.withColumn("rungs", F.aggregate(above, F.array("members.node"), lambda rungs, _: F.concat(rungs, F.array(up(F.element_at(rungs, -1))))))


def _stored_levels(leaves: DataFrame) -> list[DataFrame]:
    """(tree, at, node, height, row) of every ``LEVELS``-th level, up to one node a tree."""
    levels = [leaves]
    highest = leaves.agg(F.max("height")).first()[0] or 0
    for _ in range(0, max(highest, 1), LEVELS):
        root = F.element_at(F.element_at("rungs", -1), 1)
        above = _subtrees(levels[-1]).select("tree", "at", root.alias("node"), (F.col("height") - F.col("steps")).alias("height"), F.lit(None).cast("boolean").alias("row"))
        levels.append(saved(above, "manifest-level"))
    return levels


def _siblings(place: Column) -> Column:
    """The digests to the left and to the right of a subtree's member ``place``, and of the nodes above it."""
    spans = F.array(*[F.lit(FANOUT**i) for i in range(LEVELS + 1)])

    def beside(rung: Column, level: Column) -> Column:
        own = F.floor(place / F.element_at(spans, level + 1)).cast("int")
        before = F.pmod(own, F.lit(FANOUT))
        left, right = F.slice(rung, own - before + 1, before), F.slice(rung, own + 2, FANOUT - 1 - before)
        return F.struct(F.array_join(left, "").alias("before"), F.array_join(right, "").alias("after"))

    return F.transform(F.slice("rungs", 1, F.col("steps")), beside)


def _proved(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """(tree, at, node, row, subroot, root, proof) of the lowest level. ``tops`` has (tree, at, subroot, root, proof) of each tree's root."""
    for level in levels[-2::-1]:
        subtrees = _subtrees(level).join(tops.withColumnRenamed("proof", "upper"), ["tree", "at"])
        members = subtrees.select("tree", "subroot", "root", "upper", "steps", "rungs", F.posexplode("members").alias("place", "member"))
        tops = members.select("tree", "member.*", "subroot", "root", F.concat(_siblings(F.col("place")), "upper").alias("proof"))
    return tops


def membership_proofs(leaves: DataFrame) -> DataFrame:
    """``leaves`` (source, doc_id, leaf) with ``subroot``, ``root`` and ``proof``; those three names are replaced if there.

    ``proof`` has one entry a level: the digests ``before`` and ``after`` the row's own node among those that form
    its parent, up to ``root``. Rows are ordered by doc_id, null first, then by leaf, and sources by
    their bytes, null first. Repeated rows are leaves of their own. A source's only row is its subroot. Other
    columns stay; they may have any type that can be sorted. An empty table has no root.
    """
    columns = [F.col(f"`{c}`") for c in leaves.columns if c not in ("subroot", "root", "proof")]
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))  # sorts null before the empty name
    rows = leaves.select(tree.alias("tree"), "doc_id", F.col("leaf").alias("node"), F.struct(*columns).alias("row"))
    levels = _stored_levels(_placed(rows, ["tree"], ["doc_id", "node"]).drop("doc_id"))

    sources = _placed(levels[-1].select(F.col("tree").alias("source"), "node"), [], ["source"])
    upper = _stored_levels(sources.select(F.lit("").alias("tree"), "at", "node", "height", F.struct("source").alias("row")))
    whole = upper[-1].select("tree", "at", F.col("node").alias("subroot"), F.col("node").alias("root"), F.array().cast("array<struct<before: string, after: string>>").alias("proof"))
    subroots = _proved(upper, whole).select(F.col("row.source").alias("tree"), F.lit(0).cast("long").alias("at"), F.col("node").alias("subroot"), "root", "proof")
    return _proved(levels, subroots).select("row.*", "subroot", "root", "proof")


def fold(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings in ``proof``."""
    return F.aggregate(proof, leaf, lambda node, beside: F.sha2(F.concat(beside["before"], node, beside["after"]).cast("binary"), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings in ``proof``, level by level, left to right."""
    return _joined(F.transform(proof, lambda beside: F.concat(beside["before"], beside["after"])))
