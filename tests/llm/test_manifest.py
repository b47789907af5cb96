"""Merkle proofs against a plain tree built in memory."""

from __future__ import annotations

import hashlib

import pytest
from corpus import SCHEMA
from pyspark.sql import functions as F

from tallyho.llm import manifest


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for every leaf what lies beside it on each level."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            run = i // 3 * 3
            proofs[leaf].append(("".join(nodes[run:i]), "".join(nodes[i + 1 : run + 3])))
        nodes, at = [sha(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)], [i // 3 for i in at]
    return nodes[0], proofs


def test_digest_tells_fields_apart(spark):
    rows = spark.createDataFrame([(1, "é", None), (None, "", "x")], "a long, b string, c string")
    digest = manifest.record_digest(*map(F.col, rows.columns))
    assert [r[0] for r in rows.select(digest).collect()] == [sha("1:12:é-"), sha("-0:1:x")]


@pytest.mark.parametrize("sizes", [{"a": 100, None: 28, "": 27, "é": 1, "b": 2, "B": 10}, {"only": 1}, {None: 82}])
def test_proofs_equal_a_plain_tree(spark, sizes):
    rows = [(s, i * 7 % 1000, sha(f"{s}{i}"), "kept", 5) for s, n in sizes.items() for i in range(n)]
    rows += rows[:1] if len(rows) > 1 else []  # a repeated row
    leaves = spark.createDataFrame(rows, "source string, doc_id long, leaf string, tree string, root long")
    sources = sorted({r[0] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in sources:
        own = sorted((r[1:3] for r in rows if r[0] == source))
        trees[source] = (own, *plain_tree([leaf for _, leaf in own]))
    root, upper = plain_tree([trees[s][1] for s in sources])
    expected = sorted(
        (str(source), doc_id, leaf, trees[source][1], [*proof, *upper[k]])
        for k, source in enumerate(sources)
        for (doc_id, leaf), proof in zip(trees[source][0], trees[source][2])
    )
    proved = manifest.membership_proofs(leaves)
    checked = proved.select("*", manifest.fold(F.col("leaf"), F.col("proof")).alias("folded"), manifest.proof_digest(F.col("proof")).alias("digest")).collect()
    assert sorted((str(r.source), r.doc_id, r.leaf, r.subroot, [tuple(p) for p in r.proof]) for r in checked) == expected
    assert {r.root for r in checked} == {r.folded for r in checked} == {root}
    assert all(r.tree == "kept" and r.digest == sha(*(x for p in r.proof for x in p)) for r in checked)


def test_changed_leaf_leads_elsewhere_and_empty_table(spark):
    leaves = spark.createDataFrame([("a", i, sha(str(i))) for i in range(40)], "source string, doc_id long, leaf string")
    other = F.when(F.col("doc_id") == 7, F.lit(sha("changed"))).otherwise(F.col("leaf"))
    bad = manifest.membership_proofs(leaves).where(manifest.fold(other, F.col("proof")) != F.col("root"))
    assert [r.doc_id for r in bad.collect()] == [7]
    assert manifest.membership_proofs(spark.createDataFrame([], SCHEMA + ", leaf string")).count() == 0
