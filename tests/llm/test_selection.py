"""Mixing, URL rules, nearest vectors, archive audit and the pipeline."""

from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
from corpus import SCHEMA, documents
from pyspark.sql import functions as F

import corpus_pipeline
from tallyho.llm import mixing, nearest_vectors, url_rules, warc_fixity


def water_level(sizes: list[int], weights: list[int], share: Fraction, most: int) -> list[float]:
    total, full = share * sum(sizes), set()
    while True:
        level = (total - sum(most * sizes[i] for i in full)) / (sum(w for i, w in enumerate(weights) if i not in full) or 1)
        new = {i for i, w in enumerate(weights) if level * w >= most * sizes[i]}
        if new <= full:
            return [float(most * s if i in full else level * weights[i]) for i, s in enumerate(sizes)]
        full |= new


def test_mix_reaches_its_targets(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["b", "a", "É", None, "c", "c", "c"]), rng.randint(0, 60)) for i in range(20000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    plan = mixing.mix_plan(docs).collect()
    order = ["a", "b", "c", "É", None]
    sizes = [sum(n for _, s, n in rows if s == name) for name in order]
    targets = water_level(sizes, [5, 2, 1, 5, 2], Fraction(3, 2), 2)
    for name, size, target in zip(order, sizes, targets):
        own = [r for r in plan if r.source == name]
        assert {r.source_size for r in own} == {size} and {round(r.target, 6) for r in own} == {round(target, 6)}
        assert abs(sum(r["size"] * r.n_copies for r in own) / target - 1) < 0.06
        assert max(r.n_copies for r in own) <= 2
    assert sorted(map(tuple, plan), key=repr) == sorted(map(tuple, mixing.mix_plan(docs.repartition(3)).collect()), key=repr)


def test_mixed_documents_keep_their_columns(spark):
    docs = documents(spark)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert {r.doc_id for r in mixed.collect()} <= {r.doc_id for r in docs.collect()}
    assert mixing.mix_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_url_rules(spark):
    cases = {
        "https://WWW.Example.com/en/1?x#y": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/", "block"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://x.net/es": ("x.net", "/es", None, "allow"),
        "http://x.net/fr/a\nb": ("x.net", "/fr/a\nb", "net/fr/", "block"),
        "http://com": ("com", "", None, "allow"),
        "x?u=http://net/es/1": ("net", "/es/1", "net/es/", "block"),
        "no scheme": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "clash") for u in [*cases, *cases]], "url string, rule string")
    judged = url_rules.judge_urls(pages, url_rules.CRAWL_RULES).collect()
    assert len(judged) == 2 * len(cases)
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in judged} == cases
    assert url_rules.judge_urls(pages, []).where("rule is null and verdict = 'allow'").count() == 2 * len(cases)


def test_long_hosts_take_little_memory(tmp_path):
    path = tmp_path / "rules"
    path.write_bytes(url_rules.pack_rules(url_rules.CRAWL_RULES))
    host = b"a." * 100_000 + b"example.com"
    assert url_rules._candidates(host, b"/en/x", url_rules.RuleFile(str(path))) == [
        b"a.example.com/", b"a.example.com/en/", b"example.com/", b"example.com/en/", b"com/", b"com/en/"
    ]


def test_url_verdicts_equal_trying_every_rule(spark):
    rng = random.Random(11)
    parts = ["com", "net", "example", "www", "EXAMPLE", "x", ""]
    urls = ["http://" + ".".join(rng.choices(parts, k=rng.randint(1, 4))) + rng.choice(["", "/", "/en/", "/fr/a?b", "/es", "/en#/"]) for _ in range(500)]
    for row in url_rules.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), url_rules.CRAWL_RULES).collect():
        host = row.url[7:].split("/")[0].split("?")[0].split("#")[0].lower()
        path = row.url[7 + len(host) :].split("?")[0].split("#")[0]
        fits = [r for r in url_rules.CRAWL_RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
        best = max(fits, key=lambda r: len(r.host + r.path), default=None)
        assert (row.host, row.path) == (host, path)
        assert (row.rule, row.verdict) == ((best.host + best.path, best.verdict) if best else (None, "allow")), row.url


def test_equal_digests_are_told_apart(tmp_path, monkeypatch):
    monkeypatch.setattr(url_rules.xxhash, "xxh64_intdigest", lambda key: len(key))
    path = tmp_path / "rules"
    path.write_bytes(url_rules.pack_rules([url_rules.UrlRule("block", h, "/") for h in ("aa", "bb", "c")]))
    listed = url_rules.RuleFile(str(path))
    found = listed.find([b"bb/", b"cc/", b"aa/", b"c/"])
    assert found[1] == -1 and len({*found}) == 4


def test_nearest_vectors_recall_and_odd_rows(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 24))
    x = (centres[rng.integers(0, 40, 3000)] + rng.normal(size=(3000, 24))) * rng.uniform(0.5, 2, (3000, 1))
    x[100:160] = x[40]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(4000, None), (4020, [0.0] * 24), (4040, [float("nan")] * 24), (4060, [None, *[1.0] * 23]), (4080, [1.0, 2.0]), (4081, [2.0, 1.0])]
    found = nearest_vectors.nearest_vectors(spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0).collect()
    by_query: dict[int, list] = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        by_query.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert by_query.pop(4080) == [(4081, 4.0)]
    assert set(by_query) == set(range(0, 3000, 20))
    hits = 0
    for q, got in by_query.items():
        scores = x @ x[q]
        scores[q] = -np.inf
        best = np.lexsort((np.arange(3000), -scores.round(9)))[:20]
        hits += len({*best.tolist()} & {v for v, _ in got})
        assert len(got) == 20 and np.allclose([s for _, s in got], scores[[v for v, _ in got]])
    assert hits / 20 / len(by_query) >= 0.9


def test_nearest_vectors_of_uneven_lengths(spark):
    """Neighbours are found when lengths vary widely and one vector is far longer than all others."""
    rng = np.random.default_rng(4)
    x = rng.normal(size=(4000, 64)) * np.exp(rng.normal(size=(4000, 1)) / 2)
    x[7] *= 20
    docs = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in nearest_vectors.nearest_vectors(docs, F.col("vec_id") % 20 == 0).collect()}
    scores = x[::20] @ x.T
    scores[np.arange(200), np.arange(0, 4000, 20)] = -np.inf
    best = {(20 * q, int(v)) for q, row in enumerate(np.argsort(-scores, axis=1)[:, :20]) for v in row}
    assert len(found) == len(best) and len(found & best) / len(best) >= 0.9


def test_tied_vectors_go_by_id(spark):
    """Many different vectors with equal scores: the smallest ids are taken."""
    ids = random.Random(2).sample(range(1, 1000), 400)
    rows = [(0, [1.0, 0.0]), *((v, [1.0, float(i + 1)]) for i, v in enumerate(ids))]
    found = nearest_vectors.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0, k=5).collect()
    assert [(r.vec_id, r.score) for r in sorted(found, key=lambda r: r["rank"])] == [(v, 1.0) for v in sorted(ids)[:5]]


def test_audit_finds_the_damaged_records(spark, monkeypatch):
    monkeypatch.setattr(warc_fixity, "RANGE_BYTES", 1 << 10)
    pages = spark.createDataFrame([(i, f"http://x/{i}", "y" * (i % 300)) for i in range(900)] + [(None, None, None), (3, "http://x/3", "yyy")], "page_id long, url string, html string")
    records = warc_fixity.pack_archives(pages).cache()
    assert records.where(F.substring("content", 1, 8) == F.lit(b"WARC/1.0")).count() == 902
    assert warc_fixity.audit_replicas(records, records).count() == 0
    # Deliberate damage, made up for the test: one record changed, one gone.
    worse = records.where("record_id <> 500 or record_id is null").withColumn("content", F.when(F.col("record_id") == 77, F.lit(b"?")).otherwise(F.col("content")))
    found = {(r.record_id, r.status) for r in warc_fixity.audit_replicas(records, worse).collect()}
    assert found == {(77, "changed"), (500, "missing")}
    assert {r.status for r in warc_fixity.audit_replicas(records.limit(0), records).collect()} == {"extra"}


def test_pipeline_keeps_columns_and_removes_copies(spark):
    docs = documents(spark)
    ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", "), name
        docs = docs.cache()
        ids.append({r.doc_id for r in docs.collect()})
    assert len(ids[0]) >= len(ids[1]) >= len(ids[2]) >= len(ids[3]) > 0
    coded = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    assert len(coded) == docs.count() and all(r.n_tokens > 0 for r in coded)
