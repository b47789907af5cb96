"""Passage, line and near-duplicate removal against brute force."""

from __future__ import annotations

from corpus import SCHEMA, documents, words

from tallyho.llm import line_runs, near_duplicates, repeated_passages


def test_repeated_passages_match_brute_force(spark):
    docs = documents(spark)
    texts = {r.doc_id: words(r.text) for r in docs.collect()}
    first: dict[tuple, int] = {}
    for i in sorted(texts):
        for j in range(len(texts[i]) - 49):
            first.setdefault(tuple(texts[i][j : j + 50]), i)
    found = repeated_passages.remove_repeated_passages(docs).collect()
    assert len(found) == len(texts)
    for row in found:
        own = texts[row.doc_id]
        gone = set()
        for j in range(len(own) - 49):
            if first[tuple(own[j : j + 50])] < row.doc_id:
                gone.update(range(j, j + 50))
        assert {i for r in row.removed for i in range(r.first, r.end)} == gone
        assert row.kept_text == " ".join(w for i, w in enumerate(own) if i not in gone)
        assert row.n_words == len(own)
    assert any(row.removed for row in found)


def test_repeated_lines_match_brute_force(spark):
    docs = documents(spark)
    rows = sorted(docs.collect(), key=lambda r: r.doc_id)
    single, runs, expected = set(), set(), {}
    for row in rows:
        lines = (row.text or "").split("\n")
        filled = [i for i, line in enumerate(lines) if line.strip(" ")]
        gone = set()
        for k, i in enumerate(filled):
            if len(lines[i]) >= 20 and lines[i] in single:
                gone.add(i)
            single.add(lines[i])
            run = tuple(lines[j] for j in filled[k : k + 3])
            if len(run) == 3:
                if run in runs:
                    gone.update(filled[k : k + 3])
                runs.add(run)
        expected[row.doc_id] = None if row.text is None else "\n".join(x for i, x in enumerate(lines) if i not in gone)
    cut = line_runs.remove_repeated_lines(docs)
    assert cut.columns == docs.columns
    assert {r.doc_id: r.text for r in cut.collect()} == expected
    assert expected != {r.doc_id: r.text for r in rows}


def test_near_duplicates_match_brute_force(spark):
    docs = documents(spark)
    sets = {}
    for row in docs.collect():
        own = words(row.text and row.text.translate({c: c + 32 for c in range(65, 91)}))
        sets[row.doc_id] = {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]) and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    found = near_duplicates.near_duplicate_components(docs).collect()
    assert {r.doc_id: r.component_id for r in found} == label
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in sets.items()}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(label.values())) < len(label)


def test_crowded_regions_lose_no_link(spark, monkeypatch):
    """With tiny blocks, a family of near copies still is one component, and its neighbour another."""
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 4)
    monkeypatch.setattr(near_duplicates, "OUTSIDERS", 2)
    base = [f"w{i}" for i in range(100)]
    texts = [" ".join([*base[:i], f"x{i}", *base[i + 1 :]]) for i in range(60)] + [" ".join(base[:70] + [f"y{i}" for i in range(30)])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_components(docs).collect()}
    assert found == {i: 0 for i in range(60)} | {60: 60}


def test_empty_and_repeated_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    odd = spark.createDataFrame([(1, "a b c d e f " * 20, None, None, None, None, None, None)] * 2 + [(None, "a b c d e f " * 20, None, None, None, None, None, None)] * 2, SCHEMA)
    assert repeated_passages.remove_repeated_passages(empty).count() == 0
    assert line_runs.remove_repeated_lines(empty).count() == 0
    assert near_duplicates.near_duplicate_components(empty).count() == 0
    passages = {(r.doc_id, len(r.removed)) for r in repeated_passages.remove_repeated_passages(odd).collect()}
    assert passages == {(1, 0), (None, 1)}
    lines = {(r.doc_id, r.text == "") for r in line_runs.remove_repeated_lines(odd).collect()}
    assert lines == {(1, False), (None, True)}
    near = near_duplicates.near_duplicate_components(odd).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in near if r.doc_id) == [(1, 1, True)] * 2 and len(near) == 4
