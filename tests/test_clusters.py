"""Clustered de-duplication against a plain union-find over the same links."""

from __future__ import annotations

import pandas as pd
import pytest
from brute import B, UnionFind, _v, clusters, merged, sparse_flags
from helpers import assert_same_rows

from tallyho.plans import dedup
from tallyho.sources.tables import read_records


@pytest.fixture(scope="module", params=["sf001", "odd"])
def raw(request, spark):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, read_records(spark, data_dir).toPandas()


def test_dedup_records_matches_union_find(spark, raw, scratch):
    data_dir, pdf = raw
    got = dedup.dedup_records(spark, data_dir, out_dir=f"{scratch}/dedup").toPandas()
    want = merged(pdf)
    assert_same_rows(got, want, ["record_id"])
    assert got.members.sum() == len(pdf)
    log = {r.phase_name: r.rows for r in spark.read.parquet(f"{scratch}/dedup/row_counts").collect()}
    assert log == {"input": len(pdf), **rows_after_links(pdf), "postcode": len(want)}


def rows_after_links(pdf: pd.DataFrame) -> dict[str, int]:
    """Clusters left once copies, then also first chips, then also second chips are linked."""
    links, sparse, sizes = UnionFind(), sparse_flags(pdf), {}
    rows = [{c: _v(v) for c, v in row.items()} for row in pdf.to_dict("records")]
    keys = {
        "exact_copies": lambda r: [] if sparse[r["record_id"]] else [tuple(str(v) for c, v in r.items() if c != "record_id")],
        "chip_key": lambda r: [(*[r[c] for c in B], r["chip"])] if r["chip"] is not None else [],
        "alias_chip": lambda r: [(*[r[c] for c in B], r[c2]) for c2 in ("chip", "chip2") if r[c2] is not None],
    }
    for name, held in keys.items():
        seen = {}
        for row in rows:
            links.find(row["record_id"])
            for key in held(row):
                links.union(seen.setdefault(key, row["record_id"]), row["record_id"])
        sizes[name] = len({links.find(row["record_id"]) for row in rows})
    return sizes


def test_crosswalk_matches_union_find(spark, raw):
    data_dir, pdf = raw
    got = dedup.dedup_crosswalk(spark, data_dir).toPandas()
    label = clusters(pdf)
    sparse = sparse_flags(pdf)
    members = pd.Series(label).groupby(pd.Series(label)).transform("size")
    first = {}
    for rid, lab in label.items():
        if lab not in first or (sparse[rid], rid) < (sparse[first[lab]], first[lab]):
            first[lab] = rid
    want = pd.DataFrame(
        {"record_id": list(label), "survivor_id": [first[label[r]] for r in label], "cluster_size": [members[r] for r in label]}
    )
    assert_same_rows(got, want, ["record_id"])


def test_alias_components_match_union_find(spark, raw):
    data_dir, pdf = raw
    chipped = pdf[pdf.chip.notna() | pdf.chip2.notna()]
    got = dedup.alias_components(spark, data_dir).toPandas().set_index("record_id")
    uf = UnionFind()
    seen = {}
    for r in chipped.to_dict("records"):
        uf.find(r["record_id"])
        for chip in {_v(r["chip"]), _v(r["chip2"])} - {None}:
            key = tuple(_v(r[c]) for c in B) + (chip,)
            if key in seen:
                uf.union(seen[key], r["record_id"])
            else:
                seen[key] = r["record_id"]
    labels = {rid: uf.find(rid) for rid in chipped.record_id}
    sizes = pd.Series(labels).value_counts()
    assert set(got.index) == set(labels)
    for rid, lab in labels.items():
        assert got.loc[rid, "component_id"] == lab
        assert got.loc[rid, "component_size"] == sizes[lab]


def test_provider_summary_and_area_counts(spark, raw):
    data_dir, pdf = raw
    want = merged(pdf)
    survivors = set(want.record_id)
    label = clusters(pdf)
    summary = dedup.provider_merge_summary(spark, data_dir).toPandas().set_index("provider")
    by_cluster = pdf.assign(label=pdf.record_id.map(label)).groupby("label").provider.nunique()
    for prov, grp in pdf.groupby("provider"):
        row = summary.loc[prov]
        assert row.records == len(grp)
        assert row.survivors == grp.record_id.isin(survivors).sum()
        assert row.merged_away == row.records - row.survivors
        shared = {label[r] for r in grp.record_id if by_cluster[label[r]] >= 2}
        assert row.shared_clusters == len(shared)
    counts = dedup.records_to_area_counts(spark, data_dir).toPandas()
    areas = set(want.postcode_area.dropna())
    providers = set(want.provider.dropna())
    assert len(counts) == len(areas) * len(providers)
    tally = want.dropna(subset=["postcode_area", "provider"]).groupby(["postcode_area", "provider"]).size()
    for r in counts.itertuples():
        assert r.n == tally.get((r.area, r.provider), 0)


def test_cluster_status_audit_matches_union_find(spark, raw):
    data_dir, pdf = raw
    got = dedup.cluster_status_audit(spark, data_dir).toPandas().set_index("survivor_id")
    label = clusters(pdf)
    sparse = sparse_flags(pdf)
    pdf = pdf.assign(label=pdf.record_id.map(label), sparse=pdf.record_id.map(sparse)).sort_values(["sparse", "record_id"])
    want = {}
    for _, grp in pdf.groupby("label"):
        values = set(grp.status.dropna())
        has_null = grp.status.isna().any()
        if len(values) + int(has_null) < 2:
            continue
        merged_status = "Dead" if "Dead" in values else grp.status.dropna().iloc[0]
        want[grp.record_id.iloc[0]] = (len(grp), sorted(values), bool(has_null), merged_status)
    assert set(got.index) == set(want)
    for sid, (members, statuses, has_null, merged_status) in want.items():
        row = got.loc[sid]
        assert (row.members, list(row.statuses), bool(row.null_status), row.merged_status) == (
            members, statuses, has_null, merged_status
        )
