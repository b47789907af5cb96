"""Plain-Python versions of the clustering rules, for checking the Spark jobs on small tables."""

from __future__ import annotations

from collections import defaultdict

import pandas as pd

B = ["name", "birth_month", "breed", "sex"]


def _v(x):
    return None if x is None or (isinstance(x, float) and x != x) or x is pd.NA else x


class UnionFind:
    def __init__(self):
        self.parent = {}

    def find(self, x):
        self.parent.setdefault(x, x)
        root = x
        while self.parent[root] != root:
            root = self.parent[root]
        while self.parent[x] != root:
            self.parent[x], x = root, self.parent[x]
        return root

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.parent[max(ra, rb)] = min(ra, rb)


def sparse_flags(df: pd.DataFrame) -> dict[int, bool]:
    payload = [c for c in df.columns if c != "record_id"]
    missing = df[payload].isna().sum(axis=1)
    return dict(zip(df.record_id, missing > 14))


def clusters(df: pd.DataFrame) -> dict[int, int]:
    """record_id -> lowest record_id of its cluster, by the linking rules."""
    rows = df.to_dict("records")
    sparse = sparse_flags(df)
    order = {r["record_id"]: (sparse[r["record_id"]], r["record_id"]) for r in rows}
    uf = UnionFind()
    groups = defaultdict(list)
    copy_cols = [c for c in df.columns if c not in ("record_id", "name_raw")]
    firsts: dict[tuple, int] = {}
    for r in rows:
        rid = r["record_id"]
        uf.find(rid)
        b = tuple(_v(r[c]) for c in B)
        if not sparse[rid]:
            groups[("x",) + tuple(_v(r[c]) if not isinstance(_v(r[c]), pd.Timestamp) else _v(r[c]).value for c in copy_cols)].append(rid)
        for chip in {_v(r["chip"]), _v(r["chip2"])} - {None}:
            groups[("c",) + b + (chip,)].append(rid)
        pc = _v(r["postcode"])
        if pc is not None:
            if _v(r["chip"]) is None and _v(r["chip2"]) is None:
                groups[("p",) + b + (pc,)].append(rid)
            if _v(r["chip"]) is not None:
                k = b + (pc,)
                if k not in firsts or order[rid] < order[firsts[k]]:
                    firsts[k] = rid
    for k, rid in firsts.items():
        groups[("p",) + k].append(rid)
    for members in groups.values():
        for m in members[1:]:
            uf.union(members[0], m)
    return {rid: uf.find(rid) for rid in order}


def merged(df: pd.DataFrame) -> pd.DataFrame:
    """One row per cluster: first record by order, merged status, members."""
    label = clusters(df)
    sparse = sparse_flags(df)
    by = defaultdict(list)
    for r in df.to_dict("records"):
        by[label[r["record_id"]]].append(r)
    out = []
    for members in by.values():
        members.sort(key=lambda r: (sparse[r["record_id"]], r["record_id"]))
        head = dict(members[0])
        statuses = [_v(m["status"]) for m in members]
        if "Dead" in statuses:
            head["status"] = "Dead"
        else:
            head["status"] = next((s for s in statuses if s is not None), None)
        head["members"] = len(members)
        out.append(head)
    return pd.DataFrame(out, columns=list(df.columns) + ["members"])
