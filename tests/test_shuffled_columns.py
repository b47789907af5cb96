"""Whole records and names are heavy: linking and merging shuffle keys and ids instead. The records are made up."""

from __future__ import annotations

import datetime as dt
import random
from records_builder import frame, record

from tallyho.operators import dedup as ops
from tallyho.operators.components import links_between
from tallyho.operators.near_matches import likely_missed_duplicates
from tallyho.plans.dedup import merged_register


def steps(df, capsys, kind: str) -> list[str]:
    """The plan's steps of one kind, with the columns that each takes in."""
    capsys.readouterr()
    df.explain("formatted")
    return [s for s in capsys.readouterr().out.split("\n\n") if kind in s.strip().split("\n")[0] and "Input" in s]


def test_clusters_are_settled_without_whole_records(spark, capsys):
    records = frame(spark, [record(i, "AB12 3", str(i % 3), None, "Alive") for i in range(9)])
    merged = merged_register(records)
    assert merged.count() == 3
    assert steps(merged, capsys, "Aggregate") and not any("notes#" in s for s in steps(merged, capsys, "Aggregate"))
    assert sum("notes#" in s for s in steps(merged, capsys, "Exchange")) <= 1


def test_survivors_join_without_sorting_whole_records(spark, capsys):
    records = frame(spark, [record(i, "AB12 3", str(i % 3), None, "Alive") for i in range(9)])
    assert not any("notes#" in s for s in steps(merged_register(records), capsys, "Sort"))


def test_links_shuffle_no_names(spark, capsys):
    held = frame(spark, [record(i, "AB12 3", str(i % 3), None, "Alive") for i in range(9)]).select("record_id", "name", "chip")
    links = links_between(held, "record_id", ["name", "chip"])
    assert links.count() == 6
    assert steps(links, capsys, "Exchange") and not any("name#" in s for s in steps(links, capsys, "Exchange"))


def test_literal_phases_group_no_whole_records(spark, capsys):
    records = frame(spark, [record(i, "AB12 3", str(i % 3), None, "Alive") for i in range(9)])
    last = ops.literal_phases(records)["postcode"]
    assert steps(last, capsys, "Aggregate") and not any("notes#" in s for s in steps(last, capsys, "Aggregate"))


def test_near_matches_meet_by_hash(spark, capsys):
    pairs = likely_missed_duplicates(frame(spark, [record(1, "AB12 3", None, None, "Alive"), record(2, "AB12 3", None, None, "Alive", name="REXX")]))
    assert [tuple(r) for r in pairs.collect()] == [(1, 2, 1, 0)]
    assert not any("hashpartitioning(postcode" in s for s in steps(pairs, capsys, "Exchange"))
