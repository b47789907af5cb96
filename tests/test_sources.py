"""Delimited and lookup readers, the wide-to-long reshape and the de-duplication entry point."""

from __future__ import annotations

import os

import pytest
from records_builder import frame, record

from tallyho.operators import dedup as ops
from tallyho.operators.draws import draws_to_long
from tallyho.sources.csv import read_delimited, read_lookup


def _write(path: str, text: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_read_delimited_keeps_blank_text(spark, scratch):
    _write(f"{scratch}/reg/part.tsv", 'BREED\tSEX\tAGE_YRS\nLAB\t""\t3.5\nNA\tMale\t\n')
    rows = read_delimited(spark, f"{scratch}/reg", "BREED string, SEX string, AGE_YRS double").collect()
    assert [tuple(r) for r in rows] == [("LAB", "", 3.5), (None, "Male", None)]


def test_read_lookup_verbatim_headers_and_null_tokens(spark, scratch):
    _write(f"{scratch}/lk/part.csv", "area label,TOTAL_dogs\nAB,12.5\nAL,NA\nB,\n")
    df = read_lookup(spark, f"{scratch}/lk", "`area label` string, TOTAL_dogs string")
    assert df.columns == ["area label", "TOTAL_dogs"]
    assert [tuple(r) for r in df.collect()] == [("AB", "12.5"), ("AL", None), ("B", None)]


def test_draws_to_long(spark):
    wide = spark.createDataFrame([(1, 1, 10.0, 2.0), (1, 2, 11.0, 3.0)], "chain int, draw int, `N_i[1]` double, `alpha[1]` double")
    long = draws_to_long(wide, ["chain", "draw"])
    assert sorted(tuple(r) for r in long.collect()) == [
        (1, 1, "N_i[1]", 10.0), (1, 1, "alpha[1]", 2.0), (1, 2, "N_i[1]", 11.0), (1, 2, "alpha[1]", 3.0)
    ]


def test_deduplicate_modes(spark):
    df = frame(spark, [record(1, "M1", "A", None, "Alive"), record(2, "M1", None, None, "Alive")])
    assert [r.record_id for r in ops.deduplicate(df).collect()] == [2]
    assert [r.record_id for r in ops.deduplicate(df, "clustered").collect()] == [1]
    assert sorted(r.record_id for r in ops.deduplicate(df, stop_after="chip_key").collect()) == [1, 2]
    with pytest.raises(ValueError):
        ops.deduplicate(df, "fuzzy")
