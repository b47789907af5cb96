"""CSV records of raw files against a plain reader, whatever the splits."""

from __future__ import annotations

import random
from pathlib import Path

import pytest

from tallyho.plans import imports
from tallyho.sources.folders import read_records_in_order


def plain_records(text: str) -> list[str]:
    """Records of a CSV text, read character by character. An unclosed one is cut after its first line."""
    records, start, quoted, field_start = [], 0, False, True
    i = 0
    while i < len(text):
        c = text[i]
        if quoted:
            if c == '"' and text[i + 1 : i + 2] == '"':
                i += 1
            elif c == '"':
                quoted = False
        elif c == "\n":
            records.append(text[start:i])
            start, field_start = i + 1, True
            i += 1
            continue
        elif c == '"' and field_start:
            quoted = True
        field_start = c == "," and not quoted
        i += 1
    return [*records, text[start:].split("\n")[0]] if start < len(text) else records


@pytest.fixture
def small_splits(spark):
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = [spark.conf.get(n) for n in names]
    for n in names:
        spark.conf.set(n, "40b")
    yield
    for n, value in zip(names, before):
        spark.conf.set(n, value)


def test_records_do_not_depend_on_splits(spark, scratch, small_splits):
    rng = random.Random(9)
    parts = ["a", ",", '"', '""', "\n", ',"', '",', '"\n', "x y", "é", '"a\nb"']
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 120))) + "\n" for _ in range(30)] + ["", "one\n", 'a,"open\nand on\nand on\n']
    for i, text in enumerate(texts):
        Path(scratch, f"{i}.csv").write_text(text)
    found: dict[int, dict[int, str]] = {i: {} for i in range(len(texts))}
    for row in read_records_in_order(spark, scratch).collect():
        own = found[int(row.file.rsplit("/", 1)[1][:-4])]
        assert row.line_no not in own
        own[row.line_no] = row.line
    for i, text in enumerate(texts):
        assert [found[i][k] for k in sorted(found[i])] == plain_records(text), text
        assert sorted(found[i]) == list(range(1, len(found[i]) + 1))


def test_provider_folder(spark, scratch, small_splits):
    """Line breaks in a field, a record with a field too many and an unclosed quote; the files differ in column order."""
    Path(scratch, "file_id=1").mkdir()
    Path(scratch, "file_id=2").mkdir()
    Path(scratch, "file_id=1", "a.csv").write_text('provider,notes,weight_kg\nPV01,"two\nlines, ""quoted""",3.5\nPV02,x,1,too many\nPV03,NA,\n')
    Path(scratch, "file_id=2", "b.csv").write_text('notes,provider\nfine,PV04\n"never closed,PV05\nrest,PV06\n')
    rows = imports.import_provider_folder(spark, scratch, f"{scratch}-out").collect()
    assert sorted((r.file_id, r.record_no, r.provider, r.notes, r.weight_kg) for r in rows) == [
        (1, 2, "PV01", 'two\nlines, "quoted"', 3.5), (1, 4, "PV03", None, None), (2, 2, "PV04", "fine", None)
    ]
    bad = spark.read.parquet(f"{scratch}-out/unreadable_records").collect()
    assert sorted((r.file_id, r.record_no) for r in bad) == [(1, 3), (2, 3)]
