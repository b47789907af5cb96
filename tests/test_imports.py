"""Raw exports: CSV lines against Python's own csv reader, and jobs built on them.

All files, dogs and draws here are made up for the tests."""

from __future__ import annotations

import csv
import io
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tallyho.plans import dedup, imports, register
from tallyho.schemas import RECORD_COLUMNS, RECORD_SCHEMA, REGISTER_SCHEMA
from tallyho.sources.lines import NULL_TOKENS, split_files, typed_columns, utc_timestamp
from tallyho.sources.tables import read_table

TEXT_COLUMNS = [f.name for f in RECORD_SCHEMA.fields if f.dataType.typeName() == "string"]


def by_csv_module(lines: pd.DataFrame) -> dict[tuple[int, int], dict[str, str | None]]:
    """The text columns of every readable line after its file's header, keyed by file and line number."""
    found = {}
    for file_id, rows in lines.sort_values("line_no").groupby("file_id"):
        header = None
        for line_no, line in zip(rows["line_no"], rows["line"]):
            try:
                fields = next(csv.reader(io.StringIO(line, newline=""), strict=True), [""])
            except csv.Error:
                continue
            if line_no == 1:
                header = fields
            elif len(fields) <= len(header):
                named = dict(zip(header, fields))
                texts = {c: named.get(c) for c in TEXT_COLUMNS}
                found[file_id, line_no] = {c: None if t in NULL_TOKENS else t for c, t in texts.items()}
    return found


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_provider_files_match_csv_module(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    want = by_csv_module(read_table(spark, data_dir, "provider_csv").toPandas())
    got = imports.import_provider_csv(spark, data_dir).select("file_id", "line_no", *TEXT_COLUMNS).collect()
    assert len(got) == len(want)
    assert {(r.file_id, r.line_no): {c: r[c] for c in TEXT_COLUMNS} for r in got} == want


def write_lines(spark, folder: str, files: dict[int, list[str]]) -> None:
    rows = [(f, i, line) for f, lines in files.items() for i, line in enumerate(lines, 1)]
    spark.createDataFrame(rows, "file_id long, line_no long, line string").write.parquet(f"{folder}/provider_csv.parquet")


def test_odd_lines(spark, scratch):
    long_note = '"' + 'x""' * 50_000 + '"'
    files = {
        1: ["name,notes,weight_kg,received_at", 'REX,"a, ""b""\nc",7.5,2020-01-02T03:04:05Z', " NA,na,heavy,soon", "A", "A,B,1,2020-01-02,5",
            'A,"open', '"NA",007,1e1,2020-01-02 03:04:05+01:00', f"L,{long_note}"],
        2: ['"name', "REX"],
    }
    write_lines(spark, scratch, files)
    got = {
        (r.file_id, r.line_no): (r.name, r.notes, r.weight_kg, r.at, r.chip)
        for r in imports.import_provider_csv(spark, scratch, f"{scratch}/out").selectExpr("*", "unix_seconds(received_at) AS at").collect()
    }
    assert got == {
        (1, 2): ("REX", 'a, "b"\nc', 7.5, 1577934245, None),
        (1, 3): (" NA", "na", None, None, None),
        (1, 4): ("A", None, None, None, None),
        (1, 7): (None, "007", 10.0, 1577930645, None),
        (1, 8): ("L", 'x"' * 50_000, None, None, None),
    }
    bad = spark.read.parquet(f"{scratch}/out/unreadable_lines").collect()
    assert {(r.file_id, r.line_no) for r in bad} == {(1, 5), (1, 6), (2, 1), (2, 2)}


def test_files_to_register(spark, scratch):
    header = "provider,name,birth_month,breed,sex,chip,postcode,postcode_area,status,crossbreed,date_of_birth"
    files = {
        1: [header, "P9,REX,2019-09,PUG,M,11,AB1 1,AB,Alive,Y,31/02/2019", "P1,FLO,2020-10,,F,,CD1 1,CD,Dead,N,28/02/2019"],
        2: [header, "P1,REX,2019-09,PUG,M,11,AB1 1,AB,Dead,Y,01/09/2019"],
    }
    write_lines(spark, scratch, files)
    got = {r.reg_id: r for r in imports.provider_files_to_register(spark, scratch).collect()}
    assert set(got) == {1, 2}
    rex, flo = got[1], got[2]
    assert rex.provider != flo.provider and {rex.provider, flo.provider} == {"S01", "S02"}
    assert (rex.breed, rex.crossbreed, rex.sex, rex.status, rex.microchip, rex.age_yrs) == ("PUG", "Yes", "Male", "Dead", "Yes", 1.0)
    assert rex.date_of_birth is None
    assert (flo.breed, flo.sex, flo.microchip, flo.date_of_birth) == ("", "Female", "No", "2019-02-28")
    assert math.isclose(flo.age_yrs, -1 / 12)


@pytest.fixture()
def all_partitions(spark):
    """Small shuffle partitions stay apart, as large ones do."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield
    spark.conf.unset(name)


def test_tasks_share_a_long_file(spark, all_partitions):
    """Also where Spark joins by shuffling, no task gets all lines of a file. The lines are made up."""
    text = "CASE WHEN id = 0 THEN 'name,weight_kg' WHEN id = 70001 THEN 'a,b,c' ELSE concat('N', id, ',', id) END"
    lines = spark.range(80_000).selectExpr("7L AS file_id", "id + 1 AS line_no", f"{text} AS line")
    schema = StructType([StructField("weight_kg", DoubleType()), StructField("name", StringType()), StructField("chip", StringType())])
    split = split_files(lines.hint("merge"), ["file_id"], names=schema.names)
    assert [tuple(r) for r in split.unreadable.collect()] == [(7, 70_002, "a,b,c")]
    rows = split.rows.select("line_no", *typed_columns(schema), F.spark_partition_id().alias("task"))
    found = rows.groupBy("task").agg(F.expr("count_if(name = concat('N', line_no - 1) AND weight_kg = line_no - 1 AND chip IS NULL)").alias("n")).collect()
    assert sum(r.n for r in found) == 79_998
    assert max(r.n for r in found) < 60_000


@pytest.mark.parametrize(
    ("text", "seconds"),
    [
        ("2020-01-01T00:00:10Z", 10), ("2020-01-01T01:00:10+01:00", 10), ("2020-01-01 00:00:10", 10), ("2020-01-01", 0),
        ("2020-01-01T00:00:10ZZ", None), ("2020-01-01Z", None), ("2020-13-01T00:00:00Z", None), ("10:00Z", None),
    ],
)
def test_timestamps_with_and_without_offset(spark, text, seconds):
    got = spark.range(1).select(F.unix_seconds(utc_timestamp(F.lit(text)))).first()[0]
    assert got == (None if seconds is None else 1_577_836_800 + seconds)


def test_wide_draws_and_derived_values(spark, scratch):
    lines = ['"","N","N_i[1]","N_i[2]","alpha.mu[1]","lambda[1]","alpha[1]"', '"1",5,2,3,0,1,0.5', '"2",9,4,NA,1,2.5,x', "3,1"]
    rows = [(1, 1, i, line) for i, line in enumerate(lines, 1)]
    spark.createDataFrame(rows, "run_id long, export_no int, line_no long, line string").write.parquet(f"{scratch}/draws_csv.parquet")
    levels = [(1, "area", 1, "AB"), (1, "provider", 1, "S01")]
    spark.createDataFrame(levels, "run_id long, dimension string, idx int, label string").write.parquet(f"{scratch}/model_levels.parquet")

    got = {(r.draw, r.parameter): (r.label, r.value) for r in imports.import_wide_draws(spark, scratch).collect()}
    assert len(got) == 12
    assert got[1, "N_total"] == (None, 5.0) and got[1, "alpha[1]"] == ("S01", 0.5)
    assert got[2, "N_i[2]"] == (None, None) and got[2, "lambda[1]"] == ("AB", 2.5) and got[2, "alpha[1]"] == ("S01", None)

    derived = {r.parameter: r for r in imports.derive_rates_and_totals(spark, scratch).collect()}
    total, rate = derived["N_total"], derived["lambda[1]"]
    assert (total.label, total.draws, total.derived_mean, total.saved, total.mismatches) == (None, 1, 5.0, 1, 0)
    assert (rate.label, rate.draws, rate.saved, rate.mismatches) == ("AB", 2, 2, 1)
    assert math.isclose(rate.derived_mean, (1 + math.e) / 2)


def write_records(spark, folder: str, rows: list[dict]) -> None:
    full = [tuple({"record_id": i, **r}.get(c) for c in RECORD_COLUMNS) for i, r in enumerate(rows, 1)]
    spark.createDataFrame(full, RECORD_SCHEMA).write.parquet(f"{folder}/pet_records.parquet")


def test_residual_chips(spark, scratch):
    dog = {"provider": "P1", "birth_month": "2019-01", "breed": "PUG", "sex": "M"}
    write_records(spark, scratch, [
        {**dog, "name": "ZOÉ", "chip": "985 1a"}, {**dog, "name": "zo e", "chip": "9851A"},
        {**dog, "name": "REX", "chip": "7"}, {**dog, "name": None, "chip2": "7"},
        {**dog, "name": "BO", "chip": "5 5"}, {**dog, "name": "BO", "chip": "55"}, {**dog, "name": "SOLO", "chip": "1", "chip2": " "},
    ])
    got = {r.chip: (r.dogs, r.record_ids, r.differs, r.spelling_only) for r in dedup.residual_chip_duplicates(spark, scratch).collect()}
    assert got == {"9851A": (2, [1, 2], ["name"], True), "7": (2, [3, 4], ["name"], False), "55": (2, [5, 6], [], True)}


def test_capture_recapture(spark, scratch):
    def dog(name: str, provider: str, area: str | None = "AB") -> dict:
        return {"provider": provider, "name": name, "chip": name, "postcode_area": area}

    seen = [dog("A", "P1"), dog("A", "P2"), dog("A", "P2"), dog("B", "P1"), dog("C", "P2"), dog("D", "P3"), dog("E", "P1", None), dog("F", "P1", "CD")]
    write_records(spark, scratch, seen)
    got = {r.area: (r.dogs, r.f1, r.f2, r.estimate) for r in dedup.capture_recapture_by_area(spark, scratch).collect()}
    assert got["CD"] == (1, 1, 0, 1.0)
    assert got["AB"][:3] == (4, 3, 1) and math.isclose(got["AB"][3], 4 + 2 / 3 * 3 * 2 / 4)


def survival_by_loop(dogs: list[tuple[int, bool]]) -> dict[int, tuple[int, int, float]]:
    curve, survival = {}, 1.0
    for age in sorted({a for a, dead in dogs if dead}):
        at_risk, deaths = sum(a >= age for a, _ in dogs), sum(a == age and dead for a, dead in dogs)
        survival *= 1 - deaths / at_risk
        curve[age] = (at_risk, deaths, survival)
    return curve


def test_lifespan_survival(spark, scratch):
    births = pd.Timestamp("2000-01-01")
    ages = [(i * 7 % 20 + 1, True) for i in range(19)] + [(7565, False)]
    rows = [("Dead", str((births + pd.Timedelta(days=a)).date())) if dead else ("Alive", None) for a, dead in ages]
    rows += [("Dead", "1999-12-31"), ("Dead", "2001-02-30"), ("Dead", None), (None, "2001-01-01")]
    full = [(i, "S01", None, None, None, None, s, None, None, "2000-01-01", end) for i, (s, end) in enumerate(rows)]
    spark.createDataFrame(full, REGISTER_SCHEMA).write.parquet(f"{scratch}/dog_register.parquet")
    got = {r.age_days: r for r in register.lifespan_survival(spark, scratch).collect()}
    want = survival_by_loop(ages)
    assert set(got) == set(want)
    for age, (at_risk, deaths, survival) in want.items():
        assert (got[age].at_risk, got[age].deaths) == (at_risk, deaths)
        assert math.isclose(got[age].survival, survival, rel_tol=1e-9)
    assert [a for a, r in got.items() if r.is_limit] == [max(want)]
