"""Likely missed duplicates against comparing all pairs."""

from __future__ import annotations

import random
import re
import unicodedata

from pyspark.sql import functions as F

from tallyho.operators.near_matches import likely_missed_duplicates, plain

SCHEMA = "record_id long, name string, postcode string, breed string, sex string, birth_month string, chip string, chip2 string"


def bare(text: str | None) -> str:
    kept = (c for c in unicodedata.normalize("NFD", (text or "").upper()) if not unicodedata.category(c).startswith("M") and not c.isspace())
    return "".join(kept)


def edits(a: str, b: str) -> int:
    if a == b:
        return 0
    if len(a) > len(b):
        a, b = b, a
    near = any(a == b[:i] + b[i + 1 :] for i in range(len(b))) if len(a) < len(b) else sum(x != y for x, y in zip(a, b)) == 1
    return 1 if near and len(b) - len(a) <= 1 else 2


def test_pairs_equal_brute_force(spark):
    rng = random.Random(12)
    names = ["REX", "Rex", "REXX", "RÉX", "REE", "R EX", "MAX", "", None, "X", "ROX", "ERX"]
    months = ["2019-12", "2020-01", "2020-02", "2020-13", "unknown", None]
    rows = [
        (i, rng.choice(names), rng.choice(["AB12 3", "ab123", "AB12 4", None]), rng.choice(["PUG", "PUG", " ", "pug"]), rng.choice(["M", "M", "F", None]),
         rng.choice(months), rng.choice([None, None, "1"]), rng.choice([None, None, None, "2"]))
        for i in range(600)
    ]
    expected = set()
    for a in rows:
        for b in rows:
            if a[0] < b[0] and bare(a[1]) and bare(b[1]) and bare(a[2]) == bare(b[2]) != "" and a[3] == b[3] != " " and a[4] == b[4] is not None:
                both = [re.fullmatch(r"(\d{4})-(0[1-9]|1[0-2])", r[5] or "") for r in (a, b)]
                if all(both) and not all(r[6] or r[7] for r in (a, b)):
                    apart = abs(int(both[0][1]) * 12 + int(both[0][2]) - int(both[1][1]) * 12 - int(both[1][2]))
                    if apart <= 1 and edits(bare(a[1]), bare(b[1])) <= 1:
                        expected.add((a[0], b[0], edits(bare(a[1]), bare(b[1])), apart))
    found = [tuple(r) for r in likely_missed_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and len(expected) > 100


def test_plain_texts(spark):
    texts = ["é é", "Ångström ß", "ệ x", "  ", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", plain(F.col("t")).alias("p")).collect()
    assert [r.p for r in rows] == [bare(t) or None for t in texts]
