"""Pairs of merged records that differ by a typing slip in name, postcode or birth month.

One edit leaves one half of a name as it was, so names one character apart share a beginning or an
ending of half the shorter one's length. Records meet on a hash of such a half together with postcode, breed, sex
and a pair of months, so that little more than ids is shuffled for it. Each pair that met is then checked exactly.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyho.functions.records import is_year_month


def _accented() -> tuple[str, str]:
    """Every character that decomposes into one character with accents, and those characters."""
    pairs = []
    for code in range(0xC0, 0x30000):
        whole = unicodedata.normalize("NFD", chr(code))
        bare = "".join(c for c in whole if not unicodedata.category(c).startswith("M"))
        if len(bare) == 1 and bare != whole:
            pairs.append((chr(code), bare))
    return "".join(a for a, _ in pairs), "".join(b for _, b in pairs)


def plain(text: Column) -> Column:
    """Upper case, without white space and accents; null if nothing is left."""
    bare = F.regexp_replace(F.translate(F.upper(text), *_accented()), r"(?U)[\s\p{Z}\p{M}]", "")
    return F.when(bare != "", bare)


def _halves(name: Column) -> Column:
    """The beginnings and endings of ``name`` that are half as long as it or as a name one character shorter."""
    length = F.length(name)
    sizes = F.array_distinct(F.array(F.floor(length / 2), F.floor((length - 1) / 2)).cast("array<int>"))
    first = F.transform(sizes, lambda n: F.concat(F.lit("<"), name.substr(F.lit(1), n)))
    last = F.transform(sizes, lambda n: F.concat(F.lit(">"), name.substr(length - n + 1, n)))
    return F.concat(first, last)


def likely_missed_duplicates(merged: DataFrame) -> DataFrame:
    """(record_id, other_id, name_edits, months_apart) of all pairs of merged records that probably are one dog.

    They have the same postcode, breed and sex, names at most one character apart, birth months at most one
    month apart, and not both a chip. Case, spaces and accents don't count in names and
    postcodes. Null, blank and unreadable values match nothing."""
    year, month = F.substring("birth_month", 1, 4).try_cast("int"), F.substring("birth_month", 6, 2).try_cast("int")
    rows = merged.select(
        "record_id",
        plain(F.col("name")).alias("name"),
        plain(F.col("postcode")).alias("postcode"),
        F.when(F.trim("breed") != "", F.col("breed")).alias("breed"),
        F.when(F.trim("sex") != "", F.col("sex")).alias("sex"),
        F.when(is_year_month("birth_month"), year * 12 + month).alias("month"),
        (F.col("chip").isNotNull() | F.col("chip2").isNotNull()).alias("chipped"),
    ).dropna()
    # Of months at most one apart, one is even; an odd month lies in the pairs of both its neighbours.
    months = F.array_distinct(F.array(F.floor(F.col("month") / 2), F.floor((F.col("month") + 1) / 2)))
    halves = rows.withColumn("half", F.explode(_halves(F.col("name")))).withColumn("near", F.explode(months))
    keys = halves.select(F.xxhash64("postcode", "breed", "sex", "half", "near").alias("key"), "record_id", "chipped")
    others = keys.withColumnsRenamed({"record_id": "other_id", "chipped": "other_chipped"})
    met = keys.join(others, "key").where("record_id < other_id and not (chipped and other_chipped)").select("record_id", "other_id").distinct()
    same = ["postcode", "breed", "sex"]
    details = rows.select("record_id", "name", "month", F.struct(*same).alias("same"))
    others = details.withColumnsRenamed({"record_id": "other_id", "name": "other_name", "month": "other_month", "same": "other_same"})
    pairs = met.join(details, "record_id").join(others, "other_id").where("same = other_same and abs(month - other_month) <= 1")
    edits = F.levenshtein("name", "other_name")
    found = pairs.select("record_id", "other_id", edits.alias("name_edits"), F.abs(F.col("month") - F.col("other_month")).cast("int").alias("months_apart"))
    return found.where("name_edits <= 1")
