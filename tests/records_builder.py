"""Builds small pooled-record tables for tests. The records are made up for the tests."""

from __future__ import annotations

import datetime as dt

from tallyho.schemas import RECORD_COLUMNS, RECORD_SCHEMA

_FILLER = {
    "provider": "PV01",
    "received_at": dt.datetime(2020, 1, 2, 3, 4, 5, 678901),
    "registered_on": dt.datetime(2019, 12, 30),
    "name_raw": "Rex",
    "date_of_birth": "01/02/2015",
    "crossbreed": "N",
    "neutered": "Y",
    "colour": "BLACK",
    "postcode_area": "MK",
    "termination_date": "01/01/2021",
    "weight_kg": 20.5,
    "vet_practice": "VP1",
    "insurer_ref": "POL-1",
    "owner_ref": "abc",
    "phone_prefix": "01234",
    "email_domain": "example.org",
    "notes": "made-up test note",
}
_NULLABLE = list(_FILLER)


def record(record_id, postcode, chip, chip2, status, name="REX", extra_nulls=0, **overrides):
    """One record; ``extra_nulls`` blanks that many filler fields (in a fixed order)."""
    row = dict(_FILLER)
    row.update(record_id=record_id, name=name, birth_month="2015-02", breed="LAB", sex="M",
               chip=chip, chip2=chip2, postcode=postcode, status=status)
    for c in _NULLABLE[len(_NULLABLE) - extra_nulls:]:
        row[c] = None
    row.update(overrides)
    return tuple(row[c] for c in RECORD_COLUMNS)


def frame(spark, rows):
    return spark.createDataFrame(rows, RECORD_SCHEMA)
