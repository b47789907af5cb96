"""Schemas and column groups of the tables the jobs read."""

from pyspark.sql import types as T

# Pooled provider records, one row per record as delivered.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType(), False),
        T.StructField("provider", T.StringType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("registered_on", T.TimestampType(), True),
        T.StructField("name_raw", T.StringType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("birth_month", T.StringType(), True),
        T.StructField("date_of_birth", T.StringType(), True),
        T.StructField("breed", T.StringType(), True),
        T.StructField("crossbreed", T.StringType(), True),
        T.StructField("sex", T.StringType(), True),
        T.StructField("neutered", T.StringType(), True),
        T.StructField("colour", T.StringType(), True),
        T.StructField("chip", T.StringType(), True),
        T.StructField("chip2", T.StringType(), True),
        T.StructField("postcode", T.StringType(), True),
        T.StructField("postcode_area", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("termination_date", T.StringType(), True),
        T.StructField("weight_kg", T.DoubleType(), True),
        T.StructField("vet_practice", T.StringType(), True),
        T.StructField("insurer_ref", T.StringType(), True),
        T.StructField("owner_ref", T.StringType(), True),
        T.StructField("phone_prefix", T.StringType(), True),
        T.StructField("email_domain", T.StringType(), True),
        T.StructField("notes", T.StringType(), True),
    ]
)

RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]

# Every column but the record id: the fields that can be missing and that
# define an exact copy.
PAYLOAD_COLUMNS = [c for c in RECORD_COLUMNS if c != "record_id"]

# Fields that must agree for two records to be the same dog ("B").
IDENTITY_COLUMNS = ["name", "birth_month", "breed", "sex"]

# A record with more missing fields than this is sparse: it is spared by
# exact-copy removal and ordered after every dense record.
SPARSE_THRESHOLD = 14

# The de-duplicated register.
REGISTER_SCHEMA = T.StructType(
    [
        T.StructField("reg_id", T.LongType(), False),
        T.StructField("provider", T.StringType(), True),
        T.StructField("breed", T.StringType(), True),
        T.StructField("crossbreed", T.StringType(), True),
        T.StructField("sex", T.StringType(), True),
        T.StructField("postcode_area", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("microchip", T.StringType(), True),
        T.StructField("age_yrs", T.DoubleType(), True),
        T.StructField("date_of_birth", T.StringType(), True),
        T.StructField("termination_date", T.StringType(), True),
    ]
)

# Categorical register columns that get level codes.
REGISTER_CATEGORIES = ["provider", "breed", "crossbreed", "sex", "postcode_area", "status", "microchip"]
