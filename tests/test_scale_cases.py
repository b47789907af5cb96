"""Cases that only larger inputs show: long chains, many levels, absent parameters."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tallyho.operators import model
from tallyho.operators.components import component_labels
from tallyho.operators.draws import levels, retained
from tallyho.operators.ranking import group_positions
from tallyho.sources.tables import read_table


def test_long_chains_take_few_rounds(spark):
    ids = list(range(20000))
    random.Random(1).shuffle(ids)
    rounds = []
    labels = component_labels(spark.createDataFrame(list(zip(ids, ids[1:])), "node long, hub long"), lambda: rounds.append(1))
    assert labels.agg(F.count("*"), F.max("label")).first() == (20000, 0)
    assert len(rounds) <= 20


def test_positions_are_distinct_with_columns_carried_along(spark):
    rows = spark.range(200000).select(F.xxhash64("id").alias("v"), F.lit("carried").alias("c"), F.col("id").alias("unused"))
    found = group_positions(rows, [], ["v"]).select("v", "pos")
    assert found.agg(F.countDistinct("pos"), F.max("pos")).first() == (200000, 200000)


def test_prior_is_null_without_an_areas_parameters(spark, sf0001):
    kept = retained(read_table(spark, sf0001, "posterior_draws"))
    known = levels(read_table(spark, sf0001, "model_levels"))
    assert model.log_prior(kept, known).where("logprior is null").count() == 0
    less = kept.where(~F.col("parameter").rlike(r"\[5\]$"))
    assert model.log_prior(less, known).where("logprior is not null").count() == 0
