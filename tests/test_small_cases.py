"""Hand-traced de-duplication cases in both readings, and numeric cases with known answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from records_builder import frame, record

from tallyho.functions import numbers as N
from tallyho.operators import dedup as ops
from tallyho.operators import draws as D
from tallyho.operators import model as M
from tallyho.operators.ranking import exact_quantiles, group_positions, hpd_interval, keep_first_rows
from tallyho.plans.dedup import merged_register
from tallyho.plans.register import area_provider_counts, living_cohort

# (postcode, chip, chip2, status) per record id, then the survivors as
# {record_id: status} in the literal and in the clustered reading.
CASES = {
    "exact copy": ([(1, "M1", "A", None, "Alive"), (2, "M1", "A", None, "Alive")], {1: "Alive"}, {1: "Alive"}),
    "status conflict": ([(1, "M1", "A", None, "Alive"), (2, "L2", "A", None, "Dead")], {1: "Dead"}, {1: "Dead"}),
    "chip and no chip": ([(1, "M1", "A", None, "Alive"), (2, "M1", None, None, "Alive")], {2: "Alive"}, {1: "Alive"}),
    "null chips": ([(1, "M1", None, None, "Alive"), (2, "L2", None, None, "Alive")], {1: "Alive"}, {1: "Alive", 2: "Alive"}),
    "null status": ([(1, "M1", "A", None, "Alive"), (2, "M1", "A", None, None)], {1: "Dead"}, {1: "Alive"}),
    "death under an alias": ([(1, "M1", "A", "B", "Alive"), (2, "L2", "B", None, "Dead")], {1: "Alive"}, {1: "Dead"}),
    "self alias": ([(1, "M1", "A", "A", "Alive")], {}, {1: "Alive"}),
    "swapped chips": ([(1, "M1", "A", "B", "Alive"), (2, "L2", "B", "A", "Alive")], {}, {1: "Alive"}),
    "two chips": ([(1, "M1", "A", None, "Alive"), (2, "M1", "B", None, "Alive")], {2: "Alive"}, {1: "Alive", 2: "Alive"}),
    "three chips": (
        [(1, "M1", "A", None, "Alive"), (2, "M1", "B", None, "Dead"), (3, "M1", "C", None, "Alive")],
        {2: "Dead"},
        {1: "Alive", 2: "Dead", 3: "Alive"},
    ),
    "empty": ([], {}, {}),
}


def _literal(df):
    out = ops.literal_output(ops.literal_phases(df)["postcode"])
    return {r.record_id: r.status for r in out.collect()}


def _clustered(df):
    return {r.record_id: r.status for r in merged_register(df).collect()}


@pytest.mark.parametrize("case", sorted(CASES))
def test_dedup_cases(spark, case):
    rows, literal, clustered = CASES[case]
    df = frame(spark, [record(*r) for r in rows])
    assert _literal(df) == literal
    assert _clustered(df) == clustered


def test_sparse_row_moves_last(spark):
    df = frame(spark, [record(1, "M1", "A", None, "Alive", extra_nulls=15), record(2, "M1", "A", None, "Alive", extra_nulls=13)])
    missing = {r.record_id: r.missing for r in ops.with_missing(df).collect()}
    assert missing == {1: 16, 2: 14}
    assert _literal(df) == {2: "Alive"}
    assert _clustered(df) == {2: "Alive"}


def test_colliding_aliases(spark):
    df = frame(spark, [record(1, "M1", "A", "C", "Alive"), record(2, "L2", "B", "C", "Alive"), record(3, "N3", "D", None, "Alive", name="FIDO")])
    assert _literal(df) == {1: "Alive", 2: "Alive"}
    assert _clustered(df) == {1: "Alive", 3: "Alive"}


def test_chip_key_merge_is_idempotent(spark):
    df = frame(spark, [record(1, "M1", "A", None, "Alive"), record(2, "L2", "A", None, None), record(3, "L2", None, None, "Dead")])
    once = ops.chip_key_merge(df).select(*df.columns)
    twice = ops.chip_key_merge(once).select(*df.columns)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_results_do_not_depend_on_partitioning(spark):
    rows = [record(i, f"M{i % 3}", f"C{i % 5}" if i % 4 else None, f"C{(i + 1) % 5}" if i % 7 == 0 else None,
                   "Dead" if i % 6 == 0 else "Alive") for i in range(60)]
    one = frame(spark, rows).coalesce(1)
    many = frame(spark, rows).repartition(7)
    assert sorted(_clustered(one).items()) == sorted(_clustered(many).items())
    assert sorted(_literal(one).items()) == sorted(_literal(many).items())


def test_living_cohort(spark):
    reg = spark.createDataFrame(
        [(1, "Alive", 18.3), (2, "Alive", 18.4), (3, "Alive", None), (4, "Dead", 5.0)], "reg_id long, status string, age_yrs double"
    )
    assert [r.reg_id for r in living_cohort(reg).collect()] == [1]


def test_integer_truncation_and_missing_total(spark):
    df = spark.createDataFrame([("1.9",), ("2.9",), (None,)], "v string")
    whole = df.select(N.parse_whole("v").alias("w"))
    assert whole.where(F.col("w").isNotNull()).agg(F.sum("w")).first()[0] == 3
    total = whole.agg(F.when(F.count(F.lit(1)) == F.count("w"), F.sum("w"))).first()[0]
    assert total is None


def test_zero_filled_counts(spark):
    reg = spark.createDataFrame([("a", "x"), ("a", "x"), ("b", "y"), (None, "x")], "postcode_area string, provider string")
    got = {(r.area, r.provider): r.n for r in area_provider_counts(reg).collect()}
    assert got == {("a", "x"): 2, ("a", "y"): 0, ("b", "x"): 0, ("b", "y"): 1}


def test_standardize(spark):
    df = spark.createDataFrame([(100.0,), (200.0,), (300.0,)], "x double")
    mean, sd = df.select(F.avg("x")).scalar(), df.select(F.stddev_samp("x")).scalar()
    assert [r.z for r in df.select(((F.col("x") - mean) / sd).alias("z")).orderBy("z").collect()] == [-1.0, 0.0, 1.0]


def test_mean_quantiles_and_hpd(spark):
    df = spark.createDataFrame([(1, float(v)) for v in list(range(1, 10)) + [100]], "g int, value double")
    q = exact_quantiles(df, ["g"], "value", {"lo": 0.025, "hi": 0.975}).first()
    assert math.isclose(q.lo, 1.225) and math.isclose(q.hi, 79.525)
    assert df.agg(F.avg("value")).first()[0] == 14.5
    h = hpd_interval(df, ["g"], "value", 0.8).first()
    assert (h.lower, h.upper) == (1.0, 9.0)


def test_positions_are_a_permutation(spark):
    df = spark.range(0, 5000).select((F.col("id") % 7).alias("g"), (F.col("id") * 7919 % 1000).alias("v"))
    ranked = group_positions(df, ["g"], ["v"], partitions=13)
    per = ranked.groupBy("g").agg(F.min("pos"), F.max("pos"), F.count("*"), F.count_distinct("pos"), F.max("group_rows")).collect()
    for r in per:
        assert r[1] == 1 and r[2] == r[3] == r[4] == r[5]
    bad = ranked.alias("a").join(ranked.alias("b"), ["g"]).where("a.pos < b.pos AND a.v > b.v").count()
    assert bad == 0


def test_keep_first_rows(spark):
    df = spark.range(0, 1000).select(F.col("id").alias("record_id"), (F.col("id") % 2 == 0).alias("sparse"))
    kept = keep_first_rows(df.repartition(5), ["sparse", "record_id"], 700)
    got = sorted((r.sparse, r.record_id) for r in kept.collect())
    want = sorted((r.sparse, r.record_id) for r in df.collect())[:700]
    assert got == want


def test_detection_probability_value(spark):
    p = spark.range(1).select(N.inv_logit(F.lit(0.0) + F.lit(math.log(3)) * F.lit(1.0))).first()[0]
    assert math.isclose(p, 0.75)


def test_binomial_deviance(spark):
    ll = spark.range(1).select(M.cell_log_lik(F.lit(8.0), F.lit(3), F.lit(0.0))).first()[0]
    assert math.isclose(-2 * ll, 3.039652, rel_tol=1e-6)


def test_log_factorial_against_lgamma(spark):
    got = spark.range(0, 2000, 7).select("id", N.log_factorial("id").alias("lf")).collect()
    for r in got:
        assert math.isclose(r.lf, math.lgamma(r.id + 1), rel_tol=1e-13, abs_tol=1e-12)


def test_conditional_abundance_poisson_case(spark):
    cells = spark.createDataFrame([(1, "a", 0.0, [("p", 3)])], "run_id long, area string, z double, cells array<struct<provider:string,n:long>>")
    rates = spark.createDataFrame([(1, "a", 10.0)], "run_id long, area string, lam double")
    effects = spark.createDataFrame([(1, {"p": (0.0, 0.0)})], "run_id long, effects map<string,struct<alpha:double,beta:double>>")
    r = M.conditional_abundance(cells, rates, effects).first()
    assert math.isclose(r.mean_n, 8.0, rel_tol=1e-9)
    assert math.isclose(r.sd_n ** 2, 5.0, rel_tol=1e-9)


def test_convergence_case(spark):
    df = spark.createDataFrame([(1, "t", 1, float(v)) for v in (1, 2, 3)] + [(1, "t", 2, float(v)) for v in (3, 4, 5)],
                               "run_id long, parameter string, chain int, value double")
    r = D.convergence(df, ["run_id", "parameter"]).first()
    assert math.isclose(r.rhat, 1.632993, rel_tol=1e-6) and math.isclose(r.n_eff, 2.666667, rel_tol=1e-6)


def test_quadratic_fit_exact(spark):
    df = spark.createDataFrame([(1, float(x), 1.0 + 2 * x + 3 * x * x) for x in range(5)], "g int, x double, y double")
    for r in D.quadratic_fit(df, ["g"], "x", "y").collect():
        assert math.isclose(r.fitted, r.y, rel_tol=1e-9, abs_tol=1e-9)
        assert r.se < 1e-6


def test_equal_values_spread_with_tiebreak(spark):
    df = spark.range(0, 4000).select(F.lit(1).alias("g"), F.lit(7.0).alias("value"), F.col("id").alias("draw"))
    ranked = group_positions(df, ["g"], ["value", "draw"], partitions=9)
    spread = ranked.select(F.spark_partition_id().alias("p")).distinct().count()
    assert spread > 1
    assert ranked.agg(F.count_distinct("pos"), F.max("pos")).first() == (4000, 4000)
    q = exact_quantiles(df, ["g"], "value", {"m": 0.5}, tiebreak=("draw",)).first()
    h = hpd_interval(df, ["g"], "value", 0.95, tiebreak=("draw",)).first()
    assert q.m == 7.0 and (h.lower, h.upper) == (7.0, 7.0)


def test_repeated_lookup_label_fails(spark, scratch):
    from tallyho.sources.lookups import RepeatedLookupKey, population

    spark.createDataFrame([("AB", "10"), ("AB", "12")], "area_label string, human_population_2011 string").write.parquet(
        f"{scratch}/area_population.parquet"
    )
    with pytest.raises(RepeatedLookupKey):
        population(spark, scratch, check_unique=True)
