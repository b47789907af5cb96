"""Plan checks: the plan that a job returns has no Python UDF, no cross product and no window
without a partitioning. Steps that a job wrote to files before are not part of that plan: area
abundances are weighed with numpy in such a step."""

from __future__ import annotations

import re

import pytest

from tallyho.plans import dedup, lookups, model, posterior, records, register

JOBS = {
    module.__name__.rsplit(".", 1)[1] + "." + name: getattr(module, name)
    for module, names in [
        (register, ["area_row_totals", "grand_total", "cohort_area_provider_counts", "encode_register_categories"]),
        (lookups, ["area_covariates", "lookup_integer_totals", "lookup_alignment_check"]),
        (records, ["column_completeness", "birth_month_values", "provider_pair_overlap", "approx_distinct_chips_per_area"]),
        (dedup, ["exact_copy_removal", "chip_key_merge", "postcode_merge", "dedup_crosswalk", "records_to_area_counts",
                 "mark_chip_key_duplicates", "alias_anomalies", "chipless_identity_collisions", "postcode_merge_literal"]),
        (posterior, ["hpd_interval_by_area", "quantile_interval_by_area", "summarize_posterior", "national_total_summary",
                     "draw_density", "human_pop_trend", "per_capita_report", "convergence_diagnostics"]),
        (model, ["count_log_likelihood", "log_prior_density", "expected_cell_counts", "detection_probability",
                 "conditional_area_abundance"]),
    ]
    for name in names
}

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_is_jvm_side_and_partitioned(spark, sf0001, name):
    df = JOBS[name](spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plan uses {op}"
    for partition_spec in re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert partition_spec.strip(), f"{name} has a window without partitioning"
