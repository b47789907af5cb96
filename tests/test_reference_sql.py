"""Each job against the DuckDB SQL that states what it returns, at sf0.01 and on
the odd tables (nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import pytest
from helpers import duck

from tallyho.plans import dedup, lookups, model, posterior, records, register, sql
from tallyho.streaming import intake

JOBS = {
    "tabulate_area_provider": (register.tabulate_area_provider, ["area", "provider"]),
    "count_matrix_wide": (register.count_matrix_wide, ["area"]),
    "area_row_totals": (register.area_row_totals, ["area"]),
    "grand_total": (register.grand_total, None),
    "cohort_area_provider_counts": (register.cohort_area_provider_counts, ["area", "provider"]),
    "living_cohort": (register.living_cohort_job, ["reg_id"]),
    "encode_register_categories": (register.encode_register_categories, ["column_name", "level"]),
    "area_covariates": (lookups.area_covariates, ["area"]),
    "lookup_integer_totals": (lookups.lookup_integer_totals, None),
    "lookup_alignment_check": (lookups.lookup_alignment_check, ["area"]),
    "record_shape": (records.record_shape, None),
    "column_completeness": (records.column_completeness, ["column_name"]),
    "birth_month_values": (records.birth_month_values, ["birth_month"]),
    "preview_records": (records.preview_records, ["record_id"]),
    "validate_records": (records.validate_records, ["record_id", "rule"]),
    "sparse_record_split": (records.sparse_record_split, ["record_id"]),
    "export_records_csv": (records.export_records_csv, ["record_id"]),
    "provider_pair_overlap": (records.provider_pair_overlap, ["provider_a", "provider_b"]),
    "exact_copy_removal": (dedup.exact_copy_removal, ["record_id"]),
    "chip_key_merge": (dedup.chip_key_merge, ["record_id"]),
    "alias_merge_literal": (dedup.alias_merge_literal, ["record_id"]),
    "postcode_merge": (dedup.postcode_merge, ["record_id"]),
    "status_conflict_groups": (dedup.status_conflict_groups, None),
    "mark_chip_key_duplicates": (dedup.mark_chip_key_duplicates, ["record_id"]),
    "alias_anomalies": (dedup.alias_anomalies, ["record_id", "kind"]),
    "chipless_identity_collisions": (dedup.chipless_identity_collisions, None),
    "retain_draws": (posterior.retain_draws, ["run_id", "chain", "iteration", "parameter"]),
    "label_parameters": (posterior.label_parameters, ["run_id", "chain", "iteration", "parameter"]),
    "area_draws": (posterior.area_draws, ["run_id", "chain", "iteration", "area"]),
    "posterior_mean_by_area": (posterior.posterior_mean_by_area, ["run_id", "area"]),
    "quantile_interval_by_area": (posterior.quantile_interval_by_area, ["run_id", "area"]),
    "hpd_interval_by_area": (posterior.hpd_interval_by_area, ["run_id", "area"]),
    "convergence_diagnostics": (posterior.convergence_diagnostics, ["run_id", "parameter"]),
    "total_per_draw": (posterior.total_per_draw, ["run_id", "chain", "iteration"]),
    "national_total_summary": (posterior.national_total_summary, ["run_id"]),
    "point_intervals": (posterior.point_intervals, ["run_id", "parameter", "width"]),
    "summarize_posterior": (posterior.summarize_posterior, ["run_id", "parameter"]),
    "validate_draws": (posterior.validate_draws, ["run_id"]),
    "draw_histogram": (posterior.draw_histogram, ["run_id", "bin"]),
    "per_capita_draws": (posterior.per_capita_draws, ["run_id", "chain", "iteration", "area"]),
    "per_capita_report": (posterior.per_capita_report, ["run_id", "area"]),
    "area_abundance_report": (posterior.area_abundance_report, ["run_id", "area"]),
    "estimate_comparison": (posterior.estimate_comparison, ["run_id", "area"]),
    "report_number_labels": (posterior.report_number_labels, ["run_id", "area"]),
    "provider_detection_summary": (posterior.provider_detection_summary, ["run_id", "provider"]),
    "detection_probability": (model.detection_probability, ["run_id", "chain", "iteration", "area", "provider"]),
    "expected_cell_counts": (model.expected_cell_counts, ["run_id", "area", "provider"]),
    "count_log_likelihood": (model.count_log_likelihood, ["run_id", "chain", "iteration"]),
    "log_prior_density": (model.log_prior_density, ["run_id", "chain", "iteration"]),
    "stream_daily_intake": (intake.stream_daily_intake, ["provider", "day"]),
    "stream_registration_windows": (intake.stream_registration_windows, ["window_start", "area"]),
}


def test_every_sql_has_a_job():
    assert set(sql.available()) - {"approx_distinct_chips_per_area", "approx_draw_quantiles"} <= set(JOBS)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_distinct_chips_within_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = records.approx_distinct_chips_per_area(spark, data_dir).toPandas().set_index("area")["chips_estimate"]
    want = duck(data_dir).execute(sql.load("approx_distinct_chips_per_area")).df().set_index("area")["chips_estimate"]
    assert set(got.index) == set(want.index)
    for area, exact in want.items():
        allowed = 5 if exact < 100 else 0.05 * exact
        assert abs(got[area] - exact) <= allowed, (area, got[area], exact)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_draw_quantiles_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    con = duck(data_dir)
    got = posterior.approx_draw_quantiles(spark, data_dir).toPandas()
    kept = con.execute(
        "SELECT run_id, parameter, list(value ORDER BY value) AS v FROM (SELECT DISTINCT * FROM posterior_draws "
        "WHERE iteration > 10000 AND (iteration - 10000) % 50 = 0) GROUP BY ALL"
    ).df()
    sorted_values = {(r.run_id, r.parameter): list(r.v) for r in kept.itertuples()}
    import math

    for r in got.itertuples():
        v = sorted_values[(r.run_id, r.parameter)]
        n = len(v)
        assert r.n == n
        for p, q in ((0.025, r.q025), (0.5, r.q50), (0.975, r.q975)):
            lo = min(max(math.floor(p * n - 0.005 * n), 1), n)
            hi = min(max(math.ceil(p * n + 0.005 * n), 1), n)
            assert v[lo - 1] <= q <= v[hi - 1], (r.parameter, p, q)
