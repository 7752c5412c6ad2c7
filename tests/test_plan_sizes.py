"""Reports that print no surrogate key must not pay for numbering rows."""

from __future__ import annotations

import pytest

from souk.plans import builds, business, conditions, perf, star, star_checks, validation, views
from souk.plans.lake import Lake


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("report", [
    star_checks.star_row_counts, star_checks.chk_varchar_limits, star_checks.star_safe_revenue, conditions.cond_row_counts,
    conditions.cond_review_band_dist, validation.val_row_counts, validation.val_condition_coverage, validation.val_flag_domain,
])
def test_counts_and_totals_number_no_rows(spark, data_dir, report):
    assert "Window" not in _plan(report(spark, f"{data_dir}/sf0.001"))


def test_sample_reads_few_tables_and_numbers_no_rows(spark, data_dir):
    plan = _plan(star_checks.star_sample(spark, f"{data_dir}/sf0.001"))
    assert plan.count("Relation [") < 20
    assert "Window" not in plan


@pytest.mark.parametrize("report", [
    views.vw_category_performance, perf.perf_category_view, perf.perf_item_report_by_category, business.biz_e_top_categories, business.biz_f_category_freight,
])
def test_category_reports_read_each_table_few_times(spark, data_dir, report):
    assert _plan(report(spark, f"{data_dir}/sf0.001")).count("Relation [") <= 5


def test_collapsed_rows_are_numbered_where_they_are(spark, data_dir):
    plan = star.fact_review(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 2  # the rows once, and their keys once for the sizes of buckets


def test_validation_and_views_read_the_written_star(spark, data_dir, scratch):
    base = f"{data_dir}/sf0.001"
    lake = Lake(spark, base)
    builds.build_star(lake, scratch)
    builds.build_conditions(lake, scratch)
    for report in (validation.val_summary, views.vw_customer_performance, views.vw_delivery_performance):
        files = report(lake).inputFiles()
        assert files and all(scratch in f for f in files)
        assert sorted(map(str, report(lake).collect())) == sorted(map(str, report(spark, base).collect()))
