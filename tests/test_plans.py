"""Physical plans: no Python in any batch query, partial aggregation before the
shuffles that a hot key could skew, and column pruning at the scan."""

from __future__ import annotations

import pytest

from funnelforge.plans import jobs

LAZY_JOBS = [
    "integrity_violation_rows", "funnel_stage_distribution", "funnel_overview_by_segment",
    "normalised_funnel_overview", "dropoff_with_slice_rate", "monthly_cohort_funnel", "daily_funnel_trend",
    "partner_scorecard", "time_to_convert_by_segment", "signup_uplift_what_if", "approx_gap_percentiles",
    "segment_conversion", "channel_summary", "funnel_totals", "best_channel", "biggest_dropoff", "best_ab_test",
    "best_device", "best_channel_device", "compare_journey_speed", "funnel_quality_report", "ab_results_cleaned",
    "ab_assignment_conflicts", "ab_outcome_attach", "ab_results_funnel_outcome", "ab_significance_test",
    "ab_results_by_device", "ab_power_analysis", "funnel_from_events", "event_funnel_overview",
    "campaign_funnel_overview", "daily_active_visitors", "approx_daily_visitors", "late_arrival_profile",
]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_in_plan(spark, sf0001, name):
    plan = physical_plan(getattr(jobs, name)(spark, sf0001))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_event_funnel_aggregates_before_the_visitor_shuffle(spark, sf0001):
    plan = physical_plan(jobs.funnel_from_events(spark, sf0001))
    visitor_exchange = plan.index("Exchange hashpartitioning(visitor_id")
    assert "partial_collect_set" in plan[visitor_exchange:]
    assert "WindowGroupLimit" in plan


def test_overview_scan_reads_only_needed_columns(spark, sf0001):
    plan = physical_plan(jobs.segment_conversion(spark, sf0001))
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "partner_id" in read_schema and "country" in read_schema and "converted_paid" in read_schema
    assert "event_id" not in read_schema and "landing_date" not in read_schema
    assert "partial_sum" in plan or "partial_count" in plan


@pytest.mark.parametrize("name", ["ab_outcome_attach", "ab_results_funnel_outcome"])
def test_only_payers_are_exchanged_for_outcomes(spark, sf0001, name):
    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    funnel = plan[: plan.index("landing_date")].split("\n")  # down to the scan of the visitor records
    below = funnel[max(i for i, line in enumerate(funnel) if "Aggregate [visitor_id" in line):]
    assert any("Filter" in line and "converted_paid" in line for line in below)


def test_large_input_settings():
    from funnelforge.session import large_input_conf

    conf = large_input_conf(100 * 1024**4, cores=8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (128 * 1024**2)
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
    small = large_input_conf(10 * 1024**2, cores=8)
    assert int(small["spark.sql.shuffle.partitions"]) == 24


def test_command_line_lists_every_job():
    from funnelforge.__main__ import available_jobs

    registry = available_jobs()
    assert {"gold_funnel_overview", "medallion_full_refresh", "events_to_bronze_job", "ab_power_analysis"} <= set(registry)
    assert len(registry) == 80
