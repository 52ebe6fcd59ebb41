"""Every query with an exact answer, compared row for row with its reference SQL
on the clean sf0.01 tables and on the odd tables (nulls, repeats, dirty text)."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck
from funnelforge.operators import events_sql, experiments_sql, exposures_sql, funnel_sql, reconcile_sql, revenue_sql, silver_sql
from funnelforge.plans import jobs

CASES = {
    "gold_csv_export": (jobs.gold_csv_export, funnel_sql.GOLD_TABLE_ROW_COUNTS_SQL),
    "layer_row_counts": (jobs.layer_row_counts, funnel_sql.LAYER_ROW_COUNTS_SQL),
    "medallion_full_refresh": (jobs.medallion_full_refresh, funnel_sql.LAYER_ROW_COUNTS_SQL),
    "silver_partitioned_write": (jobs.silver_partitioned_write, funnel_sql.SILVER_PARTITIONED_WRITE_SQL),
    "integrity_violation_rows": (jobs.integrity_violation_rows, silver_sql.INTEGRITY_VIOLATION_ROWS_SQL),
    "funnel_stage_distribution": (jobs.funnel_stage_distribution, funnel_sql.FUNNEL_STAGE_DISTRIBUTION_SQL),
    "monthly_cohort_funnel": (jobs.monthly_cohort_funnel, funnel_sql.MONTHLY_COHORT_FUNNEL_SQL),
    "daily_funnel_trend": (jobs.daily_funnel_trend, funnel_sql.DAILY_FUNNEL_TREND_SQL),
    "partner_scorecard": (jobs.partner_scorecard, funnel_sql.PARTNER_SCORECARD_SQL),
    "signup_uplift_what_if": (jobs.signup_uplift_what_if, funnel_sql.SIGNUP_UPLIFT_WHAT_IF_SQL),
    "segment_conversion": (jobs.segment_conversion, funnel_sql.SEGMENT_CONVERSION_SQL),
    "channel_summary": (jobs.channel_summary, funnel_sql.CHANNEL_SUMMARY_SQL),
    "funnel_totals": (jobs.funnel_totals, funnel_sql.FUNNEL_TOTALS_SQL),
    "biggest_dropoff": (jobs.biggest_dropoff, funnel_sql.BIGGEST_DROPOFF_SQL),
    "best_device": (jobs.best_device, funnel_sql.BEST_DEVICE_SQL),
    "best_channel_device": (jobs.best_channel_device, funnel_sql.BEST_CHANNEL_DEVICE_SQL),
    "funnel_record_quarantine": (jobs.funnel_record_quarantine, silver_sql.FUNNEL_RECORD_QUARANTINE_SQL),
    "funnel_quality_report": (jobs.funnel_quality_report, silver_sql.FUNNEL_QUALITY_REPORT_SQL),
    "funnel_visitor_dedup": (jobs.funnel_visitor_dedup, silver_sql.FUNNEL_VISITOR_DEDUP_SQL),
    "silver_upsert_from_updates": (jobs.silver_upsert_from_updates, silver_sql.SILVER_UPSERT_FROM_UPDATES_SQL),
    "visitor_history_scd2": (jobs.visitor_history_scd2, silver_sql.VISITOR_HISTORY_SCD2_SQL),
    "ab_assignment_conflicts": (jobs.ab_assignment_conflicts, experiments_sql.AB_ASSIGNMENT_CONFLICTS_SQL),
    "ab_outcome_attach": (jobs.ab_outcome_attach, experiments_sql.AB_OUTCOME_ATTACH_SQL),
    "ab_significance_test": (jobs.ab_significance_test, experiments_sql.AB_SIGNIFICANCE_TEST_SQL),
    "enrol_sample": (jobs.enrol_sample, experiments_sql.ENROL_SAMPLE_SQL),
    "assign_arms": (jobs.assign_arms, experiments_sql.ASSIGN_ARMS_SQL),
    "web_events_dedup": (jobs.web_events_dedup, events_sql.WEB_EVENTS_DEDUP_SQL),
    "funnel_from_events": (jobs.funnel_from_events, events_sql.FUNNEL_FROM_EVENTS_SQL),
    "daily_active_visitors": (jobs.daily_active_visitors, events_sql.DAILY_ACTIVE_VISITORS_SQL),
    "late_arrival_profile": (jobs.late_arrival_profile, events_sql.LATE_ARRIVAL_PROFILE_SQL),
    "ab_power_analysis": (jobs.ab_power_analysis, experiments_sql.AB_POWER_ANALYSIS_SQL),
    "partner_event_reconciliation": (jobs.partner_event_reconciliation, reconcile_sql.PARTNER_EVENT_RECONCILIATION_SQL),
    "ab_sequential_monitoring": (jobs.ab_sequential_monitoring, exposures_sql.AB_SEQUENTIAL_MONITORING_SQL),
    "ab_conversion_delay": (jobs.ab_conversion_delay, exposures_sql.AB_CONVERSION_DELAY_SQL),
    "renewal_revenue_by_plan": (jobs.renewal_revenue_by_plan, revenue_sql.RENEWAL_REVENUE_BY_PLAN_SQL),
    "channel_attribution": (jobs.channel_attribution, revenue_sql.CHANNEL_ATTRIBUTION_SQL),
    "visitor_sessions": (jobs.visitor_sessions, events_sql.VISITOR_SESSIONS_SQL),
    "robot_traffic_report": (jobs.robot_traffic_report, events_sql.ROBOT_TRAFFIC_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, name, folder, sf001, odd):
    data_dir = sf001 if folder == "sf0.01" else odd
    job, sql = CASES[name]
    got = job(spark, data_dir)
    con = duck(data_dir)
    want = con.execute(sql).fetchall()
    assert_same_rows(got, want)
