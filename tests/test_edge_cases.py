"""Hand-built rows for the funnel and experiment edge cases, and the published
report figures rebuilt from their counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from funnelforge.functions.exprs import parse_flag
from funnelforge.operators import experiments as ab
from funnelforge.operators import funnel, insights
from funnelforge.operators import silver as sv
from funnelforge.spec import FUNNEL_RECORD_COLUMNS, FUNNEL_TEXT_SCHEMA


def record(eid, channel, partner, device, landing, su, sd, tr, td, pa, pd):
    """A raw text record; flags and dates as the export writes them (None is a missing field)."""

    def day(d):
        # Two digits name a day of January 2025; other text (such as 'n/a') is kept as written.
        return f"2025-01-{d}" if d is not None and d.isdigit() else d

    values = {
        "event_id": f"EVT{eid:07d}", "visitor_id": f"VIS{eid:07d}", "partner_id": partner, "channel": channel,
        "country": "US", "device": device, "landing_date": day(landing), "visited": "True",
        "signed_up": su, "signup_date": day(sd), "started_trial": tr, "trial_date": day(td),
        "converted_paid": pa, "paid_date": day(pd), "visit_to_signup": su, "signup_to_trial": tr, "trial_to_paid": pa,
    }
    return tuple(values[c] for c in FUNNEL_RECORD_COLUMNS)


# Made-up visitor records for the edge cases (not real traffic).
EDGE_ROWS = [
    record(1, "referral", "P1", "desktop", "01", "T", "01", "T", "03", "T", "13"),
    record(2, "referral", "P1", "mobile", "01", "T", "04", "T", "05", "F", None),
    record(3, "referral", "P1", "mobile", "02", "T", "03", "F", None, "F", None),
    record(4, "referral", "P1", "desktop", "10", "T", "08", "F", None, "F", None),
    record(5, "direct", "P1", "tablet", "02", "F", None, "F", None, "F", None),
    record(6, "paid_social", "P2", "mobile", "03", "F", None, "T", "06", "F", None),
    record(7, "paid_social", "P2", "desktop", "03", "T", "n/a", "T", "08", "T", "20"),
    record(8, None, "P2", "mobile", "04", None, None, None, None, None, None),
]


@pytest.fixture(scope="module")
def edge_silver(spark):
    raw = spark.createDataFrame(EDGE_ROWS, FUNNEL_TEXT_SCHEMA)
    return sv.silver_funnel(sv.ingest_bronze(raw, "2025-02-01T00:00:00"))


def test_silver_labels_and_gaps(edge_silver):
    got = {
        r["event_id"]: (r["time_to_signup_days"], r["time_to_trial_days"], r["time_to_paid_days"], r["funnel_stage"], r["dropped_at"])
        for r in edge_silver.collect()
    }
    assert got["EVT0000001"] == (0, 2, 10, "converted", None)
    assert got["EVT0000002"] == (3, 1, None, "trialing", "trial_to_paid")
    assert got["EVT0000003"] == (1, None, None, "signed_up", "signup_to_trial")
    assert got["EVT0000004"] == (-2, None, None, "signed_up", "signup_to_trial")
    assert got["EVT0000005"] == (None, None, None, "visited", "visit_to_signup")
    assert got["EVT0000006"] == (None, None, None, "trialing", "trial_to_paid")
    assert got["EVT0000007"] == (None, None, 12, "converted", None)
    assert got["EVT0000008"] == (None, None, None, "visited", "visit_to_signup")
    assert sv.integrity_count(edge_silver) == 1


def test_silver_has_no_shuffle(edge_silver):
    plan = edge_silver._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan


def test_overview_counts_rates_and_nulls(edge_silver):
    rows = {r["channel"]: r for r in funnel.funnel_overview(edge_silver).collect()}
    ref, direct, social, unknown = rows["referral"], rows["direct"], rows["paid_social"], rows[None]
    assert (ref.total_visitors, ref.total_signups, ref.total_trials, ref.total_paid) == (4, 4, 2, 1)
    assert (ref.pct_visit_to_signup, ref.pct_signup_to_trial, ref.pct_trial_to_paid, ref.pct_overall_conversion) == (100.0, 50.0, 50.0, 25.0)
    assert (direct.pct_visit_to_signup, direct.pct_signup_to_trial, direct.pct_trial_to_paid, direct.pct_overall_conversion) == (0.0, None, None, 0.0)
    assert (social.pct_visit_to_signup, social.pct_signup_to_trial, social.pct_trial_to_paid) == (50.0, 200.0, 50.0)
    assert (unknown.total_visitors, unknown.total_signups, unknown.pct_overall_conversion) == (1, None, None)


def test_time_to_convert(edge_silver):
    rows = {r["channel"]: r for r in funnel.time_to_convert(edge_silver).collect()}
    ref = rows["referral"]
    assert (ref.avg_days_visit_to_signup, ref.med_days_visit_to_signup) == (0.5, 0.5)
    assert (ref.avg_days_signup_to_trial, ref.med_days_signup_to_trial) == (1.5, 1.5)
    assert (ref.avg_days_trial_to_paid, ref.med_days_trial_to_paid, ref.avg_days_full_journey) == (10.0, 10.0, 12.0)
    social = rows["paid_social"]
    assert (social.avg_days_trial_to_paid, social.med_days_trial_to_paid, social.avg_days_full_journey) == (12.0, 12.0, None)
    assert rows["direct"].avg_days_full_journey is None


def test_empty_input_gives_no_findings(spark):
    empty = sv.silver_funnel(spark.createDataFrame([], FUNNEL_TEXT_SCHEMA))
    assert funnel.funnel_overview(empty).count() == 0
    assert insights.best_device(empty).count() == 0
    assert insights.biggest_dropoff(empty).count() == 0


def test_repeated_visitor_counts_twice(spark):
    raw = spark.createDataFrame([EDGE_ROWS[0], EDGE_ROWS[0]], FUNNEL_TEXT_SCHEMA)
    row = funnel.funnel_overview(sv.silver_funnel(raw)).first()
    assert (row.total_visitors, row.total_paid) == (2, 2)


def test_rounding_uses_the_scaled_double(spark):
    # 23 payers among 4,000 visitors: 100 * 23 / 4000 is the double
    # 0.57499999..., so rounding the scaled value gives 0.57 (rounding the
    # decimal text "0.575" would give 0.58).
    rows = [record(i, "web", "P", "mobile", "01", "T", "01", "T", "02", "T" if i < 23 else "F", "10" if i < 23 else None) for i in range(4000)]
    row = funnel.funnel_overview(sv.silver_funnel(spark.createDataFrame(rows, FUNNEL_TEXT_SCHEMA))).first()
    assert row.pct_overall_conversion == 0.57


def test_flag_spellings_and_junk(spark):
    df = spark.createDataFrame([("True",), ("t",), ("YES",), ("1",), ("false",), ("F",), ("No",), ("0",), ("junk",), (None,)], "f string")
    got = [r[0] for r in df.select(parse_flag("f")).collect()]
    assert got == [True, True, True, True, False, False, False, False, None, None]


# ---------------------------------------------------------------------------
# Experiments
# ---------------------------------------------------------------------------


def enrolments(spark, arms):
    """Made-up enrolments: (test, variant, converted, n) expanded into rows."""
    base = spark.createDataFrame(arms, "test_name string, variant string, k int, n int")
    return base.select(
        "test_name", "variant", "k", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("i")
    ).select(
        F.concat(F.lit("VIS"), F.col("i").cast("string")).alias("visitor_id"),
        "test_name",
        "variant",
        F.when(F.col("i") <= F.col("k"), F.lit("True")).otherwise(F.lit("False")).alias("converted"),
    )


def test_experiment_edge_cases(spark):
    arms = [
        ("threshold", "control", 10, 100), ("threshold", "treatment", 15, 100),
        ("under", "control", 0, 99), ("under", "treatment", 10, 100),
        ("negative", "control", 20, 100), ("negative", "treatment", 15, 100),
        ("rounded", "control", 1, 3), ("rounded", "treatment", 2, 3),
        ("missing_large", "control", 10, 100),
        ("missing_small", "control", 1, 10),
        ("holdout_only", "holdout", 5, 50),
    ]
    got = {r["test_name"]: (r["lift_pp"], r["lift_relative_pct"], r["sample_size_flag"]) for r in ab.ab_test_results(enrolments(spark, arms)).collect()}
    assert got["threshold"] == (5.0, 50.0, "sufficient")
    assert got["under"] == (10.0, None, "underpowered")
    assert got["negative"] == (-5.0, -25.0, "sufficient")
    assert got["rounded"] == (33.34, 100.0, "underpowered")
    assert got["missing_large"] == (None, None, "sufficient")
    assert got["missing_small"] == (None, None, "underpowered")
    assert got["holdout_only"] == (None, None, "sufficient")


def test_published_experiment_results(spark):
    arms = [
        ("pricing_test", "control", 177, 2509), ("pricing_test", "treatment", 600, 2475),
        ("trial_length", "control", 224, 2527), ("trial_length", "treatment", 641, 2475),
        ("cta_button", "control", 196, 2552), ("cta_button", "treatment", 578, 2462),
    ]
    results = ab.ab_test_results(enrolments(spark, arms))
    got = {r["test_name"]: (r["control_conv_rate"], r["treatment_conv_rate"], r["lift_pp"], r["lift_relative_pct"], r["sample_size_flag"]) for r in results.collect()}
    assert got["pricing_test"] == (7.05, 24.24, 17.19, 243.8, "sufficient")
    assert got["trial_length"] == (8.86, 25.9, 17.04, 192.3, "sufficient")
    assert got["cta_button"] == (7.68, 23.48, 15.8, 205.7, "sufficient")
    best = insights.best_ab_test(results).first()
    assert (best.test_name, best.lift_pp) == ("pricing_test", 17.19)


# ---------------------------------------------------------------------------
# Published funnel figures, rebuilt from their counts
# ---------------------------------------------------------------------------

# Visitors / signups / trials / paid per channel and partner, as published.
PUBLISHED_OVERVIEW = {
    ("organic_search", "HealthMedia"): (5032, 1825, 827, 231), ("organic_search", "WellnessPress"): (4965, 1771, 825, 250),
    ("organic_search", "NutriDigital"): (4962, 1766, 813, 224), ("email_campaign", "HealthMedia"): (3214, 1646, 938, 411),
    ("email_campaign", "WellnessPress"): (3379, 1760, 929, 394), ("email_campaign", "NutriDigital"): (3262, 1700, 952, 401),
    ("paid_social", "HealthMedia"): (4127, 1132, 434, 100), ("paid_social", "WellnessPress"): (4224, 1202, 472, 116),
    ("paid_social", "NutriDigital"): (4311, 1281, 493, 120), ("referral", "HealthMedia"): (1683, 1027, 643, 361),
    ("referral", "WellnessPress"): (1698, 1013, 650, 349), ("referral", "NutriDigital"): (1714, 999, 635, 373),
    ("direct", "HealthMedia"): (2472, 1107, 560, 213), ("direct", "WellnessPress"): (2462, 1035, 522, 213),
    ("direct", "NutriDigital"): (2495, 1069, 541, 214),
}


def published_silver(spark):
    """Silver rows with nested flags whose counts equal the published overview."""
    parts = []
    for (channel, partner), (v, s, t, p) in PUBLISHED_OVERVIEW.items():
        parts += [(channel, partner, True, True, True, p), (channel, partner, True, True, False, t - p),
                  (channel, partner, True, False, False, s - t), (channel, partner, False, False, False, v - s)]
    base = spark.createDataFrame(parts, "channel string, partner_id string, signed_up boolean, started_trial boolean, converted_paid boolean, n int")
    return base.select("*", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("i")).where(F.col("n") > 0).drop("n", "i")


def test_published_overview_and_best_channel(spark):
    overview = funnel.funnel_overview(published_silver(spark))
    top = funnel.order_overview(overview).first()
    assert (top.channel, top.partner_id) == ("referral", "NutriDigital")
    assert (top.pct_visit_to_signup, top.pct_signup_to_trial, top.pct_trial_to_paid, top.pct_overall_conversion) == (58.28, 63.56, 58.74, 21.76)
    best = insights.best_channel(overview).first()
    assert (best.channel, best.avg_conv) == ("referral", 21.25)
    assert overview.count() == 15


# ---------------------------------------------------------------------------
# Ranking rules of the findings
# ---------------------------------------------------------------------------


def test_best_channel_ties_go_to_smallest_text_and_null_channel_last(spark):
    # Made-up overview rows: three channels with the same mean rate.
    overview = spark.createDataFrame(
        [(None, "P", 30.0), ("b_channel", "P", 30.0), ("a_channel", "P", 20.0), ("a_channel", "Q", 40.0), ("c", "P", None)],
        "channel string, partner_id string, pct_overall_conversion double",
    )
    best = insights.best_channel(overview).collect()
    assert [(r.channel, r.avg_conv) for r in best] == [("a_channel", 30.0)]


def test_null_metric_ranks_last_and_empty_gives_no_row(spark):
    results = spark.createDataFrame(
        [("t1", None, 1.0, 1.0), ("t2", -3.0, 1.0, 4.0)],
        "test_name string, lift_pp double, treatment_conv_rate double, control_conv_rate double",
    )
    assert insights.best_ab_test(results).first().test_name == "t2"
    assert insights.best_ab_test(results.limit(0)).count() == 0


def test_pair_ties_break_on_channel_then_device(spark):
    # Made-up silver rows: three pairs convert at 100 %; "app" sorts first.
    silver = spark.createDataFrame(
        [("web", "mobile", True), ("web", "desktop", True), ("app", None, True), ("app", "tablet", False)],
        "channel string, device string, converted_paid boolean",
    )
    best = insights.best_channel_device(silver).first()
    assert (best.channel, best.device, best.conv_rate) == ("app", None, 100.0)


def test_speed_comparison_tie_names_the_second_channel(spark):
    times = spark.createDataFrame([("referral", 23.8), ("paid_social", 23.8)], "channel string, avg_days_full_journey double")
    row = insights.compare_speed(times).first()
    assert (row.faster, row.is_tie) == ("paid_social", True)
    missing = insights.compare_speed(times.where("channel = 'referral'")).first()
    assert (missing.days_b, missing.faster, missing.is_tie) == (None, None, None)
