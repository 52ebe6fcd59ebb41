"""Monthly reports of partners. All rows are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from funnelforge.operators import experiments, funnel, insights
from funnelforge.operators.silver import silver_funnel
from funnelforge.plans.partner_reports import store_partner_reports
from funnelforge.spec import AB_TEXT_SCHEMA, FUNNEL_TEXT_SCHEMA


def made_up_rows():
    rng = random.Random(5)
    yes = lambda share: "true" if rng.random() < share else "false"
    records = []
    for i in range(160):
        month, signed, trial, paid = rng.choice(("01", "02")), yes(0.8), yes(0.7), yes(0.6)
        channel, device = rng.choice(("referral", "paid_social", None)), rng.choice(("mobile", "desktop"))
        partner = rng.choice(("p1", "", None))
        days = [f"2025-{month}-{rng.randrange(lo, lo + 5):02}" for lo in (1, 6, 11, 16)]
        records.append((f"E{i}", f"v{i % 120}", partner, channel, "GB", device, days[0], "true", signed, days[1], trial, days[2], paid, days[3], signed, trial, paid))
    enrolments = [(f"v{rng.randrange(140)}", rng.choice("ab"), rng.choice(("control", "treatment")), yes(0.5)) for _ in range(200)]
    return records, enrolments


def test_each_report_is_the_summary_of_its_own_rows(spark, store_dir):
    records, enrolled = made_up_rows()
    raw, enrolments = spark.createDataFrame(records, FUNNEL_TEXT_SCHEMA), spark.createDataFrame(enrolled, AB_TEXT_SCHEMA.fieldNames())
    got = {tuple(r) for r in store_partner_reports(spark, raw, enrolments, "reports").collect()}
    assert len({r[:2] for r in got}) == 6
    for partner, month in ((None, 1), ("", 2)):
        silver = silver_funnel(raw).where(F.col("partner_id").eqNullSafe(F.lit(partner)) & (F.month("landing_date") == month))
        own = enrolments.join(silver.select("visitor_id").distinct(), "visitor_id")
        summary = insights.insight_summary(
            funnel.funnel_overview(silver), funnel.dropoff_analysis(silver), insights.slice_counts(silver), experiments.ab_test_results(own), funnel.time_to_convert(silver)
        )
        assert {r[2:] for r in got if r[0] == partner and r[1].month == month} == {tuple(r) for r in summary.collect()}

    # Without any records left, only the chosen partner's reports go.
    assert store_partner_reports(spark, raw.limit(0), enrolments, "reports", [""]).count() == 0
    kept = {tuple(r) for r in store_partner_reports(spark, raw, enrolments, "reports", ["p1", None]).collect()}
    assert kept == {r for r in got if r[0] != ""}
