"""Ready-to-run jobs: each takes a SparkSession and the folder holding the raw
tables (``funnel_events``, ``ab_tests``, ``funnel_updates``, ``web_events``,
``ab_exposures``, ``charges``) and returns the job's result as a DataFrame.

Jobs that store tables write them into a new run and then make it the current
one: under ``spark.funnelforge.store.dir`` if that is set, where the next run
replaces it, else in a fresh folder inside the shared folder named by
``spark.checkpoint.dir``.  They return what they read back.  Analytical jobs build silver lazily from the raw records, so Catalyst
prunes the scan to the few columns each aggregate needs.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelforge.operators import events as ev
from funnelforge.operators import experiments as ab
from funnelforge.operators import billing, exposures, funnel, insights, journeys, reconcile, revenue, robots, sessions, snapshots
from funnelforge.operators import silver as sv
from funnelforge.operators.star import star_schema
from funnelforge.plans.medallion import MedallionBuild
from funnelforge.plans.partner_reports import store_partner_reports
from funnelforge.plans.refresh import SilverRefresh
from funnelforge.sources.io import (
    input_path,
    job_dir,
    new_run_dir,
    published_run,
    read_charges,
    read_enrolments,
    read_exposures,
    read_funnel_records,
    read_funnel_updates,
    read_web_events,
    write_table,
)

log = logging.getLogger("funnelforge")

# ---------------------------------------------------------------------------
# Inputs
# ---------------------------------------------------------------------------


def raw_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw visitor records of a data folder (text columns)."""
    return read_funnel_records(spark, input_path(data_dir, "funnel_events"))


def raw_enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw experiment enrolments of a data folder (text columns)."""
    return read_enrolments(spark, input_path(data_dir, "ab_tests"))


def raw_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Later partner extracts of visitor records, with their extract time."""
    return read_funnel_updates(spark, input_path(data_dir, "funnel_updates"))


def raw_web_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw click-stream deliveries of a data folder."""
    return read_web_events(spark, input_path(data_dir, "web_events"))


def raw_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged exposures of visitors to experiments."""
    return read_exposures(spark, input_path(data_dir, "ab_exposures"))


def raw_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings of the billing system."""
    return read_charges(spark, input_path(data_dir, "charges"))


def silver_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows computed on the fly from the raw records (not stored)."""
    return sv.silver_funnel(raw_funnel(spark, data_dir))


def build(spark: SparkSession, data_dir: str, job: str, store_inputs: bool = True) -> MedallionBuild:
    """A medallion build writing a new run into the folder of ``job``."""
    return MedallionBuild(spark, data_dir, job_dir(spark, job), store_inputs=store_inputs)


def replace_table(spark: SparkSession, data_dir: str, table: str, job: str, store_inputs: bool = True) -> DataFrame:
    """Build ``table`` in a new run of ``job`` and make this run the current one."""
    run = build(spark, data_dir, job, store_inputs)
    result = getattr(run, table)()
    run.commit()
    return result


# ---------------------------------------------------------------------------
# Medallion layers (stored)
# ---------------------------------------------------------------------------


def bronze_funnel_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stamp and store the raw visitor records as bronze; report the row count."""
    return replace_table(spark, data_dir, "bronze_funnel", "bronze_funnel_ingest")


def bronze_ab_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stamp and store the raw enrolments as bronze; report the row count."""
    return replace_table(spark, data_dir, "bronze_ab", "bronze_ab_ingest")


def silver_funnel_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store typed, enriched silver rows; report the row count and the nesting check."""
    return replace_table(spark, data_dir, "silver", "silver_funnel_build")


def gold_funnel_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the channel x partner funnel waterfall, best overall rate first."""
    return funnel.order_overview(replace_table(spark, data_dir, "gold_funnel_overview", "gold_funnel_overview", store_inputs=False))


def gold_dropoff_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store visitors lost per exit, channel and device with their share of the exit."""
    return funnel.order_dropoff(replace_table(spark, data_dir, "gold_dropoff_analysis", "gold_dropoff_analysis", store_inputs=False))


def gold_time_to_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store mean and exact median days between steps per channel, fastest first."""
    return funnel.order_time_to_convert(replace_table(spark, data_dir, "gold_time_to_convert", "gold_time_to_convert", store_inputs=False))


def gold_ab_test_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store arm sizes, rates, lifts and the sample-size flag per experiment."""
    return ab.order_ab_results(replace_table(spark, data_dir, "gold_ab_test_results", "gold_ab_test_results", store_inputs=False))


def gold_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four gold tables and export each as one CSV file in the run's ``csv`` folder; return row counts."""
    b = build(spark, data_dir, "gold_csv_export")
    counts = b.export_gold_csv()
    b.commit()
    return counts


def medallion_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild bronze, silver and gold, export gold as CSV, publish; return row counts."""
    return build(spark, data_dir, "medallion_full_refresh").full_refresh(export=True)


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every layer, then count the stored tables."""
    b = build(spark, data_dir, "layer_row_counts")
    b.full_refresh(export=False)
    return b.row_counts()


def silver_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store silver partitioned by partner and landing year and month; return rows per partition."""
    from funnelforge.plans.layout import read_partitioned_silver, write_partitioned_silver

    silver = silver_view(spark, data_dir)
    with published_run(spark, "silver_partitioned_write") as run:
        path = run.path("silver_funnel")
        write_partitioned_silver(silver, path)
    stored = read_partitioned_silver(spark, path, silver.schema)
    return stored.groupBy("partner_id", "landing_year", "landing_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows")
    )


# ---------------------------------------------------------------------------
# Analytics over silver
# ---------------------------------------------------------------------------


def integrity_violation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that started a trial without signing up."""
    return sv.integrity_violation_rows(silver_view(spark, data_dir))


def funnel_stage_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each partner's visitors per deepest stage reached."""
    return funnel.funnel_stage_distribution(silver_view(spark, data_dir))


def funnel_overview_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel waterfall by country and device."""
    return funnel.funnel_overview(silver_view(spark, data_dir), by=("country", "device"))


def normalised_funnel_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel waterfall after folding spelling variants of channel and partner."""
    return funnel.funnel_overview(funnel.normalise_dimensions(silver_view(spark, data_dir)))


def dropoff_with_slice_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop-off with the whole channel x device slice's conversion rate."""
    return funnel.dropoff_analysis(silver_view(spark, data_dir), slice_rate="whole_slice")


def monthly_cohort_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel counts and conversion per landing-month cohort and channel."""
    return funnel.monthly_cohort_funnel(silver_view(spark, data_dir))


def daily_funnel_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily landings and payers with a trailing seven-day conversion rate."""
    return funnel.daily_funnel_trend(silver_view(spark, data_dir))


def partner_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic, payers, conversion, median journey and conversion rank per partner."""
    return funnel.partner_scorecard(silver_view(spark, data_dir))


def time_to_convert_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time between steps by partner and device."""
    return funnel.time_to_convert(silver_view(spark, data_dir), by=("partner_id", "device"))


def signup_uplift_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extra signups and payers per channel if visit-to-signup rose by 5 points."""
    return funnel.signup_uplift_what_if(funnel.funnel_overview(silver_view(spark, data_dir)))


def approx_gap_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of trial-to-paid days per channel."""
    return funnel.approx_gap_percentiles(silver_view(spark, data_dir))


def segment_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled visit-to-paid rate per partner and country."""
    return funnel.segment_conversion(silver_view(spark, data_dir))


def channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-channel counts and rates with half-to-even rounding, a cross-check of the overview."""
    return funnel.channel_summary(silver_view(spark, data_dir))


def funnel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-input funnel counts and rates with half-to-even rounding."""
    return funnel.funnel_totals(silver_view(spark, data_dir))


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """One dimension table per attribute and a fact table keyed on them; returns all dimension rows."""
    from funnelforge.operators.star import STAR_DIMENSIONS

    dims, fact = star_schema(silver_view(spark, data_dir))
    with published_run(spark, "star_schema_build") as run:
        stored = run.write("dimension_rows", dims)
        for name, _ in STAR_DIMENSIONS:
            own = stored.where(F.col("dimension") == name)
            run.write(f"dim_{name}", own.select(F.col("dim_key").alias(f"{name}_key"), "value", "n_visitors"))
        run.write("fact_visitor_funnel", fact)
    return stored


# ---------------------------------------------------------------------------
# Insights
# ---------------------------------------------------------------------------


def best_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel with the highest mean of its partners' overall rates."""
    return insights.best_channel(funnel.funnel_overview(silver_view(spark, data_dir)))


def biggest_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exit that loses the most visitors."""
    return insights.biggest_dropoff(silver_view(spark, data_dir))


def best_ab_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Experiment with the largest absolute lift."""
    return insights.best_ab_test(ab.ab_test_results(raw_enrolments(spark, data_dir)))


def best_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device with the highest pooled visit-to-paid rate."""
    return insights.best_device(silver_view(spark, data_dir))


def best_channel_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel x device pair with the highest pooled visit-to-paid rate."""
    return insights.best_channel_device(silver_view(spark, data_dir))


def compare_journey_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean full journey of referral and paid social, and the faster one."""
    return insights.compare_speed(funnel.time_to_convert(silver_view(spark, data_dir)))


def insight_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six findings from one build.

    The gold tables and the visitors per channel and device are stored once;
    the findings read only these small tables.
    """
    b = build(spark, data_dir, "insight_summary", store_inputs=False)
    gold = b.gold()
    slices = b.store.write("channel_device_counts", insights.slice_counts(b.silver()))
    b.commit()
    return insights.insight_summary(
        gold["gold_funnel_overview"], gold["gold_dropoff_analysis"], slices, gold["gold_ab_test_results"], gold["gold_time_to_convert"]
    )


def partner_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline findings of every partner and month, from the partner's own visitors; stored per partner."""
    return store_partner_reports(spark, raw_funnel(spark, data_dir), raw_enrolments(spark, data_dir), "partner_monthly_report")


# ---------------------------------------------------------------------------
# Data quality and versioned records
# ---------------------------------------------------------------------------


def funnel_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every raw record: bad rows stored with their reason, valid rows passed on to silver.

    Returns every record's (event_id, visitor_id, reason), NULL for valid ones.
    """
    from funnelforge.operators import quality

    with published_run(spark, "funnel_record_quarantine") as run:
        checked = run.write("checked_records", quality.quarantine_reasons(raw_funnel(spark, data_dir)))
        bad = run.write("quarantine", checked.where(F.col("reason").isNotNull()))
        run.write("silver_funnel_valid", sv.silver_funnel(checked.where(F.col("reason").isNull()).drop("reason")))
    for row in quality.reason_counts(bad).collect():
        log.info("quarantined %d rows: %s", row["n_rows"], row["reason"])
    return checked.select("event_id", "visitor_id", "reason")


def funnel_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, blanks, unparseable and distinct values per raw column."""
    from funnelforge.operators.quality import column_profile

    return column_profile(raw_funnel(spark, data_dir))


def funnel_visitor_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one silver row per visitor, from the most recently issued record."""
    with published_run(spark, "funnel_visitor_dedup") as run:
        stored = run.write("silver_funnel_dedup", sv.kept_silver_per_visitor(raw_funnel(spark, data_dir)))
    return stored.select("visitor_id", "event_id", "n_records", "funnel_stage", "dropped_at")


def silver_upsert_from_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge later extracts into the stored silver: every visitor's newest version."""
    refresh = SilverRefresh(spark, raw_funnel(spark, data_dir), "silver_upsert_from_updates")
    merged = refresh.merge(raw_updates(spark, data_dir))
    refresh.commit()
    return sv.current_columns(merged)


def medallion_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge later extracts into stored silver, renew gold from it, and return what changed per channel and partner."""
    refresh = SilverRefresh(spark, raw_funnel(spark, data_dir), "medallion_incremental_refresh")
    updates = raw_updates(spark, data_dir)
    refresh.merge(updates)
    refresh.report_flags(updates)
    refresh.build_gold()
    refresh.commit()
    return refresh.changes()


def partner_event_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far partners' records and our click-stream agree, per partner and step; stores the visitors who differ."""
    partner = sv.silver_upsert(raw_funnel(spark, data_dir), raw_updates(spark, data_dir))
    events = ev.visitor_funnels(raw_web_events(spark, data_dir))
    with published_run(spark, "partner_event_reconciliation") as run:
        compared = run.write("compared_steps", reconcile.compare_visitor_steps(partner, events))
        run.write("one_sided_steps", compared.where("in_partner != in_events").drop("same_day"))
    return reconcile.step_agreement(compared)


def visitor_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the validity-dated history of every visitor's extracted versions."""
    with published_run(spark, "visitor_history_scd2") as run:
        return run.write("visitor_history", sv.visitor_history(raw_updates(spark, data_dir)))


# ---------------------------------------------------------------------------
# Experiments
# ---------------------------------------------------------------------------


def ab_results_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Experiment results after folding spellings, counting repeats once and dropping two-arm visitors."""
    return ab.ab_test_results(ab.clean_enrolments(raw_enrolments(spark, data_dir)))


def ab_assignment_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors recorded in more than one arm of the same experiment."""
    return ab.assignment_conflicts(raw_enrolments(spark, data_dir))


def ab_outcome_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every enrolment with the visitor's paid outcome from the funnel records."""
    return ab.attach_outcome(raw_enrolments(spark, data_dir), silver_view(spark, data_dir))


def ab_results_funnel_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lift with the funnel's paid outcome: enrolments are counted per (visitor, test, arm) before the join."""
    counts = ab.enrolment_counts(raw_enrolments(spark, data_dir), ("visitor_id", "test_name", "variant"))
    attached = counts.join(ab.paying_visitors(silver_view(spark, data_dir)), "visitor_id", "left")
    return ab.ab_test_results(attached, outcome=F.coalesce(F.col("_paid"), F.lit(False)), weight="n_rows")


def ab_significance_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-proportion z-test per experiment."""
    return ab.significance_test(raw_enrolments(spark, data_dir))


def ab_results_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lift per test and device: enrolments are counted per distinct row before the device join."""
    kept = sv.latest_record_per_visitor(raw_funnel(spark, data_dir)).select("visitor_id", "device")
    counts = ab.enrolment_counts(raw_enrolments(spark, data_dir))
    enrol = counts.join(kept, "visitor_id", "left")
    return ab.ab_test_results(enrol, by=("test_name", "device"), weight="n_rows")


def ab_power_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum detectable lift per experiment for the arm sizes reached."""
    return ab.power_analysis(raw_enrolments(spark, data_dir))


def ab_sequential_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each experiment's arms day by day, with a p-value that allows stopping at any time."""
    return exposures.sequential_monitoring(exposures.joined_and_paid(raw_exposures(spark, data_dir), raw_funnel(spark, data_dir)))


def ab_conversion_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from enrolment to payment per experiment arm."""
    return exposures.conversion_delay(exposures.joined_and_paid(raw_exposures(spark, data_dir), raw_funnel(spark, data_dir)))


def ab_exposure_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was known of the visitor at every experiment exposure."""
    return snapshots.exposure_snapshot(raw_exposures(spark, data_dir), raw_updates(spark, data_dir), raw_web_events(spark, data_dir))


def ab_revenue_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per enrolled visitor of both arms of every experiment, with an interval of the difference."""
    payments = revenue.purchase_events(raw_web_events(spark, data_dir)).where("kind = 'payment'")
    booked = payments.join(revenue.revenue_per_event(raw_charges(spark, data_dir)), "event_id")
    return exposures.revenue_lift(raw_exposures(spark, data_dir), booked.select("visitor_id", "event_ts", "revenue_cents"))


def enrol_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly floor(0.3 x N) visitors chosen by a salted hash."""
    return ab.enrol_sample(raw_funnel(spark, data_dir).select("visitor_id"))


def assign_arms(spark: SparkSession, data_dir: str) -> DataFrame:
    """One experiment and one arm per enrolled visitor by salted hashes."""
    return ab.assign_arms(ab.enrol_sample(raw_funnel(spark, data_dir).select("visitor_id")))


# ---------------------------------------------------------------------------
# Click-stream
# ---------------------------------------------------------------------------


def web_events_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the click-stream with each event's first delivery only."""
    with published_run(spark, "web_events_dedup") as run:
        return run.write("web_events_dedup", ev.dedup_web_events(raw_web_events(spark, data_dir)))


def funnel_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One funnel record per landed visitor, built from the click-stream."""
    return ev.visitor_funnels(raw_web_events(spark, data_dir))


def event_funnel_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel x partner funnel waterfall built from the click-stream."""
    return funnel.funnel_overview(ev.visitor_funnels(raw_web_events(spark, data_dir)))


def experiment_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnels from events, enrolment, arms, outcomes and lift.

    The visitor funnels feed both the enrolment and the outcome lookup, so
    they are stored once in the run folder rather than rebuilt from the
    event log twice.
    """
    out = new_run_dir(spark, "experiment_from_events")
    visitors = write_table(ev.visitor_funnels(raw_web_events(spark, data_dir)), f"{out}/visitor_funnels")
    arms = ab.assign_arms(ab.enrol_sample(visitors.select("visitor_id")))
    outcomes = arms.join(visitors.select("visitor_id", "converted_paid"), "visitor_id")
    return ab.ab_test_results(outcomes, outcome=F.col("converted_paid"))


def campaign_funnel_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel waterfall per channel and landing campaign, from the event log."""
    return funnel.funnel_overview(ev.campaign_funnels(raw_web_events(spark, data_dir)), by=("channel", "utm_campaign"))


def daily_active_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct visitors and events per UTC day and partner."""
    return ev.daily_active_visitors(raw_web_events(spark, data_dir))


def approx_daily_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct visitors per UTC day and partner."""
    return ev.approx_daily_visitors(raw_web_events(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late events reach the collector, per event day."""
    return ev.late_arrival_profile(raw_web_events(spark, data_dir))


def paid_retention_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's new payers that has not cancelled 30, 60 and 90 days after paying."""
    return ev.paid_retention_by_cohort(raw_web_events(spark, data_dir))


def renewal_revenue_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments, renewals and revenue per month, channel and plan."""
    out = new_run_dir(spark, "renewal_revenue_by_plan")
    events = write_table(revenue.purchase_events(raw_web_events(spark, data_dir)), f"{out}/purchase_events")
    return revenue.renewal_revenue_by_plan(events, raw_charges(spark, data_dir))


def channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payers and revenue credited to the channels they landed from before paying."""
    out = new_run_dir(spark, "channel_attribution")
    events = write_table(revenue.purchase_events(raw_web_events(spark, data_dir)), f"{out}/purchase_events")
    return revenue.channel_attribution(events, raw_charges(spark, data_dir))


def billing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments never booked or booked twice, hand-booked charges matched by time, and bookings without a payment."""
    with published_run(spark, "billing_reconciliation") as run:
        bookings = run.write("bookings", billing.distinct_bookings(raw_charges(spark, data_dir)))
        booked = run.write("payments", billing.booked_payments(billing.received_payments(raw_web_events(spark, data_dir)), bookings))
        matched = billing.match_by_time(run.write("time_line", billing.time_line(booked, bookings)))
        return run.write("reconciliation", billing.billing_reconciliation(booked, bookings, matched))


def channel_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payers that would be lost if a channel were switched off."""
    run = new_run_dir(spark, "channel_removal_effect")
    return journeys.channel_removal_effect(write_table(revenue.purchase_events(raw_web_events(spark, data_dir)), f"{run}/purchase_events"))


def time_to_pay_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each channel's visitors who have paid by each day after landing."""
    return journeys.time_to_pay_curve(raw_web_events(spark, data_dir))


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the click-stream grouped into sessions."""
    with published_run(spark, "visitor_sessions") as run:
        return run.write("visitor_sessions", sessions.visitor_sessions(sessions.session_events(raw_web_events(spark, data_dir))))


def robot_traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of robots in each partner's daily traffic; stores the robots and the click-stream without them."""
    events = raw_web_events(spark, data_dir)
    with published_run(spark, "robot_traffic_report") as run:
        days = run.write("visitor_days", robots.visitor_days(events))
        found = run.write("robots", robots.robots(days))
        run.write("web_events_without_robots", robots.without_robots(events, found))
        return run.write("robot_traffic", robots.robot_traffic(days, found))


# ---------------------------------------------------------------------------
# Models
# ---------------------------------------------------------------------------


def conversion_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on visitors landing before the cut-off, store the model, score later visitors."""
    from funnelforge.operators import models

    with published_run(spark, "conversion_propensity_model") as run:
        frame = run.write("features", models.propensity_frame(sv.kept_silver_per_visitor(raw_funnel(spark, data_dir))))
        model = models.store_propensity_model(models.train_propensity(frame), run.path("propensity"))
        scored = run.write("scores", models.score_propensity(model, frame))
        metrics = models.evaluate_propensity(scored)
        models.store_model_info(spark, metrics, run.path("propensity"))
    log.info("propensity model: %s", metrics)
    return scored


def paid_conversion_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected new payers per channel and day for the four weeks after the last landing."""
    from funnelforge.operators import models

    visitors = sv.kept_silver_per_visitor(raw_funnel(spark, data_dir))
    return models.paid_conversion_forecast(funnel.normalise_dimensions(visitors, lower=("channel",), trim=()))


def segment_uplift_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lift by visitor segment over cleaned enrolments, segments from each visitor's kept record."""
    from funnelforge.operators import models

    cleaned = ab.clean_enrolments(raw_enrolments(spark, data_dir))
    segments = funnel.normalise_dimensions(
        sv.latest_record_per_visitor(raw_funnel(spark, data_dir)).select("visitor_id", "channel", "device", "partner_id", "country"),
        lower=("channel", "device"),
        trim=("partner_id", "country"),
    ).withColumn("country", F.upper("country"))
    enrolled = cleaned.join(segments, "visitor_id", "left").select(
        "test_name",
        "variant",
        (F.col("converted") == F.lit("true")).alias("converted"),
        "channel",
        "device",
        "partner_id",
        "country",
    )
    return models.segment_uplift(enrolled)
