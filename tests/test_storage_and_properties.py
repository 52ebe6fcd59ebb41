"""Sources, sinks and stored layers; and properties of the approximate and
open-keyed queries, checked against brute force."""

from __future__ import annotations

import csv
import glob
import os
import tempfile

from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from funnelforge.operators import events as ev
from funnelforge.operators import funnel, quality
from funnelforge.operators import silver as sv
from funnelforge.operators.star import star_schema
from funnelforge.plans import jobs
from funnelforge.plans.layout import read_partitioned_silver, write_partitioned_silver


def test_bronze_enrolments_keep_rows_and_values(spark, odd):
    bronze = jobs.bronze_ab_ingest(spark, odd)
    assert_same_rows(bronze.drop("_ingested_at"), duck(odd).execute("SELECT * FROM ab_tests").fetchall())
    stamps = [r[0] for r in bronze.select("_ingested_at").distinct().collect()]
    assert len(stamps) == 1 and len(stamps[0]) == 19 and stamps[0][10] == "T"


def test_silver_build_matches_reference_rows(spark, odd):
    from funnelforge.operators.silver_sql import SILVER_FUNNEL_ROWS_SQL

    silver = jobs.silver_funnel_build(spark, odd)
    assert_same_rows(silver.drop("_ingested_at"), duck(odd).execute(SILVER_FUNNEL_ROWS_SQL).fetchall())


def test_partitioned_silver_reads_back_exactly(spark, odd):
    path = tempfile.mkdtemp(prefix="part-") + "/silver"
    silver = jobs.silver_view(spark, odd)
    silver = silver.unionByName(silver.limit(3).withColumn("partner_id", F.lit("")))
    silver = silver.unionByName(silver.limit(2).withColumn("partner_id", F.lit(None)))
    write_partitioned_silver(silver, path)
    back = read_partitioned_silver(spark, path, silver.schema).select(*silver.columns)
    assert back.exceptAll(silver).count() == 0 and silver.exceptAll(back).count() == 0
    one = back.where((F.col("partner_id") == "AlderWell") & (F.col("landing_month") == 3))
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(partner_id" in plan or "partner_id" in plan.split("PartitionFilters")[1][:200]


def test_quarantine_routes_every_row_once(spark, odd):
    raw = jobs.raw_funnel(spark, odd)
    valid, bad = quality.split_valid(raw)
    assert valid.count() + bad.count() == raw.count()
    assert bad.where(F.col("reason").isNull()).count() == 0
    assert set(r[0] for r in quality.reason_counts(bad).collect()) <= set(quality.REASONS)


def test_star_schema_keys_are_unique_stable_and_complete(spark, odd):
    silver = jobs.silver_view(spark, odd)
    dims, fact = star_schema(silver)
    dims2, _ = star_schema(silver)
    assert_same_rows(dims, [tuple(r) for r in dims2.collect()])
    assert dims.groupBy("dimension", "dim_key").count().where("count > 1").count() == 0
    for d, c in (("partner", "partner_id"), ("channel", "channel"), ("country", "country"), ("device", "device")):
        keys = dims.where(F.col("dimension") == d).select(F.col("dim_key").alias(f"{d}_key"))
        assert fact.join(keys, f"{d}_key", "left_anti").count() == 0
    total = dims.groupBy("dimension").agg(F.sum("n_visitors").alias("n")).collect()
    assert {r["n"] for r in total} == {silver.count()}


def test_approx_daily_visitors_within_five_percent(spark, sf001):
    exact = {(r["day"], r["partner_id"]): r["active_visitors"] for r in jobs.daily_active_visitors(spark, sf001).collect()}
    approx = {(r["day"], r["partner_id"]): r["approx_visitors"] for r in jobs.approx_daily_visitors(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n


def test_approx_gap_percentiles_rank_error(spark, odd):
    got = {r["channel"]: r for r in jobs.approx_gap_percentiles(spark, odd).collect()}
    silver = jobs.silver_view(spark, odd).where(F.col("time_to_paid_days").isNotNull())
    gaps = {}
    for r in silver.select("channel", "time_to_paid_days").collect():
        gaps.setdefault(r[0], []).append(r[1])
    assert got.keys() == gaps.keys()
    import math

    for ch, values in gaps.items():
        values.sort()
        n = len(values)
        assert got[ch]["n_gaps"] == n
        tol = max(1, math.ceil(0.01 * n))
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[ch][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= tol


def test_scd2_history_is_stable_on_rerun(spark, odd):
    a = jobs.visitor_history_scd2(spark, odd)
    b = jobs.visitor_history_scd2(spark, odd)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.where("is_current").groupBy("visitor_id").count().where("count > 1").count() == 0


def test_upsert_is_idempotent(spark, odd):
    raw = jobs.raw_funnel(spark, odd)
    updates = jobs.raw_updates(spark, odd)
    once = sv.silver_upsert(raw, updates)
    twice = sv.silver_upsert(raw, updates.unionByName(updates))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_events_funnel_survives_shuffled_input(spark, odd):
    events = jobs.raw_web_events(spark, odd)
    a = ev.visitor_funnels(events)
    b = ev.visitor_funnels(events.repartition(7, "page_path"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_dropoff_shares_sum_to_one_hundred(spark, odd):
    d = funnel.dropoff_analysis(jobs.silver_view(spark, odd))
    for r in d.groupBy("dropped_at").agg(F.sum("pct_of_stage_dropoffs").alias("s")).collect():
        assert abs(r["s"] - 100.0) < 0.01 * 50


def test_scd2_links_versions_of_a_hot_visitor_across_days(spark):
    import datetime as dt

    from funnelforge.spec import FUNNEL_UPDATE_SCHEMA

    # Made-up extracts: one visitor with 300 versions over 25 days (several a
    # day, one repeated), and a quiet visitor with two.
    base = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    stamps = sorted({base + dt.timedelta(hours=2 * i + (i % 3)) for i in range(300)})

    def row(visitor, n, ts):
        return (f"EVT{n:07d}", visitor, "P", "web", "US", "mobile", "2025-03-01", "True", "True", "2025-03-02",
                "False", None, "False", None, "True", "False", "False", ts)

    rows = [row("VISHOT", i, ts) for i, ts in enumerate(stamps)] + [row("VISHOT", 0, stamps[0])]
    rows += [row("VISQUIET", 9000, base), row("VISQUIET", 9001, base + dt.timedelta(days=40))]
    history = sv.visitor_history(spark.createDataFrame(rows, FUNNEL_UPDATE_SCHEMA))
    got = {(r["visitor_id"], r["valid_from"].replace(tzinfo=None)): r["valid_to"] for r in history.collect()}
    assert len(got) == len(stamps) + 2
    naive = [s.replace(tzinfo=None) for s in stamps]
    for a, b in zip(naive, naive[1:] + [None]):
        to = got[("VISHOT", a)]
        assert (to.replace(tzinfo=None) if to else None) == b
    assert got[("VISQUIET", base.replace(tzinfo=None))].replace(tzinfo=None) == (base + dt.timedelta(days=40)).replace(tzinfo=None)


def test_weekly_visitors_from_daily_sketches(spark, sf001):
    from funnelforge.operators.events import daily_visitor_sketches, visitors_per_period
    from funnelforge.functions.exprs import utc_day

    events = jobs.raw_web_events(spark, sf001)
    weekly = {(r[0], r[1]): r[2] for r in visitors_per_period(daily_visitor_sketches(events)).collect()}
    exact = (
        events.where(F.col("visitor_id").isNotNull())
        .groupBy(F.to_date(F.date_trunc("week", utc_day("event_ts").cast("timestamp"))).alias("w"), "partner_id")
        .agg(F.count_distinct("visitor_id").alias("n"))
        .collect()
    )
    assert len(weekly) == len(exact)
    for r in exact:
        assert abs(weekly[(r["w"], r["partner_id"])] - r["n"]) <= 0.05 * r["n"]
