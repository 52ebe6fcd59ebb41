"""Later extracts merged into stored silver. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from funnelforge.operators.silver import current_columns, merge_extracts, silver_upsert, visitor_silver
from funnelforge.plans import jobs
from funnelforge.plans.refresh import SilverRefresh
from funnelforge.spec import FUNNEL_TEXT_SCHEMA, FUNNEL_UPDATE_SCHEMA


def record(event, visitor, paid="false", channel="direct"):
    return (event, visitor, "p1", channel, "GB", "mobile", "2025-01-01", "true", "true", "2025-01-02", "true", "2025-01-05", paid, None, "true", "true", paid)


def rows(df):
    return sorted(map(str, df.collect()))


def test_extracts_in_any_order_and_repeated(spark):
    at = lambda day: dt.datetime(2025, 2, day)
    raw = spark.createDataFrame([record("E1", "a"), record("E2", "b"), record("E3", "b")], FUNNEL_TEXT_SCHEMA)
    first = [(*record("E1", "a", "true"), at(3)), (*record("E4", "c"), at(3))]
    second = [(*record("E1", "a", "no"), at(2)), (*record("E4", "c", "yes"), at(3)), (*record("E5", "b", channel=None), at(1))]
    one, two = (spark.createDataFrame(r, FUNNEL_UPDATE_SCHEMA) for r in (first, second))
    silver = visitor_silver(raw)
    want = rows(current_columns(merge_extracts(merge_extracts(silver, one), two)))
    assert want == rows(current_columns(merge_extracts(merge_extracts(merge_extracts(silver, two), one), two)))
    assert want == rows(silver_upsert(raw, one.unionByName(two)))
    kept = {r["visitor_id"]: (r["event_id"], r["converted_paid"], r["channel"]) for r in merge_extracts(merge_extracts(silver, one), two).collect()}
    # Of c's two versions of the same time the greater text wins.
    assert kept == {"a": ("E1", True, "direct"), "b": ("E5", False, None), "c": ("E4", True, "direct")}


def test_second_refresh_starts_from_the_stored_silver(spark, sf0001, store_dir):
    first = jobs.medallion_incremental_refresh(spark, sf0001).collect()
    again = jobs.medallion_incremental_refresh(spark, sf0001).collect()
    after = lambda found: sorted((str(r["channel"]), str(r["partner_id"]), r["visitors_after"], r["paid_after"]) for r in found if r["visitors_after"])
    assert after(first) == after(again)
    assert all(r["visitors_before"] == r["visitors_after"] and r["paid_before"] == r["paid_after"] for r in again)
    assert any(r["visitors_before"] != r["visitors_after"] for r in first)
    stored = SilverRefresh(spark, jobs.raw_funnel(spark, sf0001), "medallion_incremental_refresh")
    visitors = jobs.raw_funnel(spark, sf0001).select("visitor_id").union(jobs.raw_updates(spark, sf0001).select("visitor_id"))
    assert stored.before.count() == visitors.distinct().count() == sum(r["visitors_after"] for r in again)
    assert stored.store.read_current("gold_funnel_overview").count() == len(after(again))
