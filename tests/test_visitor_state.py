"""Visitor funnels kept from batch to batch equal the funnels of all events at once, and finished visitors leave the open table."""

from __future__ import annotations

import tempfile
from datetime import date, datetime, timedelta

from conftest import assert_same_rows
from funnelforge.operators import events as ev
from funnelforge.spec import WEB_EVENT_SCHEMA
from funnelforge.streaming.visitor_state import VisitorFunnels

START = datetime(2025, 1, 1, 12)


def batch(spark, first_id, rows):
    """Events from (visitor, type, day) triples, received an hour after they happened."""
    values = []
    for i, (visitor, kind, day) in enumerate(rows):
        at = START + timedelta(days=day)
        known = {"event_id": first_id + i, "visitor_id": visitor, "event_type": kind, "event_ts": at,
                 "received_ts": at + timedelta(hours=1), "partner_id": "p", "channel": f"c{day}", "page_path": "/"}
        values.append(tuple(known.get(f.name) for f in WEB_EVENT_SCHEMA))
    return spark.createDataFrame(values, WEB_EVENT_SCHEMA)


def test_visitors_close_and_stay_closed(spark):
    batches = [
        (0, [("payer", "landing", 0), ("payer", "signup", 3), ("slow", "landing", 9), ("stray", "signup", 9), (None, "landing", 9)]),
        (10, [("payer", "trial_start", 10), ("slow", "signup", 12), ("slow", "trial_start", 19), ("early", "payment", 19)]),
        (40, [("payer", "payment", 40), ("other", "landing", 41)]),
        # All but "other" are past their last possible step; two of them come back.
        (60, [("payer", "landing", 60), ("slow", "landing", 60), ("stray", "landing", 61), ("early", "signup", 61), ("other", "signup", 60)]),
        (63, [("payer", "signup", 63), ("slow", "signup", 63), ("stray", "signup", 62)]),
    ]
    funnels = VisitorFunnels(spark, tempfile.mkdtemp(prefix="visitor-state-"), rows_per_bucket=2)
    everything = None
    for i, (day, rows) in enumerate(batches):
        events = batch(spark, 100 * i, rows)
        everything = events if everything is None else everything.union(events)
        for _ in range(2):  # the second time stands for a batch repeated after a failure
            funnels.merge(events, (START + timedelta(days=day)).date())
            assert_same_rows(funnels.read(), [tuple(r) for r in ev.funnel_from_events(everything).collect()])
    got = {r["visitor_id"]: r for r in funnels.read().collect()}
    assert set(got) == {"payer", "slow", "stray", "other"}
    assert got["payer"]["paid_date"] == date(2025, 2, 10) and got["payer"]["channel"] == "c0"
    assert got["slow"]["trial_date"] == date(2025, 1, 20) and not got["slow"]["converted_paid"]
    assert got["stray"]["signup_date"] == date(2025, 3, 4)
    assert {r["visitor_id"] for r in funnels._closed().collect()} == {"payer", "slow"}
    assert {r["visitor_id"] for r in funnels._open().read().collect()} == {"stray", "early", "other"}


def test_no_events_give_no_funnels(spark):
    funnels = VisitorFunnels(spark, tempfile.mkdtemp(prefix="visitor-state-"))
    assert funnels.read().count() == 0
    funnels.merge(spark.createDataFrame([], WEB_EVENT_SCHEMA), START.date())
    assert funnels.read().count() == 0
