"""Robots are told from people by what they do, and only their events leave the click-stream."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from conftest import assert_same_rows
from funnelforge.operators import robots
from funnelforge.spec import WEB_EVENT_SCHEMA

START = datetime(2025, 3, 1, 23)


def test_robots_and_their_traffic(spark):
    rows = [
        # (visitor, type) in hourly steps: the first event of each falls on March 1, the others on March 2
        *[("bot", "Landing"), ("bot", "page_view"), ("bot", None)],
        *[("person", "landing"), ("person", "page_view"), ("person", "SIGNUP")],
        *[("short", "landing"), ("short", "page_view"), ("short again", "landing")],
        *[(None, "landing"), (None, "landing"), (None, "landing")],
    ]
    values = []
    for i, (visitor, kind) in enumerate(rows):
        at = START + timedelta(hours=i % 3)
        known = {"event_id": i, "visitor_id": visitor, "event_type": kind, "event_ts": at, "received_ts": at, "partner_id": "p", "page_path": "/"}
        values.append(tuple(known.get(f.name) for f in WEB_EVENT_SCHEMA))
    # "short" has a third event only by redelivery
    again = dict(zip(WEB_EVENT_SCHEMA.names, values[7], strict=True)) | {"received_ts": START + timedelta(hours=9)}
    events = spark.createDataFrame([*values, tuple(again.values())], WEB_EVENT_SCHEMA)
    days = robots.visitor_days(events)
    found = robots.robots(days, min_events=3)
    assert_same_rows(found, [("bot", 3)])
    assert_same_rows(robots.robot_traffic(days, found), [("p", date(2025, 3, 1), 4, 1, 4, 1, 1), ("p", date(2025, 3, 2), 8, 2, 3, 0, 1)])
    left = robots.without_robots(events, found)
    assert left.columns == events.columns
    assert sorted(r["event_id"] for r in left.collect()) == list(range(3, 12))
