"""Reports on the ways of visitors, against plain Python on made-up rows and on the test tables."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest

from funnelforge.operators.exposures import redrawn_means, revenue_lift
from funnelforge.operators.insights import insight_summary
from funnelforge.operators.journeys import channel_removal_effect, removal_effects, time_to_pay_curve
from funnelforge.operators.snapshots import exposure_snapshot
from funnelforge.spec import FUNNEL_UPDATE_SCHEMA

EVENTS = (
    "event_id long, visitor_id string, event_type string, event_ts timestamp, received_ts timestamp, "
    "partner_id string, channel string, device string, country string"
)
at = lambda day, minute=0: dt.datetime(2025, 1, 1) + dt.timedelta(day, 60 * minute)


def event(i, visitor, kind, when, channel=None, received=None):
    return (i, visitor, kind, when, received or when, "P1", channel, "mobile", "US")


def test_snapshot_never_looks_ahead(spark):
    rng = random.Random(2)
    moment = lambda: at(rng.randrange(4), rng.randrange(20))
    visitors = ["a", "b", "hot", "none"]
    events = [
        event(i, rng.choice(["a", "hot", "hot", None]), rng.choice(["Landing", "landing", "page_view", None]), moment(), rng.choice(["x", "y", None]), moment())
        for i in range(150)
    ]
    again = [(*e[:4], e[4] + dt.timedelta(minutes=30), *e[5:]) for e in events[:20]]  # delivered again
    names = [f.name for f in FUNNEL_UPDATE_SCHEMA.fields]
    record = lambda i: {"event_id": f"EVT{i}", "visitor_id": rng.choice(["a", "b"]), "landing_date": "2025-01-01", "visited": "1", "extracted_at": moment()}
    records = [record(i) | {"signed_up": rng.choice(["1", "0"])} for i in range(12)]
    shown = [(i, rng.choice(visitors), "t", rng.choice(["control", None]), moment()) for i in range(60)]
    got = exposure_snapshot(
        spark.createDataFrame(shown + shown[:5], "exposure_id long, visitor_id string, test_name string, variant string, exposed_at timestamp"),
        spark.createDataFrame([tuple(r.get(n) for n in names) for r in records], FUNNEL_UPDATE_SCHEMA),
        spark.createDataFrame(events + again, EVENTS),
    )
    expected = set()
    for row in shown:
        seen = [e for e in events if e[1] == row[1] and e[4] <= row[4]]
        landings = [(e[4], e[0], e[6]) for e in seen if (e[2] or "").lower() == "landing"]
        versions = [r["extracted_at"] for r in records if r["visitor_id"] == row[1] and r["extracted_at"] <= row[4]]
        expected.add((*row, max(versions, default=None), max(landings)[2] if landings else None, len(seen)))
    rows = got.collect()
    assert len(rows) == len(shown)
    assert {(*tuple(r)[:6], r["last_channel"], r["n_events_before"]) for r in rows} == expected
    assert all((r["record_stage"] is None) == (r["record_from"] is None) for r in rows)


def test_pay_curve_by_hand(spark):
    rows = [event(i, v, "landing", at(day), "ads") for i, (v, day) in enumerate([("a", 0), ("b", 0), ("c", 0), ("d", 8), ("e", 9)])]
    rows += [event(10, "a", "Payment", at(2)), event(11, "b", "payment", at(5)), event(12, "b", "payment", at(6)), event(13, "c", "payment", at(900), received=at(1))]
    rows += [event(14, "d", "payment", at(10)), event(15, "x", "page_view", at(3), received=at(10))]
    got = [tuple(r) for r in time_to_pay_curve(spark.createDataFrame(rows, EVENTS)).orderBy("days").collect()]
    # Watched until day 10: a pays after 2 days, b after 5, d after 2; c (10 days) and e (1 day) have not paid.
    assert [r[:4] for r in got] == [("ads", 2, 4, 2), ("ads", 5, 2, 1)]
    assert [r[4] for r in got] == pytest.approx([0.5, 0.75])


def test_removal_effects_by_hand():
    start, ads, mail, paid, lost = ("start", None), ("channel", "ads"), ("channel", None), ("paid", None), ("lost", None)
    moves = [(start, ads, 3), (start, mail, 1), (ads, mail, 1), (ads, ads, 7), (ads, lost, 2), (mail, paid, 1), (mail, lost, 1)]
    # 3/4 begin with ads, of which 1/3 go on to mail, where half pay: (1/4 + 1/4) / 2 = 1/4, without ads 1/8, without mail 0.
    assert removal_effects(moves) == pytest.approx({"ads": 0.5, None: 1.0})
    assert removal_effects([(start, ads, 1), (ads, lost, 1)]) == {}


def test_channel_paths_match_plain_python(spark):
    rng = random.Random(8)
    rows = [(i, rng.choice("abcdefgh"), rng.choice(["landing"] * 5 + ["payment"]), at(rng.randrange(5), rng.randrange(9)), rng.choice(["x", "y", "z", None])) for i in range(120)]
    rows.append((999, None, "landing", at(0), "x"))
    moves = defaultdict(int)
    for v in "abcdefgh":
        own = sorted((r[3], r[0], r[2], r[4]) for r in rows if r[1] == v)
        paid = min((r[0] for r in own if r[2] == "payment"), default=None)
        path = [("channel", r[3]) for r in own if r[2] == "landing" and (paid is None or r[0] <= paid)]
        if path:
            whole = [("start", None), *path, ("lost" if paid is None else "paid", None)]
            for pair in zip(whole, whole[1:], strict=False):
                moves[pair] += 1
    effects = removal_effects([(*pair, n) for pair, n in moves.items()])
    payers = sum(n for (_, end), n in moves.items() if end[0] == "paid")
    got = channel_removal_effect(spark.createDataFrame(rows, "event_id long, visitor_id string, kind string, event_ts timestamp, channel string")).collect()
    assert {r["channel"]: r["removal_effect"] for r in got} == pytest.approx(effects)
    assert sum(r["credited_payers"] for r in got) == pytest.approx(payers)


def test_revenue_lift_by_hand(spark):
    shown = [(i, f"v{i}", "t", "control" if i % 2 else "treatment", at(1)) for i in range(400)] + [(900, "v1", "t", "treatment", at(2)), (901, "w", "small", "control", at(0))]
    payments = [(f"v{i}", at(1 + i % 3), 100 * (1 + i % 4)) for i in range(0, 400, 5)] + [("v3", at(0), 10**6), ("v5", at(4), -50), ("zz", at(4), 7)]
    earned = defaultdict(int)
    for v, _, cents in [p for p in payments if p[1] >= at(1)]:
        earned[v] += cents
    arms = [np.array([earned[f"v{i}"] for i in range(400) if i % 2 == odd]) for odd in (1, 0)]
    df = spark.createDataFrame(shown, "exposure_id long, visitor_id string, test_name string, variant string, exposed_at timestamp")
    paid = spark.createDataFrame(payments, "visitor_id string, event_ts timestamp, revenue_cents long")
    got = {r["test_name"]: r for r in revenue_lift(df, paid).collect()}
    r = got["t"]
    assert (r["control_n"], r["treatment_n"]) == (200, 200)
    assert r["diff_cents"] == pytest.approx(arms[1].mean() - arms[0].mean())
    error = np.sqrt(sum(a.var() / len(a) for a in arms))
    assert [r["ci_low_cents"], r["ci_high_cents"]] == pytest.approx([r["diff_cents"] - 1.96 * error, r["diff_cents"] + 1.96 * error], abs=0.3 * error)
    assert revenue_lift(df, paid).where("test_name = 't'").first() == r
    assert tuple(got["small"])[1:] == (1, 0, 0.0, None, None, None, None)
    assert redrawn_means(np.array([3.0]), np.array([10]), 5, 1).tolist() == [3.0] * 5


def test_all_six_findings_by_hand(spark):
    overview = spark.createDataFrame([("ads", "P1", 10.0), ("ads", "P2", 20.0), ("mail", "P1", 16.0)], "channel string, partner_id string, pct_overall_conversion double")
    dropoff = spark.createDataFrame([("Visit", 5), ("Trial", 7), ("Visit", 4)], "dropped_at string, visitors_dropped long")
    slices = spark.createDataFrame(
        [("ads", "tv", 10, 5), ("ads", "phone", 100, 20), ("mail", "tv", 90, 9)], "channel string, device string, visitors long, paid long"
    )
    results = spark.createDataFrame([("t1", 2.0, 3.0, 1.0), ("t2", -9.0, 1.0, 10.0), ("t3", None, 1.0, None)], "test_name string, lift_pp double, treatment_conv_rate double, control_conv_rate double")
    times = spark.createDataFrame([("referral", 12.0), ("paid_social", 11.5), ("ads", 1.0)], "channel string, avg_days_full_journey double")
    got = {r["insight"]: (r["subject"], r["value"]) for r in insight_summary(overview, dropoff, slices, results, times).collect()}
    assert got == {
        "best_channel": ("mail", 16.0), "biggest_dropoff": ("Visit", 9.0), "best_ab_test": ("t1", 2.0),
        "best_device": ("phone", 20.0), "best_channel_device": ("ads x tv", 50.0), "faster_channel": ("paid_social", 11.5),
    }
