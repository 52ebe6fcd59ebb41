"""Bookings against payments. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from funnelforge.operators import billing
from funnelforge.plans import jobs
from funnelforge.spec import CHARGE_SCHEMA

START = dt.datetime(2025, 3, 1)
HOUR = 3600


def closest_first(payments, charges):
    """Tries all pairs, the closest first."""
    pairs = sorted((c - p, e, i) for e, p in payments for i, c in charges if 0 <= c - p <= HOUR)
    taken, found = set(), set()
    for _, e, i in pairs:
        if ("p", e) not in taken and ("c", i) not in taken:
            taken |= {("p", e), ("c", i)}
            found.add((e, i))
    return found


@pytest.mark.parametrize("span", [40, 20_000, 400_000])
def test_matches_are_those_of_trying_all_pairs(spark, tmp_path, span):
    rng = random.Random(span)
    payments = [(e, rng.randrange(span)) for e in range(150)]
    charges = [(i, rng.randrange(span + HOUR)) for i in range(1000, 1130)]
    at = lambda s: START + dt.timedelta(seconds=s)
    received = spark.createDataFrame([(e, at(s)) for e, s in payments], "event_id long, received_ts timestamp")
    bookings = billing.distinct_bookings(spark.createDataFrame([(i, None, at(s), 5) for i, s in charges], CHARGE_SCHEMA))
    line = billing.time_line(billing.booked_payments(received, bookings), bookings)
    # Slices of one file each, as a large table has them.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    line.write.parquet(f"{tmp_path}/line")
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    line = spark.read.parquet(f"{tmp_path}/line")
    assert line.select("part").distinct().count() > 3
    found = [tuple(r) for r in billing.match_by_time(line).collect()]
    assert len(found) == len(set(found)) > 10
    assert set(found) == closest_first(payments, charges)


def test_every_status_by_hand(spark):
    at = lambda minutes: START + dt.timedelta(minutes=minutes)
    payments = spark.createDataFrame([(e, at(e)) for e in (1, 2, 3, 4, 500)], "event_id long, received_ts timestamp")
    rows = [
        (10, 1, at(1), 100), (10, 1, at(1), 100), (11, 1, at(9), -30),  # a repeated row and a refund
        (12, 2, at(2), 70), (13, 2, at(3), 70),
        (14, 4, at(4), None), (15, 4, at(4), -5), (16, None, at(5), 40),  # failed, refunded, then booked by hand
        (17, None, at(90), 60), (18, None, at(4), None), (19, 77, at(4), 8),
    ]
    bookings = billing.distinct_bookings(spark.createDataFrame(rows, CHARGE_SCHEMA))
    booked = billing.booked_payments(payments, bookings)
    matched = billing.match_by_time(billing.time_line(booked, bookings).coalesce(1))
    got = {tuple(r) for r in billing.billing_reconciliation(booked, bookings, matched).collect()}
    assert got == {
        (1, None, "booked", 100, -30), (2, None, "double", 140, 0), (3, None, "unbooked", 0, 0), (4, 16, "by_time", 40, -5),
        (500, None, "unbooked", 0, 0), (None, 17, "no_payment", 60, 0), (None, 18, "no_payment", 0, 0), (77, 19, "no_payment", 8, 0),
    }


def test_job_has_one_row_per_payment_and_loses_no_cent(spark, odd):
    got = jobs.billing_reconciliation(spark, odd).collect()
    bookings = jobs.raw_charges(spark, odd).dropDuplicates(["charge_id"]).collect()
    payments = billing.received_payments(jobs.raw_web_events(spark, odd)).count()
    assert sum(r["status"] != "no_payment" for r in got) == payments
    assert sum(r["charged_cents"] + r["refunded_cents"] for r in got) == sum(r["amount_cents"] or 0 for r in bookings)
