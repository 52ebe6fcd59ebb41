"""Click-stream operators: redelivery removal, visitor funnels built from the
event log, daily activity and arrival delays.

The event log is the largest input, and one crawler id can send a tenth of
it.  Every operator here therefore reduces rows with a partial aggregation
before its first shuffle (per event, per visitor and day, or per day and
partner), so a hot visitor contributes a bounded number of rows to any
task, and no operator sorts or collects a visitor's raw events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelforge.functions.exprs import pct, seconds_between, utc_day
from funnelforge.spec import WEB_EVENT_COLUMNS


def dedup_web_events(events: DataFrame, columns: tuple[str, ...] = WEB_EVENT_COLUMNS) -> DataFrame:
    """One row per event id: its earliest delivery, with ``columns`` as stored.

    A ``row_number() = 1`` filter over (event_id ordered by received_ts):
    Spark plans it with a partial WindowGroupLimit before the shuffle, so
    each task forwards only its earliest delivery of every id, and the
    whole row stays in Tungsten's binary format (no struct aggregation
    buffer).  Deliveries with equal ``received_ts`` are copies, so the tie
    does not matter.  Passing only the columns a consumer needs keeps long
    text such as ``page_path`` out of the shuffle.
    """
    first = Window.partitionBy("event_id").orderBy("received_ts")
    return (
        events.select(*columns)
        .withColumn("_delivery", F.row_number().over(first))
        .where(F.col("_delivery") == 1)
        .drop("_delivery")
    )


def event_kind(c: str = "event_type") -> Column:
    """Event type compared case-insensitively."""
    return F.lower(F.col(c))


# Event types that mark each funnel step, and the allowed delay of each step
# after the previous one, in days, both ends inclusive.
STEP_EVENTS = ("landing", "signup", "trial_start", "payment")
STEP_DELAYS = ((0, 3), (1, 7), (7, 30))


def visitor_steps(
    events: DataFrame, step_events: tuple[str, ...] = STEP_EVENTS, landing_extra: tuple[str, ...] = ()
) -> DataFrame:
    """One row per visitor with a funnel event: the set of distinct (type, day) steps and the earliest landing event.

    One grouped aggregation by visitor, partial on the map side (the set
    drops repeats before the shuffle), so a visitor sending millions of
    events ships at most one entry per type and day from each task.  The
    set is bounded by the calendar: four event types times the days covered.
    ``landing_extra`` carries more columns of the earliest landing event.
    """
    typed = (
        events.where(F.col("visitor_id").isNotNull())
        .select(
            "visitor_id",
            event_kind().alias("kind"),
            utc_day("event_ts").alias("day"),
            "event_ts",
            "event_id",
            "partner_id",
            "channel",
            "country",
            "device",
            *landing_extra,
        )
        .where(F.col("kind").isin(*step_events))
    )
    landing_event = F.when(
        F.col("kind") == F.lit(step_events[0]),
        F.struct("event_ts", "event_id", "partner_id", "channel", "country", "device", *landing_extra),
    )
    return typed.groupBy("visitor_id").agg(
        F.collect_set(F.struct("kind", "day")).alias("steps"), F.min(landing_event).alias("first_event")
    )


def merge_visitor_steps(parts: DataFrame) -> DataFrame:
    """Combine several :func:`visitor_steps` rows of the same visitor (e.g. from successive batches)."""
    return parts.groupBy("visitor_id").agg(
        F.array_distinct(F.flatten(F.collect_list("steps"))).alias("steps"), F.min("first_event").alias("first_event")
    )


def funnel_from_visitor_steps(
    per_visitor: DataFrame,
    step_events: tuple[str, ...] = STEP_EVENTS,
    delays: tuple[tuple[int, int], ...] = STEP_DELAYS,
    landing_extra: tuple[str, ...] = (),
) -> DataFrame:
    """Funnel records from :func:`visitor_steps` rows; a narrow projection with array functions."""
    if len(delays) != len(step_events) - 1:
        raise ValueError("need one delay range per step after the first")

    def earliest(kind: str, prev: Column | None = None, lo: int = 0, hi: int = 0) -> Column:
        def hit(s: Column) -> Column:
            cond = s["kind"] == F.lit(kind)
            if prev is not None:
                cond = cond & (s["day"] >= F.date_add(prev, lo)) & (s["day"] <= F.date_add(prev, hi))
            return cond

        return F.array_min(F.transform(F.filter("steps", hit), lambda s: s["day"]))

    dates = ["landing_date", "signup_date", "trial_date", "paid_date"]
    out = per_visitor.where(F.col("first_event").isNotNull()).withColumn(dates[0], earliest(step_events[0]))
    for i, (lo, hi) in enumerate(delays):
        out = out.withColumn(dates[i + 1], earliest(step_events[i + 1], F.col(dates[i]), lo, hi))
    return out.select(
        "visitor_id",
        F.col("first_event.partner_id").alias("partner_id"),
        F.col("first_event.channel").alias("channel"),
        F.col("first_event.country").alias("country"),
        F.col("first_event.device").alias("device"),
        *dates,
        F.col("signup_date").isNotNull().alias("signed_up"),
        F.col("trial_date").isNotNull().alias("started_trial"),
        F.col("paid_date").isNotNull().alias("converted_paid"),
        *[F.col(f"first_event.{c}").alias(f"landing_{c}") for c in landing_extra],
    )


def campaign_funnels(raw_events: DataFrame) -> DataFrame:
    """Visitor funnels with the campaign of the visitor's first landing.

    ``utm_campaign`` is read from the landing event's JSON ``props``; text
    that is cut off or not JSON gives NULL.
    """
    with_campaign = raw_events.withColumn("utm_campaign", F.get_json_object("props", "$.utm_campaign"))
    extra = ("utm_campaign",)
    firsts = dedup_web_events(with_campaign, (*FUNNEL_EVENT_COLUMNS, *extra))
    funnels = funnel_from_visitor_steps(visitor_steps(firsts, landing_extra=extra), landing_extra=extra)
    return funnels.withColumnRenamed("landing_utm_campaign", "utm_campaign")


def funnel_from_events(
    events: DataFrame,
    step_events: tuple[str, ...] = STEP_EVENTS,
    delays: tuple[tuple[int, int], ...] = STEP_DELAYS,
) -> DataFrame:
    """Wide one-row-per-visitor funnel record from an event log.

    ``events`` must hold one row per event (see :func:`dedup_web_events`).
    landing_date is the visitor's earliest landing day, and the landing
    attributes come from the earliest landing event (ties: smallest id).
    Each later step is the earliest day of its event type within its delay
    after the previous step, NULL if none or if the previous step is NULL.

    Plan: one aggregation by visitor (partial on the map side) collects the
    visitor's distinct (type, day) steps; the step dates are then array
    minima over those few entries, with no further shuffle or sort.
    """
    return funnel_from_visitor_steps(visitor_steps(events, step_events), step_events, delays)


def daily_active_visitors(events: DataFrame) -> DataFrame:
    """Exact distinct visitors and events per UTC day and partner (redeliveries do not matter)."""
    return (
        events.where(F.col("visitor_id").isNotNull())
        .groupBy(utc_day("event_ts").alias("day"), "partner_id")
        .agg(
            F.count_distinct("visitor_id").cast("bigint").alias("active_visitors"),
            F.count_distinct("event_id").cast("bigint").alias("n_events"),
        )
    )


def daily_visitor_sketches(events: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """One mergeable HyperLogLog sketch of visitors per UTC day and partner.

    The DataSketches HLL keeps small sets as exact coupon lists and large
    ones in 2^lg_config_k registers (relative error about 1.04 / 2^(k/2),
    0.8 % at k = 14).  Sketches are fixed-size and merge across tasks and
    across days, so weekly or monthly dashboards union stored daily
    sketches instead of rescanning events.
    """
    return (
        events.where(F.col("visitor_id").isNotNull())
        .groupBy(utc_day("event_ts").alias("day"), "partner_id")
        .agg(F.hll_sketch_agg("visitor_id", lg_config_k).alias("visitor_sketch"))
    )


def approx_daily_visitors(events: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct visitors per UTC day and partner from :func:`daily_visitor_sketches`."""
    return daily_visitor_sketches(events, lg_config_k).select(
        "day", "partner_id", F.hll_sketch_estimate("visitor_sketch").cast("bigint").alias("approx_visitors")
    )


def visitors_per_period(daily_sketches: DataFrame, unit: str = "week") -> DataFrame:
    """Estimated distinct visitors per period and partner, by merging stored daily sketches.

    ``unit`` is a ``date_trunc`` unit ('week', 'month', ...).  Only the small
    sketches are read and unioned; the events are not scanned again.
    """
    period = F.to_date(F.date_trunc(unit, F.col("day").cast("timestamp")))
    return (
        daily_sketches.groupBy(period.alias("period_start"), "partner_id")
        .agg(F.hll_union_agg("visitor_sketch").alias("visitor_sketch"))
        .select("period_start", "partner_id", F.hll_sketch_estimate("visitor_sketch").cast("bigint").alias("approx_visitors"))
    )


def late_arrival_profile(events: DataFrame) -> DataFrame:
    """Per event day: events, those over 1 h and 2 days late, and the largest delay in hours.

    Only the two timestamps are carried into the per-event aggregation that
    finds each event's first delivery.
    """
    first = dedup_web_events(events, ("event_id", "event_ts", "received_ts"))
    delay = seconds_between("received_ts", "event_ts")
    return (
        first.select(utc_day("event_ts").alias("event_day"), delay.alias("delay"))
        .groupBy("event_day")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_events"),
            F.count_if(F.col("delay") > 3600).cast("bigint").alias("n_late_1h"),
            F.count_if(F.col("delay") > 172_800).cast("bigint").alias("n_late_2d"),
            (F.max("delay") / F.lit(3600.0)).alias("max_delay_hours"),
        )
    )


def paid_retention_by_cohort(events: DataFrame, after_days: tuple[int, ...] = (30, 60, 90)) -> DataFrame:
    """Per month of the first payment: payers, and the share that has not cancelled N days after paying.

    A cancellation counts from the paid day on; a later payment does not undo
    it.  A share is NULL while the newest delivery is less than N days after
    the cohort's last paid day.  Each visitor's events shrink to one date and
    a set of cancel days, which the calendar bounds, before the shuffle.
    """
    kept = dedup_web_events(events, ("event_id", "visitor_id", "event_type", "event_ts", "received_ts"))
    day, kind = utc_day("event_ts"), event_kind()
    payers = (
        kept.where(F.col("visitor_id").isNotNull() & kind.isin("payment", "cancel"))
        .groupBy("visitor_id")
        .agg(F.min(F.when(kind == "payment", day)).alias("paid"), F.collect_set(F.when(kind == "cancel", day)).alias("cancels"))
        .where(F.col("paid").isNotNull())
        .withColumn("kept_days", F.datediff(F.array_min(F.filter("cancels", lambda d: d >= F.col("paid"))), "paid"))
    )
    cohorts = payers.groupBy(F.trunc("paid", "month").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("n_payers"),
        F.max("paid").alias("last_paid"),
        *[F.count_if(F.col("kept_days").isNull() | (F.col("kept_days") > n)).alias(f"kept_{n}") for n in after_days],
    )
    seen = events.agg(utc_day(F.max("received_ts")).alias("seen"))  # one row
    share = [
        F.when(F.date_add("last_paid", n) <= F.col("seen"), pct(f"kept_{n}", "n_payers")).alias(f"pct_retained_{n}d")
        for n in after_days
    ]
    return cohorts.crossJoin(F.broadcast(seen)).select("cohort_month", "n_payers", *share)


# Columns the visitor funnel build reads from each event.
FUNNEL_EVENT_COLUMNS = ("event_id", "visitor_id", "event_type", "event_ts", "received_ts", "partner_id", "channel", "country", "device")


def visitor_funnels(raw_events: DataFrame) -> DataFrame:
    """Funnel records from raw deliveries: first deliveries only, then :func:`funnel_from_events`."""
    return funnel_from_events(dedup_web_events(raw_events, FUNNEL_EVENT_COLUMNS))
