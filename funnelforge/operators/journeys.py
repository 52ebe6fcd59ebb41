"""Ways of visitors to their first payment: how long they take, and what each channel adds to them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelforge.functions.exprs import utc_day
from funnelforge.operators.events import dedup_web_events, event_kind, visitor_funnels


def time_to_pay_curve(raw_events: DataFrame, last_day: int = 90) -> DataFrame:
    """Share of each channel's visitors who have paid by each day after landing (Kaplan-Meier).

    Visitors who have not paid count for as long as they were watched, which
    ends with the last event received.  They are counted per channel and
    number of days first; the curve is computed on these few rows.
    """
    visitors = visitor_funnels(raw_events).select("visitor_id", "landing_date", "channel")
    payments = raw_events.select("event_id", "visitor_id", event_kind().alias("kind"), "event_ts", "received_ts")
    payments = dedup_web_events(payments, tuple(payments.columns)).where("kind = 'payment' and visitor_id is not null")
    paid_days = payments.groupBy("visitor_id").agg(F.collect_set(utc_day("event_ts")).alias("paid_days"))
    end = F.broadcast(raw_events.agg(utc_day(F.max("received_ts")).alias("end")))  # one row
    watched = visitors.join(paid_days, "visitor_id", "left").crossJoin(end).where("landing_date <= end")
    paid = F.array_min(F.filter("paid_days", lambda d: (d >= F.col("landing_date")) & (d <= F.col("end"))))
    days = F.datediff(F.coalesce(paid, F.col("end")), "landing_date").cast("long").alias("days")
    counts = watched.groupBy("channel", days).agg(F.count(F.lit(1)).alias("n"), F.count(paid).alias("n_paid"))
    later = Window.partitionBy("channel").orderBy(F.desc("days"))
    at_risk = counts.select("channel", "days", F.sum("n").over(later).alias("n_at_risk"), "n_paid").where(f"n_paid > 0 and days <= {last_day}")
    so_far = Window.partitionBy("channel").orderBy("days")
    return at_risk.withColumn("share_paid", 1 - F.product(1 - F.col("n_paid") / F.col("n_at_risk")).over(so_far))


def channel_moves(events: DataFrame) -> DataFrame:
    """``state, next, n``: how often visitors went from one channel to another, from the start or to an end.

    ``events`` are the purchase events.  States are ``(kind, channel)`` with
    the kinds ``start``, ``channel``, ``paid`` and ``lost``.  Touches are the
    landings, of payers those until they first paid.  They are linked within
    each day first, then the days of a visitor, so no visitor's landings are
    put in order by one task.
    """
    known = events.where("visitor_id is not null")
    payers = known.where("kind = 'payment'").groupBy("visitor_id").agg(F.min("event_ts").alias("paid_at"))
    touches = known.where("kind = 'landing'").join(payers, "visitor_id", "left").where("paid_at is null or event_ts <= paid_at")
    state = lambda kind, channel=None: F.struct(F.lit(kind).alias("kind"), (F.lit(None).cast("string") if channel is None else F.col(channel)).alias("channel"))
    touches = touches.select("visitor_id", "event_ts", "event_id", utc_day("event_ts").alias("day"), state("channel", "channel").alias("state"), "paid_at")
    day = Window.partitionBy("visitor_id", "day").orderBy("event_ts", "event_id")
    within = touches.select("state", F.lead("state").over(day).alias("next")).where("next is not null")
    moment = lambda pick: pick(F.struct("event_ts", "event_id", "state"))
    days = touches.groupBy("visitor_id", "day").agg(
        moment(F.min).alias("first"), moment(F.max).alias("last"), F.first("paid_at").isNotNull().alias("pays")
    )
    visitor = Window.partitionBy("visitor_id").orderBy("day")
    end = F.when(F.col("pays"), state("paid")).otherwise(state("lost"))
    onward = days.select(F.col("last.state").alias("state"), F.coalesce(F.lead("first.state").over(visitor), end).alias("next"))
    begun = days.groupBy("visitor_id").agg(F.min(F.struct("day", "first")).alias("d")).select(state("start").alias("state"), F.col("d.first.state").alias("next"))
    return within.union(onward).union(begun).groupBy("state", "next").agg(F.count(F.lit(1)).alias("n"))


def removal_effects(moves: list[tuple[tuple, tuple, int]]) -> dict[str | None, float]:
    """By how much the chance to reach ``paid`` falls if a channel leads nowhere; empty if nobody pays.

    ``moves`` are the rows of :func:`channel_moves`: an absorbing Markov chain.
    """
    states = [("start", None), *sorted({s for s, *_ in moves if s[0] == "channel"}, key=lambda s: (s[1] is None, s[1] or ""))]
    at = {s: i for i, s in enumerate(states)}
    n, pays = np.zeros((len(states), len(states))), np.zeros(len(states))
    total = np.zeros(len(states))
    for state, following, count in moves:
        if state == following:
            continue  # landing again from the same channel changes nothing
        total[at[state]] += count
        if following in at:
            n[at[state], at[following]] += count
        elif following[0] == "paid":
            pays[at[state]] += count
    share, pays = n / np.maximum(total, 1)[:, None], pays / np.maximum(total, 1)

    def reached(without: int | None = None) -> float:
        open_to = share.copy()
        if without is not None:
            open_to[:, without] = 0
        return float(np.linalg.solve(np.eye(len(states)) - open_to, pays)[0])

    chance = reached()
    return {s[1]: 1 - reached(i) / chance for s, i in at.items() if i} if chance > 0 else {}


def channel_removal_effect(events: DataFrame) -> DataFrame:
    """Payers that would be lost without a channel, judged by the ways of all visitors.

    ``events`` are the purchase events.  Only the counted moves between
    channels reach the driver.  Payers are credited to the channels in
    proportion to their effects.
    """
    plain = lambda s: (s["kind"], s["channel"])
    moves = [(plain(r["state"]), plain(r["next"]), r["n"]) for r in channel_moves(events).collect()]
    effects = removal_effects(moves)
    payers = sum(n for _, following, n in moves if following[0] == "paid")
    all_effects = sum(effects.values())
    rows = [(channel, effect, payers * effect / all_effects) for channel, effect in effects.items()]
    return events.sparkSession.createDataFrame(rows, "channel string, removal_effect double, credited_payers double")
