"""Revenue of payments: by plan and month, and credited to the channels that brought the payers in.

Both reports start from :func:`purchase_events`, the few events that matter
to them.  Charges are summed per payment event before they meet it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelforge.functions.exprs import utc_day
from funnelforge.operators.events import dedup_web_events, event_kind


def purchase_events(raw_events: DataFrame) -> DataFrame:
    """First deliveries of landings and payments; ``plan`` is read from the payment's JSON ``props``."""
    slim = raw_events.select(
        "event_id",
        "visitor_id",
        event_kind().alias("kind"),
        "event_ts",
        "received_ts",
        "channel",
        F.get_json_object("props", "$.plan").alias("plan"),
    )
    return dedup_web_events(slim, tuple(slim.columns)).where(F.col("kind").isin("landing", "payment")).drop("received_ts")


def revenue_per_event(charges: DataFrame) -> DataFrame:
    """(event_id, revenue_cents) of events with a charge; repeated charges count once, refunds reduce the sum."""
    booked = charges.where(F.col("event_id").isNotNull()).dropDuplicates(["charge_id"])
    return booked.groupBy("event_id").agg(F.sum("amount_cents").alias("revenue_cents"))


def renewal_revenue_by_plan(events: DataFrame, charges: DataFrame) -> DataFrame:
    """Payments, renewals and their revenue per month, first landing channel and plan.

    ``events`` are :func:`purchase_events`.  A renewal is any payment of a
    known visitor but their first.  First payments are marked by event id,
    and payments are summed per visitor, month and plan before they meet the
    visitor's channel, so no busy or missing visitor id gathers raw events.
    """
    payments = events.where("kind = 'payment'")
    first = payments.where("visitor_id is not null").groupBy("visitor_id").agg(F.min(F.struct("event_ts", "event_id")).alias("first"))
    booked = payments.join(revenue_per_event(charges), "event_id", "left").join(
        first.select(F.col("first.event_id").alias("event_id"), F.lit(True).alias("is_first")), "event_id", "left"
    )
    renewal = F.col("visitor_id").isNotNull() & F.col("is_first").isNull()
    revenue = F.coalesce("revenue_cents", F.lit(0))
    per_visitor = booked.groupBy("visitor_id", F.trunc(utc_day("event_ts"), "month").alias("month"), "plan").agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.count_if(renewal).alias("n_renewals"),
        F.sum(revenue).alias("revenue_cents"),
        F.sum(F.when(renewal, revenue).otherwise(0)).alias("renewal_revenue_cents"),
    )
    landed = (
        events.where("kind = 'landing' and visitor_id is not null")
        .groupBy("visitor_id")
        .agg(F.min(F.struct("event_ts", "event_id", "channel")).alias("landing"))
        .select("visitor_id", "landing.channel")
    )
    sums = [F.sum(c).alias(c) for c in ("n_payments", "n_renewals", "revenue_cents", "renewal_revenue_cents")]
    return per_visitor.join(landed, "visitor_id", "left").groupBy("month", "channel", "plan").agg(*sums)


def channel_attribution(events: DataFrame, charges: DataFrame) -> DataFrame:
    """Payers and revenue credited to every channel that a payer landed from before first paying.

    ``events`` are :func:`purchase_events`.  First and last touch credit one
    channel; linear credit is the channel's share of the payer's landings.
    Payers who never landed before paying are left out.
    """
    known = events.where("visitor_id is not null")
    payers = (
        known.where("kind = 'payment'")
        .join(revenue_per_event(charges), "event_id", "left")
        .groupBy("visitor_id")
        .agg(F.min("event_ts").alias("paid_at"), F.sum(F.coalesce("revenue_cents", F.lit(0))).alias("revenue_cents"))
    )
    moment = F.struct("event_ts", "event_id")
    touches = (
        known.where("kind = 'landing'")
        .join(payers, "visitor_id")
        .where("event_ts <= paid_at")
        .groupBy("visitor_id", "revenue_cents", "channel")
        .agg(F.count(F.lit(1)).alias("n"), F.min(moment).alias("first"), F.max(moment).alias("last"))
    )
    payer = Window.partitionBy("visitor_id")  # one row per channel of the payer
    credit = touches.select(
        "channel",
        "revenue_cents",
        (F.col("first") == F.min("first").over(payer)).alias("is_first"),
        (F.col("last") == F.max("last").over(payer)).alias("is_last"),
        (F.col("n") / F.sum("n").over(payer)).alias("share"),
    )
    return credit.groupBy("channel").agg(
        F.count(F.lit(1)).alias("payers_touched"),
        F.count_if("is_first").alias("first_touch"),
        F.count_if("is_last").alias("last_touch"),
        F.sum("share").alias("linear_payers"),
        F.sum(F.col("share") * F.col("revenue_cents")).alias("linear_revenue_cents"),
    )
