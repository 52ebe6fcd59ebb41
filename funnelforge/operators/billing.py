"""Checks the billing system's bookings against the payments in the click-stream.

Hand-booked charges name no payment and are matched by time.  Taking the
closest pair first, then the closest that remains, is the same as matching
brackets: with payments as opening and charges as closing brackets in order of
time, a charge and the payment right before it are each other's closest, and
once they are gone this holds for the next ones.  Brackets match at equal
nesting depth, which is a running sum, so no pairs have to be tried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelforge.operators.events import dedup_web_events, event_kind

MATCH_WITHIN_SECONDS = 3600


def received_payments(raw_events: DataFrame) -> DataFrame:
    """(event_id, received_ts) of the first delivery of every payment."""
    slim = raw_events.select("event_id", event_kind().alias("kind"), "received_ts")
    return dedup_web_events(slim, tuple(slim.columns)).where("kind = 'payment'").select("event_id", "received_ts")


def distinct_bookings(charges: DataFrame) -> DataFrame:
    """Every booking once, its amount split into ``charged`` and ``refunded`` cents; both are 0 if it failed."""
    amount = F.coalesce("amount_cents", F.lit(0))
    return charges.dropDuplicates(["charge_id"]).select(
        "charge_id",
        "event_id",
        "charged_at",
        (F.col("amount_cents") >= 0).alias("is_charge"),
        F.greatest(amount, F.lit(0)).alias("charged"),
        F.least(amount, F.lit(0)).alias("refunded"),
    )


def booked_payments(payments: DataFrame, bookings: DataFrame) -> DataFrame:
    """Payments with the number of charges that name them and the sums of their bookings."""
    sums = bookings.where("event_id is not null").groupBy("event_id").agg(
        F.count_if("is_charge").alias("n_charges"), F.sum("charged").alias("charged"), F.sum("refunded").alias("refunded")
    )
    return payments.join(sums, "event_id", "left").na.fill(0, ["n_charges", "charged", "refunded"])


def time_line(booked: DataFrame, bookings: DataFrame) -> DataFrame:
    """Payments without a charge and charges without a payment's id, numbered in order of time.

    ``part`` numbers slices of the line of about equal size.  At equal times
    payments come first, and the smallest ids lie next to each other.  Store
    the result before using it: the slices can differ when computed again.
    """
    opening = booked.where("n_charges = 0").select(
        F.unix_micros("received_ts").alias("at"), F.lit(1).alias("step"), (-F.col("event_id")).alias("tie"), F.col("event_id").alias("id")
    )
    closing = bookings.where("event_id is null and is_charge").select(
        F.unix_micros("charged_at").alias("at"), F.lit(-1).alias("step"), F.col("charge_id").alias("tie"), F.col("charge_id").alias("id")
    )
    order = ["at", F.col("step").desc(), "tie"]
    ordered = opening.union(closing).repartitionByRange(*order).sortWithinPartitions(*order)
    return ordered.select("at", "step", "id", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("position"))


def match_by_time(line: DataFrame, within_seconds: int = MATCH_WITHIN_SECONDS) -> DataFrame:
    """(event_id, charge_id) of the payments and charges of a stored :func:`time_line` that belong together.

    Depths are summed within each slice and shifted by the sums of earlier
    slices.  At one depth payments and charges alternate, so a charge belongs
    to the row before it.  Only the first and last row of a depth can have
    their partner in another slice; these few are matched in a second step.
    """
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per slice
    shift = line.groupBy("part").agg(F.sum("step").alias("sum")).select("part", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("shift"))
    so_far = F.sum("step").over(Window.partitionBy("part").orderBy("position").rowsBetween(Window.unboundedPreceding, 0))
    opened = F.struct("at", "id", "step")
    deep = line.withColumn("depth", so_far + F.when(F.col("step") < 0, 1).otherwise(0)).join(F.broadcast(shift), "part")
    deep = deep.select("part", "position", "at", "id", "step", (F.col("depth") + F.col("shift")).alias("depth"))

    same_depth = Window.partitionBy("part", "depth").orderBy("position")
    near = deep.select("*", F.lag(opened).over(same_depth).alias("before"), F.lead("id").over(same_depth).isNull().alias("is_last"))
    inside = near.where("step < 0 and before is not null")
    loose = near.where("(step < 0 and before is null) or (step > 0 and is_last)").drop("before")
    across = loose.withColumn("before", F.lag(opened).over(Window.partitionBy("depth").orderBy("position"))).where("step < 0 and before.step > 0")
    pairs = inside.select("id", "at", "before").union(across.select("id", "at", "before"))
    close = F.col("at") - F.col("before.at") <= within_seconds * 1_000_000
    return pairs.where(close).select(F.col("before.id").alias("event_id"), F.col("id").alias("charge_id"))


def billing_reconciliation(booked: DataFrame, bookings: DataFrame, matched: DataFrame) -> DataFrame:
    """One row per payment, and one per booking that belongs to none, with its status and sums."""
    hand_booked = matched.join(bookings.select("charge_id", F.col("charged").alias("by_hand")), "charge_id")
    status = F.when(F.col("n_charges") > 1, "double").when(F.col("n_charges") == 1, "booked").when(F.col("charge_id").isNotNull(), "by_time")
    paid = booked.join(hand_booked, "event_id", "left").select(
        "event_id",
        "charge_id",
        status.otherwise("unbooked").alias("status"),
        (F.col("charged") + F.coalesce("by_hand", F.lit(0))).alias("charged_cents"),
        F.col("refunded").alias("refunded_cents"),
    )
    nameless = bookings.where("event_id is null").join(matched.select("charge_id"), "charge_id", "left_anti")
    unknown = bookings.where("event_id is not null").join(booked.select("event_id"), "event_id", "left_anti")
    columns = ["event_id", "charge_id", F.lit("no_payment").alias("status"), F.col("charged").alias("charged_cents"), F.col("refunded").alias("refunded_cents")]
    return paid.union(nameless.select(*columns)).union(unknown.select(*columns))
