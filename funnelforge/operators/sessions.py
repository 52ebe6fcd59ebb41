"""Sessions of the click-stream: a visitor's events without a long pause between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from funnelforge.functions.exprs import seconds_between, utc_hour_start
from funnelforge.operators.events import dedup_web_events, event_kind


def session_events(raw_events: DataFrame) -> DataFrame:
    """First deliveries with a visitor; pages lose their query string before they are shuffled."""
    slim = raw_events.select(
        "event_id",
        "visitor_id",
        event_kind().alias("kind"),
        "event_ts",
        "received_ts",
        "channel",
        F.substring_index("page_path", "?", 1).alias("page"),
    )
    return dedup_web_events(slim, tuple(slim.columns)).where("visitor_id is not null").drop("received_ts")


def visitor_sessions(events: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """One row per session: its span, events, entry and exit page, landing channel and signup.

    A session ends when the visitor pauses for more than ``pause_minutes``.
    Events are cut at pauses within each visitor's hour first.  That leaves
    a few pieces per hour, and only these are put in order per visitor, so a
    crawler with millions of events is spread over all its hours.
    """

    def pause_before(start: str, end: str, window: WindowSpec) -> Column:
        return F.coalesce((seconds_between(start, F.lag(end).over(window)) > pause_minutes * 60).cast("int"), F.lit(0))

    hour = Window.partitionBy("visitor_id", "hour").orderBy("event_ts", "event_id")
    event = ("event_ts", "event_id")
    pieces = (
        events.withColumn("hour", utc_hour_start("event_ts"))
        .withColumn("pause", pause_before("event_ts", "event_ts", hour))
        .withColumn("piece", F.sum("pause").over(hour))
        .groupBy("visitor_id", "hour", "piece")
        .agg(
            F.min(F.struct(*event, "page")).alias("entry"),
            F.max(F.struct(*event, "page")).alias("exit"),
            F.min(F.when(F.col("kind") == "landing", F.struct(*event, "channel"))).alias("landing"),
            F.count(F.lit(1)).alias("n_events"),
            F.count_if(F.col("kind") == "signup").alias("n_signups"),
        )
        .withColumns({"start": F.col("entry.event_ts"), "end": F.col("exit.event_ts")})
    )
    visitor = Window.partitionBy("visitor_id").orderBy("start")
    return (
        pieces.withColumn("pause", pause_before("start", "end", visitor))
        .withColumn("session", F.sum("pause").over(visitor))
        .groupBy("visitor_id", "session")
        .agg(
            F.min("entry").alias("entry"),
            F.max("exit").alias("exit"),
            F.min("landing").alias("landing"),
            F.sum("n_events").alias("n_events"),
            F.sum("n_signups").alias("n_signups"),
        )
        .select(
            "visitor_id",
            F.col("entry.event_ts").alias("session_start"),
            F.col("exit.event_ts").alias("session_end"),
            "n_events",
            F.col("entry.page").alias("entry_page"),
            F.col("exit.page").alias("exit_page"),
            F.col("landing.channel").alias("channel"),
            (F.col("n_signups") > 0).alias("signed_up"),
        )
    )
