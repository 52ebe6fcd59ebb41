"""Robots in the click-stream: visitors with many events who only ever land and view pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelforge.functions.exprs import utc_day
from funnelforge.operators.events import dedup_web_events, event_kind

MIN_EVENTS = 100
PASSIVE_EVENTS = ("landing", "page_view")


def visitor_days(raw_events: DataFrame) -> DataFrame:
    """Events, landings and active events (any known type beyond landings and page views) per visitor, partner and UTC day.

    Redelivered events count once.  A robot with a large share of all events
    has few rows here, so what follows has no hot visitor.
    """
    firsts = dedup_web_events(raw_events, ("event_id", "received_ts", "event_ts", "visitor_id", "partner_id", "event_type"))
    kind = event_kind()
    return firsts.groupBy("visitor_id", "partner_id", utc_day("event_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(kind == "landing").alias("n_landings"),
        F.count_if(~kind.isin(*PASSIVE_EVENTS)).alias("n_active"),
    )


def robots(days: DataFrame, min_events: int = MIN_EVENTS) -> DataFrame:
    """``visitor_id, n_events`` of known visitors with at least ``min_events`` events and no active one."""
    totals = days.where("visitor_id is not null").groupBy("visitor_id").agg(F.sum("n_events").alias("n_events"), F.sum("n_active").alias("n_active"))
    return totals.where((F.col("n_events") >= min_events) & (F.col("n_active") == 0)).drop("n_active")


def robot_traffic(days: DataFrame, found: DataFrame) -> DataFrame:
    """All traffic and that of the robots ``found``, per partner and day."""
    marked = days.join(found.select("visitor_id", F.lit(True).alias("robot")), "visitor_id", "left")
    robot = F.col("robot").isNotNull()
    return marked.groupBy("partner_id", "day").agg(
        F.sum("n_events").alias("n_events"),
        F.sum(F.when(robot, F.col("n_events")).otherwise(0)).alias("n_robot_events"),
        F.sum("n_landings").alias("n_landings"),
        F.sum(F.when(robot, F.col("n_landings")).otherwise(0)).alias("n_robot_landings"),
        F.count_if(robot).alias("n_robots"),
    )


def without_robots(raw_events: DataFrame, found: DataFrame) -> DataFrame:
    """First deliveries of all events but those of the robots ``found``; anonymous events stay."""
    return dedup_web_events(raw_events).join(found.select("visitor_id"), "visitor_id", "left_anti").select(*raw_events.columns)
