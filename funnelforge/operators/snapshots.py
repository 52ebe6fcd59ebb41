"""What was known of a visitor at a moment: point-in-time joins without a look into the future."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelforge.functions.exprs import utc_day
from funnelforge.operators.events import dedup_web_events, event_kind
from funnelforge.operators.silver import visitor_history


def exposure_snapshot(exposures: DataFrame, updates: DataFrame, raw_events: DataFrame) -> DataFrame:
    """Every exposure with the visitor's newest record, last landing channel and number of events until then.

    Exposures, record versions and received events of a visitor are one stream
    in order of time, in which the last known values are carried forward.  The
    stream is worked through day by day first.  What is known at the end of a
    day then goes to the visitor's later days, so a visitor with millions of
    events is spread over as many tasks as there are days.
    """
    exposures = exposures.dropDuplicates(["exposure_id"])
    events = raw_events.select("event_id", "visitor_id", event_kind().alias("kind"), "received_ts", "channel")
    events = dedup_web_events(events, tuple(events.columns)).where("visitor_id is not null")
    known = events.select(
        "visitor_id",
        F.col("received_ts").alias("at"),
        F.lit(1).cast("long").alias("n"),
        F.when(F.col("kind") == "landing", F.struct("received_ts", "event_id", "channel")).alias("landing"),
        F.lit(None).cast("struct<valid_from: timestamp, funnel_stage: string>").alias("record"),
    )
    versions = visitor_history(updates).select("visitor_id", F.col("valid_from").alias("at"), F.struct("valid_from", "funnel_stage").alias("record"))
    known = known.unionByName(versions, allowMissingColumns=True).withColumn("day", utc_day("at"))
    shown = exposures.select("visitor_id", F.col("exposed_at").alias("at"), F.struct(*exposures.columns).alias("exposure"), utc_day("exposed_at").alias("day"))

    facts = lambda over: [
        F.coalesce(over(F.sum("n")), F.lit(0)).alias("n"),
        over(F.max("landing")).alias("landing"),
        over(F.max("record")).alias("record"),
    ]
    # What arrives at the very moment of an exposure is known to it.
    within = Window.partitionBy("visitor_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    stream = known.unionByName(shown, allowMissingColumns=True)
    same_day = stream.select("visitor_id", "day", "exposure", *facts(lambda c: c.over(within))).where("exposure is not null")

    days = known.groupBy("visitor_id", "day").agg(*facts(lambda c: c)).unionByName(shown.select("visitor_id", "day").distinct(), allowMissingColumns=True)
    days = days.groupBy("visitor_id", "day").agg(*facts(lambda c: c))
    earlier = Window.partitionBy("visitor_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select("visitor_id", "day", F.struct(*facts(lambda c: c.over(earlier))).alias("before"))
    newest = lambda c, field: F.when(F.col(c).isNotNull(), F.col(f"{c}.{field}")).otherwise(F.col(f"before.{c}.{field}"))
    return same_day.join(before, ["visitor_id", "day"]).select(
        "exposure.*",
        newest("record", "valid_from").alias("record_from"),
        newest("record", "funnel_stage").alias("record_stage"),
        newest("landing", "channel").alias("last_channel"),
        (F.col("n") + F.col("before.n")).alias("n_events_before"),
    )
