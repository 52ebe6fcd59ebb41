"""The headline findings of each partner and landing month, from the partner's own visitors alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelforge.functions.exprs import pct, rnd
from funnelforge.operators import experiments, funnel, insights
from funnelforge.spec import DEFAULT_FUNNEL, FunnelSpec

REPORT = ("partner_id", "month")


def _best(groups: DataFrame, insight: str, metric: str, keys: list[str], subject: str | Column) -> DataFrame:
    """Each report's group with the largest metric, NULL metrics last, ties by keys."""
    order = [F.col(metric).desc_nulls_last(), *[F.col(k).asc_nulls_last() for k in keys]]
    ranked = groups.withColumn("_rank", F.row_number().over(Window.partitionBy(*REPORT).orderBy(*order)))
    subject = F.col(subject) if isinstance(subject, str) else subject
    return ranked.where("_rank = 1").select(*REPORT, F.lit(insight).alias("insight"), subject.alias("subject"), F.col(metric).cast("double").alias("value"))


def partner_monthly_report(silver: DataFrame, enrolments: DataFrame, spec: FunnelSpec = DEFAULT_FUNNEL) -> DataFrame:
    """``partner_id, month, insight, subject, value``: the findings of :func:`insights.insight_summary` per report.

    A missing partner and a missing month are reports of their own.  An
    enrolment counts in every report that its visitor has a record in.
    """
    visitors = silver.withColumn("month", F.trunc("landing_date", "month"))
    slices = insights.slice_counts(visitors, (*REPORT, "channel", "device"), spec)
    rate = pct(F.sum("paid"), F.sum("visitors"), 2).alias("rate")
    channels = funnel.funnel_overview(visitors, (*REPORT, "channel"), spec).withColumn("rate", rnd(spec.overall_rate, 2))
    exits = visitors.where("dropped_at is not null").groupBy(*REPORT, "dropped_at").agg(F.count(F.lit(1)).alias("n_dropped"))
    own = experiments.enrolment_counts(enrolments).join(visitors.select(*REPORT, "visitor_id").distinct(), "visitor_id")
    tests = experiments.ab_test_results(own, by=(*REPORT, "test_name"), weight="n_rows")
    speed = insights.compare_speed(funnel.time_to_convert(visitors, (*REPORT, "channel"), spec), by=REPORT).where("faster is not null")
    parts = [
        _best(channels, "best_channel", "rate", ["channel"], "channel"),
        _best(exits, "biggest_dropoff", "n_dropped", ["dropped_at"], "dropped_at"),
        _best(tests, "best_ab_test", "lift_pp", ["test_name"], "test_name"),
        _best(slices.groupBy(*REPORT, "device").agg(rate), "best_device", "rate", ["device"], "device"),
        _best(slices.groupBy(*REPORT, "channel", "device").agg(rate), "best_channel_device", "rate", ["channel", "device"], F.concat("channel", F.lit(" x "), "device")),
        speed.select(*REPORT, F.lit("faster_channel").alias("insight"), F.col("faster").alias("subject"), F.least("days_a", "days_b").alias("value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
