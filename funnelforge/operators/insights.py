"""Headline findings: top-1 reports over gold tables and silver.

Each finding is a grouped aggregation followed by ``top_k``, which Spark
plans as a partial aggregation, one exchange of per-task states, a final
aggregation and ``TakeOrderedAndProject``.  Ties break on the keys, text
ascending with NULLs after all text, so every finding is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelforge.functions.exprs import count_true, pct, rnd
from funnelforge.operators.funnel import select_segments
from funnelforge.spec import DEFAULT_FUNNEL, FunnelSpec


def top_k(df: DataFrame, metric: str, keys: Sequence[str], k: int = 1, ascending: bool = False) -> DataFrame:
    """The ``k`` rows with the largest (or smallest) metric, NULL metrics last, ties by keys."""
    order = F.col(metric).asc_nulls_last() if ascending else F.col(metric).desc_nulls_last()
    return df.orderBy(order, *[F.col(c).asc_nulls_last() for c in keys]).limit(k)


def best_channel(overview: DataFrame, spec: FunnelSpec = DEFAULT_FUNNEL) -> DataFrame:
    """Channel with the highest unweighted mean of its partners' (rounded) overall rates."""
    means = overview.groupBy("channel").agg(rnd(F.avg(spec.overall_rate), 2).alias("avg_conv"))
    return top_k(means, "avg_conv", ["channel"])


def biggest_dropoff(silver: DataFrame) -> DataFrame:
    """The exit that loses the most visitors."""
    return biggest_exit(silver.where(F.col("dropped_at").isNotNull()), F.count(F.lit(1)))


def biggest_exit(exits: DataFrame, visitors: Column) -> DataFrame:
    """The largest ``dropped_at`` by an aggregate that counts its visitors."""
    return top_k(exits.groupBy("dropped_at").agg(visitors.alias("n_dropped")), "n_dropped", ["dropped_at"])


def best_ab_test(results: DataFrame) -> DataFrame:
    """The experiment with the largest absolute lift, powered or not."""
    return top_k(results, "lift_pp", ["test_name"]).select(
        "test_name", "lift_pp", "treatment_conv_rate", "control_conv_rate"
    )


def slice_counts(silver: DataFrame, by: Sequence[str] = ("channel", "device"), spec: FunnelSpec = DEFAULT_FUNNEL) -> DataFrame:
    """Visitors and payers per slice, from which pooled rates of coarser slices follow."""
    return silver.groupBy(*by).agg(F.count(F.lit(1)).alias("visitors"), count_true(spec.last.flag).alias("paid"))


def best_slice(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """The slice of :func:`slice_counts` with the highest pooled visit-to-paid rate, no minimum volume."""
    return top_k(counts.groupBy(*by).agg(pct(F.sum("paid"), F.sum("visitors"), 2).alias("conv_rate")), "conv_rate", by)


def best_device(silver: DataFrame, spec: FunnelSpec = DEFAULT_FUNNEL) -> DataFrame:
    """Device class with the highest pooled visit-to-paid rate."""
    return best_slice(slice_counts(silver, ["device"], spec), ["device"])


def best_channel_device(silver: DataFrame, spec: FunnelSpec = DEFAULT_FUNNEL) -> DataFrame:
    """Channel and device pair with the highest pooled visit-to-paid rate, no minimum volume."""
    return best_slice(slice_counts(silver, spec=spec), ["channel", "device"])


def compare_speed(times: DataFrame, a: str = "referral", b: str = "paid_social", by: Sequence[str] = ()) -> DataFrame:
    """Mean full journey of two channels and the faster one (an exact tie names ``b``), per group if ``by`` is given."""
    pick = select_segments(times, "channel", (a, b)).groupBy(*by).agg(
        F.max(F.when(F.col("channel") == F.lit(a), F.col("avg_days_full_journey"))).alias("days_a"),
        F.max(F.when(F.col("channel") == F.lit(b), F.col("avg_days_full_journey"))).alias("days_b"),
    )
    both = F.col("days_a").isNotNull() & F.col("days_b").isNotNull()
    return pick.select(
        *by,
        F.lit(a).alias("channel_a"),
        "days_a",
        F.lit(b).alias("channel_b"),
        "days_b",
        F.when(both & (F.col("days_a") < F.col("days_b")), F.lit(a)).when(both, F.lit(b)).alias("faster"),
        F.when(both, F.col("days_a") == F.col("days_b")).alias("is_tie"),
    )


def insight_summary(
    overview: DataFrame, dropoff: DataFrame, slices: DataFrame, ab_results: DataFrame, times: DataFrame, spec: FunnelSpec = DEFAULT_FUNNEL
) -> DataFrame:
    """The six findings as one (insight, subject, value) table; a finding without a result is absent.

    ``slices`` are :func:`slice_counts` by channel and device; the rest are gold tables.
    """
    parts = [
        best_channel(overview, spec).select(F.lit("best_channel").alias("insight"), F.col("channel").alias("subject"), F.col("avg_conv").cast("double").alias("value")),
        biggest_exit(dropoff, F.sum("visitors_dropped")).select(F.lit("biggest_dropoff").alias("insight"), F.col("dropped_at").alias("subject"), F.col("n_dropped").cast("double").alias("value")),
        best_ab_test(ab_results).select(F.lit("best_ab_test").alias("insight"), F.col("test_name").alias("subject"), F.col("lift_pp").cast("double").alias("value")),
        best_slice(slices, ["device"]).select(F.lit("best_device").alias("insight"), F.col("device").alias("subject"), F.col("conv_rate").cast("double").alias("value")),
        best_slice(slices, ["channel", "device"]).select(
            F.lit("best_channel_device").alias("insight"),
            F.concat("channel", F.lit(" x "), "device").alias("subject"),
            F.col("conv_rate").cast("double").alias("value"),
        ),
        compare_speed(times)
        .where(F.col("faster").isNotNull())
        .select(
            F.lit("faster_channel").alias("insight"),
            F.col("faster").alias("subject"),
            F.when(F.col("faster") == F.col("channel_a"), F.col("days_a")).otherwise(F.col("days_b")).alias("value"),
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
