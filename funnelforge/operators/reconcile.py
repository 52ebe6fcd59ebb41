"""Compares the visitor records that partners send with the funnels seen in our own click-stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelforge.spec import DEFAULT_FUNNEL, FunnelSpec

STEP_NAMES = ("visit", "signup", "trial", "paid")


def compare_visitor_steps(partner: DataFrame, events: DataFrame, spec: FunnelSpec = DEFAULT_FUNNEL) -> DataFrame:
    """One row per visitor and step: which side has it, and whether both date it the same.

    Both inputs hold one row per visitor, so the join never multiplies rows.
    The partner is the one in the partner's record, if there is one.
    """

    def side(df: DataFrame, name: str) -> DataFrame:
        steps = [
            F.struct((F.lit(True) if s is spec.first else F.coalesce(s.flag, F.lit(False))).alias("has"), F.col(s.date).alias("day"))
            for s in spec.steps
        ]
        return df.select("visitor_id", F.struct("partner_id", F.array(*steps).alias("steps")).alias(name))

    both = side(partner, "partner").join(side(events, "events"), "visitor_id", "full")
    steps = []
    for i, name in enumerate(STEP_NAMES):
        ours, theirs = F.col("events.steps")[i], F.col("partner.steps")[i]
        steps.append(
            F.struct(
                F.lit(name).alias("step"),
                F.coalesce(theirs["has"], F.lit(False)).alias("in_partner"),
                F.coalesce(ours["has"], F.lit(False)).alias("in_events"),
                F.coalesce(ours["day"] == theirs["day"], F.lit(False)).alias("same_day"),
            )
        )
    partner_id = F.when(F.col("partner").isNotNull(), F.col("partner.partner_id")).otherwise(F.col("events.partner_id"))
    return both.select("visitor_id", partner_id.alias("partner_id"), F.inline(F.array(*steps)))


def step_agreement(compared: DataFrame) -> DataFrame:
    """Visitors per partner and step on whom both sides agree, or whom only one side has."""
    ours, theirs = F.col("in_events"), F.col("in_partner")
    return compared.groupBy("partner_id", "step").agg(
        F.count_if(ours & theirs).alias("n_both"),
        F.count_if(theirs & ~ours).alias("n_partner_only"),
        F.count_if(ours & ~theirs).alias("n_events_only"),
        F.count_if(ours & theirs & F.col("same_day")).alias("n_same_day"),
    )
