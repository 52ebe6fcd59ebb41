"""Merges later extracts into the stored silver of the last build."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelforge.functions.exprs import count_true_or_zero, is_valid_flag_text, pct
from funnelforge.operators import funnel
from funnelforge.plans.medallion import GOLD_DROPOFF, GOLD_OVERVIEW, GOLD_TIME
from funnelforge.plans.stored_silver import merge_into_silver, stored_silver
from funnelforge.sources.io import LayerStore, job_dir
from funnelforge.spec import FUNNEL_FLAG_COLUMNS

log = logging.getLogger("funnelforge")

EXTRACT_FLAGS = "extract_flags"


class SilverRefresh:
    """One run that brings a job's stored silver up to date.

    It starts from the silver that the job's last run has made current.  The
    first run has none and builds it from the raw records.
    """

    def __init__(self, spark: SparkSession, raw: DataFrame, job: str):
        root = job_dir(spark, job)
        self.silver = stored_silver(spark, root, raw)
        self.before = self.silver.read()
        self.store = LayerStore(spark, root)

    def merge(self, updates: DataFrame) -> DataFrame:
        """Store the silver buckets that the extracts change; :meth:`commit` makes them current."""
        self.silver = merge_into_silver(self.silver, self.store, updates)
        self.after = self.silver.read()
        return self.after

    def report_flags(self, updates: DataFrame) -> None:
        """Store and log how many flag values of the extracts could not be read."""
        unread = [F.count_if(~is_valid_flag_text(c)).alias(c) for c in FUNNEL_FLAG_COLUMNS]
        report = self.store.write(EXTRACT_FLAGS, updates.agg(*unread))
        log.info("unreadable flag values in the extracts: %s", report.first().asDict())

    def build_gold(self) -> None:
        """Store the three gold tables of visitors, computed from the merged silver."""
        self.store.write(GOLD_OVERVIEW, funnel.order_overview(funnel.funnel_overview(self.after)))
        self.store.write(GOLD_DROPOFF, funnel.order_dropoff(funnel.dropoff_analysis(self.after)))
        self.store.write(GOLD_TIME, funnel.order_time_to_convert(funnel.time_to_convert(self.after)))

    def commit(self) -> None:
        self.store.commit()

    def changes(self, by: tuple[str, ...] = ("channel", "partner_id")) -> DataFrame:
        """Visitors, payers and conversion per group, before and after the merge."""

        def counted(silver: DataFrame, when: str) -> DataFrame:
            return silver.groupBy(*by).agg(F.count(F.lit(1)).alias("visitors"), count_true_or_zero("converted_paid").alias("paid")).withColumn("when", F.lit(when))

        both = counted(self.before, "before").unionByName(counted(self.after, "after"))
        names = [f"{what}_{when}" for what in ("visitors", "paid") for when in ("before", "after")]
        sums = [F.sum(F.when(F.col("when") == n.split("_")[1], F.col(n.split("_")[0])).otherwise(0)).alias(n) for n in names]
        rates = [pct(f"paid_{when}", f"visitors_{when}").alias(f"conversion_{when}") for when in ("before", "after")]
        return both.groupBy(*by).agg(*sums).select(*by, *names, *rates)
