"""Stores the monthly reports of partners, each partner's in a folder of its own."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelforge.operators.partner_reports import partner_monthly_report
from funnelforge.operators.silver import silver_funnel
from funnelforge.sources.io import LayerStore, job_dir

REPORTS = "partner_reports"
FOLDER = "partner"


def _chosen(partners: Sequence[str | None] | None) -> Column:
    if partners is None:
        return F.lit(True)
    return reduce(Column.__or__, [F.col("partner_id").eqNullSafe(F.lit(p)) for p in partners], F.lit(False))


def store_partner_reports(spark: SparkSession, raw: DataFrame, enrolments: DataFrame, job: str, partners: Sequence[str | None] | None = None) -> DataFrame:
    """Report on ``partners`` (None among them stands for a missing partner), or on all; return their reports.

    Stored reports of partners that are not chosen are carried over as they are.
    """
    run = LayerStore(spark, job_dir(spark, job))
    reports = partner_monthly_report(silver_funnel(raw.where(_chosen(partners))), enrolments)
    if partners is not None and run.latest_run() is not None:
        reports = reports.unionByName(run.read_current(REPORTS).drop(FOLDER).where(~_chosen(partners)))
    # An empty partner and a missing one need different folders.
    folder = F.coalesce(F.concat(F.lit("id-"), "partner_id"), F.lit("missing"))
    stored = run.write(REPORTS, reports.withColumn(FOLDER, folder).repartition(FOLDER), (FOLDER,))
    run.commit()
    return stored.drop(FOLDER).where(_chosen(partners))
