"""Silver with one row per visitor, stored in buckets of the visitor id and brought up to date by extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelforge.operators import silver as sv
from funnelforge.plans.medallion import SILVER
from funnelforge.sources.buckets import ROWS_PER_BUCKET, BucketedTable
from funnelforge.sources.io import LayerStore

EXTRACTS = "latest_extracts"


def stored_silver(spark: SparkSession, root: str, raw: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> BucketedTable:
    """The current silver under ``root``; the first call builds it from the ``raw`` records."""
    first = sv.visitor_silver(raw)
    current = BucketedTable.current(LayerStore(spark, root), SILVER, "visitor_id", first.schema, rows_per_bucket)
    if current is not None:
        return current
    run = LayerStore(spark, root)
    table = BucketedTable.create(run, SILVER, "visitor_id", first, raw.count(), rows_per_bucket)
    run.commit()
    return table


def merge_into_silver(silver: BucketedTable, run: LayerStore, updates: DataFrame) -> BucketedTable:
    """Silver with ``updates`` merged in; only buckets of their visitors are written.

    The newest extract of each visitor is stored first, so that ``updates``
    are read once.  The result is current once ``run`` is committed.
    """
    return silver.merge(run, run.write(EXTRACTS, sv.latest_extracts(updates)), sv.merge_extracts)
