"""Visitor funnels kept current from batches of events, without Spark's state store.

The steps of visitors whose funnel can still change lie in hash buckets of
the visitor id, of which a batch rewrites only those of its visitors.  Once
the last step that could count has arrived, a visitor's finished record moves
to a table that only grows, and the steps are dropped.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelforge.functions.exprs import utc_day
from funnelforge.operators import events as ev
from funnelforge.sources.buckets import ROWS_PER_BUCKET, BucketedTable
from funnelforge.sources.io import LayerStore
from funnelforge.spec import WEB_EVENT_SCHEMA

OPEN = "open_visitors"
CLOSED = "closed_visitors"
CHANGES = "visitor_changes"
# Counted events arrive within two days; one more as steps are known by day only.
ARRIVAL_DAYS = 3
STEP_DAYS = sum(longest for _, longest in ev.STEP_DELAYS)


class VisitorFunnels:
    """The funnel records under ``root``; every merged batch is one committed run of the store."""

    def __init__(self, spark: SparkSession, root: str, rows_per_bucket: int = ROWS_PER_BUCKET):
        self.spark = spark
        self.root = root
        self.rows_per_bucket = rows_per_bucket
        no_events = spark.createDataFrame([], WEB_EVENT_SCHEMA)
        self.steps_schema = ev.visitor_steps(no_events).schema
        self.record_schema = ev.funnel_from_events(no_events).schema

    def merge(self, events: DataFrame, since: date) -> None:
        """Bring the visitors of ``events`` up to date; merging the same events again changes nothing.

        ``since`` is the day from which on all later batches were received.
        Visitors who can't change after it are closed when a batch next
        touches their bucket.
        """
        run = LayerStore(self.spark, self.root)
        changes = run.write(CHANGES, ev.visitor_steps(events))
        closed = self._closed()
        # Few of all closed visitors come back, so these are found first and only they are exchanged.
        back = closed.select("visitor_id").join(changes.select("visitor_id"), "visitor_id", "left_semi")
        changes = changes.join(back, "visitor_id", "left_anti")
        opened = self._open()
        if opened is None:
            BucketedTable.create(run, OPEN, "visitor_id", changes, changes.count(), self.rows_per_bucket)
            run.write(CLOSED, closed)
            run.commit()
            return

        landed = utc_day("first_event.event_ts")
        day = F.lit(since)
        kept = []

        def merged(stored: DataFrame, new: DataFrame) -> DataFrame:
            visitors = ev.merge_visitor_steps(stored.unionByName(new)).persist()
            kept.append(visitors)
            run.write(CLOSED, ev.funnel_from_visitor_steps(visitors.where(F.date_add(landed, STEP_DAYS + ARRIVAL_DAYS) <= day)))
            # Without a landing, only steps that a landing yet to arrive could precede matter.
            recent = F.filter("steps", lambda s: F.date_add(s["day"], ARRIVAL_DAYS) > day)
            steps = F.when(F.col("first_event").isNull(), recent).otherwise(F.col("steps"))
            still_open = F.coalesce(F.date_add(landed, STEP_DAYS + ARRIVAL_DAYS) > day, F.size("steps") > 0)
            return visitors.withColumn("steps", steps).where(still_open)

        opened.merge(run, changes, merged)
        run.commit()
        for visitors in kept:
            visitors.unpersist()

    def read(self) -> DataFrame:
        """One funnel record per visitor with a landing."""
        opened = self._open()
        closed = self._closed()
        return closed if opened is None else closed.unionByName(ev.funnel_from_visitor_steps(opened.read()))

    def _open(self) -> BucketedTable | None:
        return BucketedTable.current(LayerStore(self.spark, self.root), OPEN, "visitor_id", self.steps_schema, self.rows_per_bucket)

    def _closed(self) -> DataFrame:
        """Records of closed visitors; every run has stored those that it closed."""
        store = LayerStore(self.spark, self.root)
        paths = [store.path(CLOSED, run_id) for run_id in store.committed_runs()]
        if not paths:
            return self.spark.createDataFrame([], self.record_schema)
        return self.spark.read.schema(self.record_schema).parquet(*paths)
