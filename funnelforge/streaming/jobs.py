"""Streaming jobs: land and summarise data as it arrives, exactly once.

Each job reads its input as a file stream, processes every available file
(``trigger(availableNow=True)``) and can be stopped and restarted at any
point: the checkpoint next to the output records the files of every
committed micro-batch, and every write of a batch replaces only that
batch's own partitions.

Click-stream jobs first reduce each batch to first deliveries: duplicates
inside the batch keep their earliest ``received_ts``, and ids already
stored by an earlier batch are dropped.  A redelivery reaches the
collector within two hours of the first delivery, so the lookup only reads
stored ids received in the two hours before the batch's earliest arrival;
batches arrive in time order, so Parquet min/max statistics on
``received_ts`` skip the files of older batches.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelforge.functions.exprs import parse_flag, pct, seconds_between, utc_day, utc_hour_start
from funnelforge.operators import events as ev
from funnelforge.operators import silver as sv
from funnelforge.plans.stored_silver import merge_into_silver, stored_silver
from funnelforge.sources.buckets import ROWS_PER_BUCKET
from funnelforge.sources.io import LayerStore, input_path, job_dir, read_funnel_records
from funnelforge.spec import AB_TEXT_SCHEMA, FUNNEL_TEXT_SCHEMA, FUNNEL_UPDATE_SCHEMA, WEB_EVENT_COLUMNS, WEB_EVENT_SCHEMA
from funnelforge.streaming.tables import BatchTable, read_stream, run_until_caught_up
from funnelforge.streaming.visitor_state import VisitorFunnels


REDELIVERY_WINDOW = timedelta(hours=2)
LATE_AFTER_SECONDS = 48 * 3600  # received more than two days after it happened
CLOCK_AHEAD_SECONDS = 5 * 60  # happened "after" it was received: a wrong device clock


# ---------------------------------------------------------------------------
# First deliveries
# ---------------------------------------------------------------------------


class FirstDeliveries:
    """Per-batch removal of redelivered events, with the seen ids kept in a table.

    Per batch: :meth:`reduce` finds the batch's first deliveries (kept on the
    executors for the batch) and drops ids stored by earlier batches;
    :meth:`remember` stores the batch's ids and releases the batch's copy.
    """

    def __init__(self, spark: SparkSession, root: str, columns: tuple[str, ...] = WEB_EVENT_COLUMNS):
        self.columns = columns
        self.seen = BatchTable(spark, f"{root}/_seen_event_ids")
        self.since: datetime | None = None  # when the collector received the first event of the batch
        self._batch_firsts: DataFrame | None = None

    def reduce(self, batch: DataFrame, batch_id: int) -> DataFrame | None:
        """The batch's first deliveries of events not stored by an earlier batch; None if empty."""
        firsts = ev.dedup_web_events(batch, self.columns).persist()
        self._batch_firsts = firsts
        earliest = firsts.agg(F.min(F.unix_micros("received_ts"))).first()[0]
        if earliest is None:
            self.release()
            return None
        self.since = datetime(1970, 1, 1) + timedelta(microseconds=earliest)
        prior = self.seen.read(before_batch=batch_id)
        if prior is None:
            return firsts
        lo = int(earliest) - int(REDELIVERY_WINDOW.total_seconds() * 1_000_000)
        recent = prior.where(F.col("received_ts") >= F.timestamp_micros(F.lit(lo))).select("event_id")
        return firsts.join(recent, "event_id", "left_anti")

    def remember(self, batch_id: int) -> None:
        """Store the ids of every event in the batch (from the batch alone, never from this table)."""
        if self._batch_firsts is None:
            return
        ids = self._batch_firsts.select("event_id", "received_ts").sortWithinPartitions("received_ts")
        self.seen.write(ids, batch_id)
        self.release()

    def release(self) -> None:
        if self._batch_firsts is not None:
            self._batch_firsts.unpersist()
            self._batch_firsts = None


def late_or_bad_clock(received: str = "received_ts", happened: str = "event_ts"):
    """(late, bad_clock) conditions for one event."""
    delay = seconds_between(received, happened)
    return delay > F.lit(LATE_AFTER_SECONDS), -delay > F.lit(CLOCK_AHEAD_SECONDS)


# ---------------------------------------------------------------------------
# Click-stream to bronze
# ---------------------------------------------------------------------------


def stream_events_to_bronze(
    spark: SparkSession, events_path: str, out: str, max_files_per_trigger: int | None = None, max_batches: int | None = None
) -> DataFrame:
    """Append first deliveries to an append-only bronze event table; return the stored table."""
    firsts = FirstDeliveries(spark, out)
    bronze = BatchTable(spark, f"{out}/bronze_web_events")

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = firsts.reduce(batch, batch_id)
        if new is None:
            return
        bronze.write(new, batch_id)
        firsts.remember(batch_id)

    stream = read_stream(spark, events_path, WEB_EVENT_SCHEMA, max_files_per_trigger)
    run_until_caught_up(stream, handle, f"{out}/_checkpoint", max_batches)
    stored = bronze.read()
    if stored is None:
        return spark.createDataFrame([], WEB_EVENT_SCHEMA)
    return stored.select(*WEB_EVENT_COLUMNS)


# ---------------------------------------------------------------------------
# Windowed counts with exact distinct visitors
# ---------------------------------------------------------------------------


# Watermark delay of the counting streams: the 48-hour lateness allowance,
# one day because a daily key carries the start of its day, and a margin.
# Counted rows arrive in collector order and are never over 48 hours late,
# so no counted row ever falls behind this watermark.
COUNT_WATERMARK = "4 days"


def _count_deltas(rows: DataFrame, keys: list[str], time_col: str, unique: str, table: BatchTable, checkpoint: str) -> None:
    """Per window key, count distinct ``unique`` values incrementally.

    A watermarked ``dropDuplicates`` keeps each (window, key, value) once in
    Spark's state store, evicted once the watermark passes its window; each
    batch appends how many new values every key gained.  Rows read twice
    (a replayed upstream batch) are dropped as duplicates.
    """
    firsts = rows.withWatermark(time_col, COUNT_WATERMARK).dropDuplicates([time_col, *keys, unique])

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.write(batch.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("n")), batch_id)

    run_until_caught_up(firsts, handle, checkpoint)


def _windowed_counts_job(
    spark: SparkSession,
    events_path: str,
    out: str,
    select_counted,
    keys: list[str],
    time_col: str,
    n_rows: str,
    n_visitors: str,
    max_files_per_trigger: int | None,
    max_batches: int | None,
) -> DataFrame:
    """Shared plan of the windowed count jobs.

    Stage 1 (per batch of deliveries): first deliveries -> late and
    bad-clock rows to a side table -> counted rows appended.  Stage 2: two
    streams over the counted rows count distinct events and distinct
    visitors per window key as deltas (see :func:`_count_deltas`).  The
    result sums the deltas; every batch touches only its own rows and the
    state of the keys they carry.
    """
    firsts = FirstDeliveries(spark, out)
    side = BatchTable(spark, f"{out}/late_or_bad_clock")
    counted_store = BatchTable(spark, f"{out}/counted_rows")
    event_deltas = BatchTable(spark, f"{out}/event_count_deltas")
    visitor_deltas = BatchTable(spark, f"{out}/visitor_count_deltas")

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = firsts.reduce(batch, batch_id)
        if new is None:
            return
        late, bad = late_or_bad_clock()
        relevant, counted = select_counted(new)
        flagged = relevant.withColumn("_late", late).withColumn("_bad", bad)
        side.write(
            flagged.where(F.col("_late") | F.col("_bad")).select(
                *WEB_EVENT_COLUMNS,
                F.when(F.col("_bad"), F.lit("bad_clock")).otherwise(F.lit("late")).alias("reason"),
            ),
            batch_id,
        )
        counted_store.write(counted(flagged.where(~F.col("_late") & ~F.col("_bad"))), batch_id)
        firsts.remember(batch_id)

    stream = read_stream(spark, events_path, WEB_EVENT_SCHEMA, max_files_per_trigger)
    run_until_caught_up(stream, handle, f"{out}/_checkpoint", max_batches)
    if not counted_store.exists():
        return None
    schema = spark.read.parquet(counted_store.path).schema
    rows = spark.readStream.schema(schema).parquet(counted_store.path)
    _count_deltas(rows, keys, time_col, "event_id", event_deltas, f"{out}/_checkpoint_events")
    _count_deltas(
        rows.where(F.col("visitor_id").isNotNull()), keys, time_col, "visitor_id", visitor_deltas,
        f"{out}/_checkpoint_visitors",
    )
    events = event_deltas.read().groupBy(*keys).agg(F.sum("n").cast("bigint").alias(n_rows))
    stored_visitors = visitor_deltas.read()
    if stored_visitors is None:
        return events.withColumn(n_visitors, F.lit(0).cast("bigint"))
    visitors = stored_visitors.groupBy(*keys).agg(F.sum("n").cast("bigint").alias(n_visitors))
    joined = events.join(visitors, [events[k].eqNullSafe(visitors[k]) for k in keys], "left")
    return joined.select(
        *[events[k] for k in keys], n_rows, F.coalesce(visitors[n_visitors], F.lit(0)).cast("bigint").alias(n_visitors)
    )


def _emit_closed_windows(current: DataFrame, seen: BatchTable, closed: BatchTable, window_seconds: int) -> None:
    """Append the windows for which no countable row can arrive any more to ``closed``, each once.

    Events arrive in order of ``received_ts`` and count for two days, so the
    newest arrival tells which windows are complete.  Every emission is
    stored under that limit, and the next one goes on from there.
    """
    newest = seen.read().agg(F.max(F.unix_micros("received_ts"))).first()[0]
    limit = newest - (LATE_AFTER_SECONDS + window_seconds) * 1_000_000
    emitted = closed.read()
    last = emitted.agg(F.max("batch_id")).first()[0] if emitted is not None else None
    if last is not None and limit <= last:
        return
    start = F.unix_micros("window_start")
    complete = start <= limit if last is None else (start <= limit) & (start > last)
    closed.write(current.where(complete), limit)


def stream_landing_counts_hourly(
    spark: SparkSession, events_path: str, out: str, max_files_per_trigger: int | None = None, max_batches: int | None = None
) -> DataFrame:
    """Hourly landings and distinct visitors per channel by event time, late and bad-clock rows set aside.

    Returns closed and open windows; closed ones are also in ``closed_windows``.
    """

    def select_counted(firsts: DataFrame):
        landings = firsts.where(ev.event_kind() == F.lit("landing"))

        def counted(rows: DataFrame) -> DataFrame:
            return rows.select(utc_hour_start("event_ts").alias("window_start"), "channel", "visitor_id", "event_id")

        return landings, counted

    current = _windowed_counts_job(
        spark, events_path, out, select_counted, ["window_start", "channel"], "window_start",
        "n_landings", "n_visitors", max_files_per_trigger, max_batches,
    )
    if current is None:
        return spark.createDataFrame([], "window_start timestamp, channel string, n_landings bigint, n_visitors bigint")
    current = current.select("window_start", "channel", "n_landings", "n_visitors")
    _emit_closed_windows(current, BatchTable(spark, f"{out}/_seen_event_ids"), BatchTable(spark, f"{out}/closed_windows"), 3600)
    return current


def stream_step_counts_daily(
    spark: SparkSession, events_path: str, out: str, max_files_per_trigger: int | None = None, max_batches: int | None = None
) -> DataFrame:
    """Daily events and distinct visitors per (lower-cased) event type, late and bad-clock rows set aside."""

    def select_counted(firsts: DataFrame):
        typed = firsts.where(F.col("event_type").isNotNull())

        def counted(rows: DataFrame) -> DataFrame:
            day = utc_day("event_ts")
            return rows.select(
                day.alias("day"),
                F.timestamp_seconds(F.unix_date(day).cast("long") * F.lit(86_400)).alias("day_start"),
                ev.event_kind().alias("event_type"),
                "visitor_id",
                "event_id",
            )

        return typed, counted

    current = _windowed_counts_job(
        spark, events_path, out, select_counted, ["day", "event_type"], "day_start",
        "n_events", "n_visitors", max_files_per_trigger, max_batches,
    )
    if current is None:
        return spark.createDataFrame([], "day date, event_type string, n_events bigint, n_visitors bigint")
    return current.select("day", "event_type", "n_events", "n_visitors")


# ---------------------------------------------------------------------------
# Visitor funnel state
# ---------------------------------------------------------------------------


def stream_visitor_funnel_state(
    spark: SparkSession,
    events_path: str,
    out: str,
    max_files_per_trigger: int | None = None,
    max_batches: int | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Keep every visitor's funnel record current as events arrive.

    Each batch is reduced to first deliveries that are neither late nor from
    a wrong clock, and these to one row per visitor, which is merged into
    :class:`VisitorFunnels`.  Visitors whose funnel can no longer change are
    closed and cost later batches nothing.  Batches must arrive in the order
    in which the collector received them.
    """
    firsts = FirstDeliveries(spark, out)
    funnels = VisitorFunnels(spark, f"{out}/visitor_funnels", rows_per_bucket)

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = firsts.reduce(batch, batch_id)
        if new is None:
            return
        late, bad = late_or_bad_clock()
        funnels.merge(new.where(F.col("event_type").isNotNull() & ~late & ~bad), firsts.since.date())
        firsts.remember(batch_id)

    stream = read_stream(spark, events_path, WEB_EVENT_SCHEMA, max_files_per_trigger)
    run_until_caught_up(stream, handle, f"{out}/_checkpoint", max_batches)
    return funnels.read()


# ---------------------------------------------------------------------------
# Experiments and visitor records
# ---------------------------------------------------------------------------


def stream_ab_running_stats(
    spark: SparkSession, enrolments_path: str, out: str, max_files_per_trigger: int | None = None, max_batches: int | None = None
) -> DataFrame:
    """Running arm sizes and conversion per (test, arm), refreshed after every batch.

    The streaming aggregation keeps one state row per (test, arm), a key
    space bounded by the experiments run, so complete output mode is cheap.
    Each batch appends the full table as its own version; the result is the
    latest version.
    """
    results = BatchTable(spark, f"{out}/ab_running_stats")
    stream = read_stream(spark, enrolments_path, AB_TEXT_SCHEMA, max_files_per_trigger)
    stats = stream.groupBy("test_name", "variant").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_visitors"),
        F.sum(parse_flag("converted").cast("int")).cast("bigint").alias("n_converted"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        results.write(batch.withColumn("conversion_rate", pct("n_converted", "n_visitors", 2)), batch_id)

    run_until_caught_up(stats, handle, f"{out}/_checkpoint", max_batches, output_mode="complete")
    stored = results.read()
    if stored is None:
        return spark.createDataFrame(
            [], "test_name string, variant string, n_visitors bigint, n_converted bigint, conversion_rate double"
        )
    latest = stored.agg(F.max("batch_id")).first()[0]
    return stored.where(F.col("batch_id") == F.lit(latest)).drop("batch_id")


def stream_funnel_updates_merge(
    spark: SparkSession,
    funnel_path: str,
    updates_path: str,
    out: str,
    max_files_per_trigger: int | None = None,
    max_batches: int | None = None,
) -> DataFrame:
    """Merge arriving partner extracts into stored silver by visitor, batch by batch.

    Silver starts from the records at ``funnel_path``.  Each batch rewrites
    only the buckets of its visitors and then makes the new version current.
    A visitor's newest extract wins, so an older one arriving late never
    overwrites it, and a replayed batch changes nothing.  Nothing is kept in
    Spark's state store.
    """
    silver = stored_silver(spark, out, read_funnel_records(spark, funnel_path))

    def handle(batch: DataFrame, batch_id: int) -> None:
        nonlocal silver
        run = LayerStore(spark, out)
        merged = merge_into_silver(silver, run, batch)
        run.commit()
        silver = merged

    updates = read_stream(spark, updates_path, FUNNEL_UPDATE_SCHEMA, max_files_per_trigger)
    run_until_caught_up(updates, handle, f"{out}/_checkpoint", max_batches)
    return sv.current_columns(silver.read())


def bronze_incremental_append(
    spark: SparkSession, funnel_path: str, out: str, max_files_per_trigger: int | None = None, max_batches: int | None = None
) -> DataFrame:
    """Append arriving visitor record files to an append-only bronze table, each exactly once.

    The Parquet file sink commits each batch's files in its own metadata
    log, so readers never see a half-written batch and a restart neither
    loses nor repeats a file.  Every batch gets one UTC load stamp.
    """
    bronze_path = f"{out}/bronze_funnel_events"
    stamp = F.date_format(
        F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss"
    )
    stream = read_stream(spark, funnel_path, FUNNEL_TEXT_SCHEMA, max_files_per_trigger).withColumn(
        "_ingested_at", stamp
    )
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", f"{out}/_checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start(bronze_path)
    )
    if max_batches is None:
        query.awaitTermination()
    else:
        while query.isActive and (query.lastProgress is None or query.lastProgress["batchId"] + 1 < max_batches):
            query.awaitTermination(0.2)
        query.stop()
    stored_schema = T.StructType(list(FUNNEL_TEXT_SCHEMA.fields) + [T.StructField("_ingested_at", T.StringType())])
    return spark.read.schema(stored_schema).parquet(bronze_path)


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables
# ---------------------------------------------------------------------------


def _job_out(spark: SparkSession, name: str) -> str:
    """Where a streaming job keeps its checkpoint and tables."""
    return job_dir(spark, name)


def events_to_bronze_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the click-stream as first deliveries in an append-only bronze table."""
    return stream_events_to_bronze(spark, input_path(data_dir, "web_events"), _job_out(spark, "stream_events_to_bronze"))


def landing_counts_hourly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly landings and visitors per channel from the click-stream stream."""
    return stream_landing_counts_hourly(
        spark, input_path(data_dir, "web_events"), _job_out(spark, "stream_landing_counts_hourly")
    )


def step_counts_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily events and visitors per event type from the click-stream stream."""
    return stream_step_counts_daily(spark, input_path(data_dir, "web_events"), _job_out(spark, "stream_step_counts_daily"))


def visitor_funnel_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitor funnel records kept current from the click-stream stream."""
    return stream_visitor_funnel_state(
        spark, input_path(data_dir, "web_events"), _job_out(spark, "stream_visitor_funnel_state")
    )


def ab_running_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running arm sizes and conversion from the enrolment stream."""
    return stream_ab_running_stats(spark, input_path(data_dir, "ab_tests"), _job_out(spark, "stream_ab_running_stats"))


def funnel_updates_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver kept current from streamed partner extracts."""
    return stream_funnel_updates_merge(
        spark,
        input_path(data_dir, "funnel_events"),
        input_path(data_dir, "funnel_updates"),
        _job_out(spark, "stream_funnel_updates_merge"),
    )


def bronze_incremental_append_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append arriving visitor record files to bronze, each exactly once."""
    return bronze_incremental_append(
        spark, input_path(data_dir, "funnel_events"), _job_out(spark, "bronze_incremental_append")
    )
