"""Streaming jobs: after all input is processed, across an interruption and a
restart, each job holds exactly the rows of its batch definition."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from funnelforge.streaming import jobs as sj
from funnelforge.streaming import streaming_sql as ssql


def split_table(src: str, dest_dir: str, parts: int, sort_by: str | None = None) -> str:
    """Copy a table into ``parts`` files named in arrival order, as a landing folder would hold them."""
    table = pq.read_table(src)
    if sort_by:
        table = table.sort_by(sort_by)
    os.makedirs(dest_dir, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(dest_dir, f"part-{i:04d}.parquet"))
    return dest_dir


def run_interrupted(fn, *args, scratch: str):
    """Run a job for two batches, stop it, then restart it until it has caught up."""
    fn(*args, scratch, max_files_per_trigger=1, max_batches=2)
    return fn(*args, scratch, max_files_per_trigger=1)


@pytest.fixture(scope="module")
def odd_inputs(odd):
    root = tempfile.mkdtemp(prefix="stream-inputs-")
    return {
        "web_events": split_table(os.path.join(odd, "web_events.parquet"), f"{root}/web_events", 4, "received_ts"),
        "ab_tests": split_table(os.path.join(odd, "ab_tests.parquet"), f"{root}/ab_tests", 3),
        "funnel_updates": split_table(os.path.join(odd, "funnel_updates.parquet"), f"{root}/funnel_updates", 3),
        "funnel_events": split_table(os.path.join(odd, "funnel_events.parquet"), f"{root}/funnel_events", 3),
    }


EVENT_CASES = {
    "stream_events_to_bronze": (sj.stream_events_to_bronze, ssql.STREAM_EVENTS_TO_BRONZE_SQL),
    "stream_landing_counts_hourly": (sj.stream_landing_counts_hourly, ssql.STREAM_LANDING_COUNTS_HOURLY_SQL),
    "stream_step_counts_daily": (sj.stream_step_counts_daily, ssql.STREAM_STEP_COUNTS_DAILY_SQL),
    "stream_visitor_funnel_state": (sj.stream_visitor_funnel_state, ssql.STREAM_VISITOR_FUNNEL_STATE_SQL),
}


@pytest.mark.parametrize("name", sorted(EVENT_CASES))
def test_event_streams_survive_restart(spark, odd, odd_inputs, name):
    fn, sql = EVENT_CASES[name]
    scratch = tempfile.mkdtemp(prefix=f"{name}-")
    got = run_interrupted(fn, spark, odd_inputs["web_events"], scratch=scratch)
    assert_same_rows(got, duck(odd).execute(sql).fetchall())


def test_ab_running_stats_survives_restart(spark, odd, odd_inputs):
    scratch = tempfile.mkdtemp(prefix="ab-running-")
    got = run_interrupted(sj.stream_ab_running_stats, spark, odd_inputs["ab_tests"], scratch=scratch)
    assert_same_rows(got, duck(odd).execute(ssql.STREAM_AB_RUNNING_STATS_SQL).fetchall())


def test_funnel_updates_merge_matches_batch_upsert(spark, odd, odd_inputs):
    scratch = tempfile.mkdtemp(prefix="updates-merge-")
    funnel = os.path.join(odd, "funnel_events.parquet")
    got = run_interrupted(sj.stream_funnel_updates_merge, spark, funnel, odd_inputs["funnel_updates"], scratch=scratch)
    assert_same_rows(got, duck(odd).execute(ssql.STREAM_FUNNEL_UPDATES_MERGE_SQL).fetchall())


def test_funnel_updates_merge_ignores_arrival_order(spark, odd, odd_inputs):
    """Extracts arriving newest first give the same silver as oldest first."""
    root = tempfile.mkdtemp(prefix="updates-reversed-")
    table = pq.read_table(os.path.join(odd, "funnel_updates.parquet")).sort_by([("extracted_at", "descending")])
    os.makedirs(f"{root}/in")
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), f"{root}/in/part-0000.parquet")
    pq.write_table(table.slice(half), f"{root}/in/part-0001.parquet")
    funnel = os.path.join(odd, "funnel_events.parquet")
    got = sj.stream_funnel_updates_merge(spark, funnel, f"{root}/in", f"{root}/out", max_files_per_trigger=1)
    assert_same_rows(got, duck(odd).execute(ssql.STREAM_FUNNEL_UPDATES_MERGE_SQL).fetchall())


def test_bronze_append_keeps_every_row_once(spark, odd, odd_inputs):
    scratch = tempfile.mkdtemp(prefix="bronze-append-")
    got = run_interrupted(sj.bronze_incremental_append, spark, odd_inputs["funnel_events"], scratch=scratch)
    cols = [c for c in got.columns if c != "_ingested_at"]
    assert_same_rows(got.select(*cols), duck(odd).execute("SELECT * FROM funnel_events").fetchall())
    stamps = got.select("_ingested_at").distinct().collect()
    assert 1 <= len(stamps) <= 3
    assert all(len(r[0]) == 19 and r[0][10] == "T" for r in stamps)
    assert got.where(F.col("_ingested_at").isNull()).count() == 0


def test_late_and_bad_clock_landings_go_to_the_side_table(spark, odd, odd_inputs):
    scratch = tempfile.mkdtemp(prefix="side-table-")
    sj.stream_landing_counts_hourly(spark, odd_inputs["web_events"], scratch, max_files_per_trigger=2)
    side = spark.read.parquet(f"{scratch}/late_or_bad_clock")
    got = side.select("event_id", "reason")
    want = duck(odd).execute(
        f"""
        WITH d AS ({ssql.STREAM_EVENTS_TO_BRONZE_SQL})
        SELECT event_id,
               CASE WHEN epoch_us(event_ts) - epoch_us(received_ts) > 300000000 THEN 'bad_clock' ELSE 'late' END
        FROM d
        WHERE lower(event_type) = 'landing'
          AND (epoch_us(received_ts) - epoch_us(event_ts) > 172800000000
               OR epoch_us(event_ts) - epoch_us(received_ts) > 300000000)
        """
    ).fetchall()
    assert_same_rows(got, want)


def test_each_window_is_emitted_once_when_it_closes(spark, odd_inputs):
    scratch = tempfile.mkdtemp(prefix="closed-windows-")

    def closed():
        return spark.read.parquet(f"{scratch}/closed_windows").drop("batch_id")

    sj.stream_landing_counts_hourly(spark, odd_inputs["web_events"], scratch, max_files_per_trigger=1, max_batches=2)
    early = set(map(tuple, closed().collect()))
    final = sj.stream_landing_counts_hourly(spark, odd_inputs["web_events"], scratch, max_files_per_trigger=1)
    newest = spark.read.parquet(odd_inputs["web_events"]).agg(F.max("received_ts")).first()[0]
    want = final.where(F.col("window_start") <= F.lit(newest) - F.expr("interval 49 hours"))
    assert early and early < set(map(tuple, closed().collect()))
    assert_same_rows(closed(), [tuple(r) for r in want.collect()])
