"""Tables in hash buckets. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from funnelforge.operators.silver import current_columns, silver_upsert
from funnelforge.plans.stored_silver import merge_into_silver, stored_silver
from funnelforge.sources.buckets import BucketedTable
from funnelforge.sources.io import LayerStore
from funnelforge.spec import FUNNEL_TEXT_SCHEMA, FUNNEL_UPDATE_SCHEMA


def record(event, visitor, paid="false"):
    return (event, visitor, "p1", "direct", "GB", "mobile", "2025-01-01", "true", "true", "2025-01-02", "true", "2025-01-05", paid, None, "true", "true", paid)


def rows(df):
    return sorted(map(str, df.collect()))


def merged(spark, root, silver, updates):
    run = LayerStore(spark, root)
    after = merge_into_silver(silver, run, updates)
    run.commit()
    return after


def test_a_merge_rewrites_only_the_buckets_it_touches(spark):
    root = tempfile.mkdtemp(prefix="buckets-")
    raw = spark.createDataFrame([*(record(f"E{i}", f"v{i}") for i in range(60)), record("E60", None)], FUNNEL_TEXT_SCHEMA)
    before = stored_silver(spark, root, raw, rows_per_bucket=4)
    assert len(before.buckets) == 16
    extracts = [(*record("E3", "v3", "true"), dt.datetime(2025, 2, 1)), (*record("E99", "new"), dt.datetime(2025, 2, 2))]
    updates = spark.createDataFrame(extracts, FUNNEL_UPDATE_SCHEMA)
    after = merged(spark, root, before, updates)
    changed = [i for i, (a, b) in enumerate(zip(before.buckets, after.buckets)) if a.run_id != b.run_id]
    assert 1 <= len(changed) <= 2
    files = lambda table: {r[0] for r in table.read().select(F.input_file_name()).distinct().collect()}
    assert len(files(before) - files(after)) <= len(changed) and len(files(before) & files(after)) >= 10
    assert rows(current_columns(after.read())) == rows(silver_upsert(raw, updates))
    # The earlier version stays readable, and the store gives the later one.
    assert before.read().count() == 61 and after.read().count() == 62
    assert rows(stored_silver(spark, root, raw, rows_per_bucket=4).read()) == rows(after.read())


def test_replayed_and_reversed_extracts_give_the_same_silver(spark, odd):
    raw = spark.read.schema(FUNNEL_TEXT_SCHEMA).parquet(f"{odd}/funnel_events.parquet")
    updates = spark.read.schema(FUNNEL_UPDATE_SCHEMA).parquet(f"{odd}/funnel_updates.parquet")
    middle = F.col("extracted_at") < F.lit(updates.agg(F.percentile_approx("extracted_at", 0.5)).first()[0])
    early, late = updates.where(middle), updates.where(~F.coalesce(middle, F.lit(False)))
    want = rows(silver_upsert(raw, updates))
    for parts in ([early, late, late], [late, early]):
        root = tempfile.mkdtemp(prefix="buckets-")
        silver = stored_silver(spark, root, raw, rows_per_bucket=100)
        for part in parts:
            silver = merged(spark, root, silver, part)
        assert rows(current_columns(silver.read())) == want


def test_a_run_that_is_not_committed_changes_nothing(spark):
    root = tempfile.mkdtemp(prefix="buckets-")
    raw = spark.createDataFrame([record("E1", "a")], FUNNEL_TEXT_SCHEMA)
    silver = stored_silver(spark, root, raw)
    merge_into_silver(silver, LayerStore(spark, root), spark.createDataFrame([(*record("E2", "b"), dt.datetime(2025, 2, 1))], FUNNEL_UPDATE_SCHEMA))
    assert stored_silver(spark, root, raw).read().count() == 1


def test_empty_tables_grow_into_more_buckets(spark):
    root = tempfile.mkdtemp(prefix="buckets-")
    numbers = lambda lo, hi: spark.range(lo, hi).withColumn("x", F.lit("a"))
    add = lambda stored, new: stored.unionByName(new)
    run = LayerStore(spark, root)
    table = BucketedTable.create(run, "t", "id", numbers(0, 0), 0, rows_per_bucket=10)
    run.commit()
    sizes = []
    for lo, hi in ((0, 0), (0, 50), (50, 52), (52, 53)):
        run = LayerStore(spark, root)
        table = table.merge(run, numbers(lo, hi), add)
        run.commit()
        sizes.append(len(table.buckets))
    assert sizes == [1, 1, 8, 8]
    current = BucketedTable.current(LayerStore(spark, root), "t", "id", table.schema)
    assert sorted(r["id"] for r in current.read().collect()) == list(range(53))
    assert sum(b.n_rows for b in current.buckets) == 53
