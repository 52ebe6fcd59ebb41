"""Stored tables in hash buckets of their key, of which a merge rewrites only those it touches.

A run stores the buckets it wrote, and a manifest that names, for every
bucket of the table, the run holding its rows.  Both become current with the
run's commit, together with the run's other tables.  Files are never changed
or deleted, so readers of an earlier version are not disturbed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelforge.sources.io import LayerStore

ROWS_PER_BUCKET = 1_000_000
BUCKET = "_bucket"


@dataclass(frozen=True)
class Bucket:
    """Where a bucket's rows are stored; ``run_id`` is None for a bucket without rows."""

    run_id: str | None = None
    n_rows: int = 0


class BucketedTable:
    """One version of a bucketed table; a merge returns the next version.

    The driver holds one manifest entry per bucket, never rows.
    """

    def __init__(self, store: LayerStore, name: str, key: str, schema: T.StructType, buckets: list[Bucket], rows_per_bucket: int = ROWS_PER_BUCKET):
        self.store = store
        self.name = name
        self.key = key
        self.schema = schema
        self.buckets = buckets
        self.rows_per_bucket = rows_per_bucket

    @classmethod
    def current(cls, store: LayerStore, name: str, key: str, schema: T.StructType, rows_per_bucket: int = ROWS_PER_BUCKET) -> BucketedTable | None:
        """The table of the store's last committed run; None before the first commit."""
        if store.latest_run() is None:
            return None
        manifest = store.read_current(f"{name}_manifest").orderBy("bucket").collect()
        return cls(store, name, key, schema, [Bucket(r["run_id"], r["n_rows"]) for r in manifest], rows_per_bucket)

    @classmethod
    def create(cls, run: LayerStore, name: str, key: str, rows: DataFrame, n_rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> BucketedTable:
        """Store ``rows``, about ``n_rows`` of them, as a new table in ``run``."""
        n_buckets = 1
        while n_buckets * rows_per_bucket < n_rows:
            n_buckets *= 2
        table = cls(run, name, key, rows.schema, [Bucket()] * n_buckets, rows_per_bucket)
        return table._replace(run, rows, range(n_buckets))

    def read(self, only: Iterable[int] | None = None) -> DataFrame:
        """All rows, or those of some buckets."""
        chosen = range(len(self.buckets)) if only is None else only
        paths = [f"{self._folder(self.store, self.buckets[b].run_id)}/{BUCKET}={b}" for b in chosen if self.buckets[b].run_id]
        if not paths:
            return self.store.spark.createDataFrame([], self.schema)
        return self.store.spark.read.schema(self.schema).parquet(*paths)

    def merge(self, run: LayerStore, changes: DataFrame, merged: Callable[[DataFrame, DataFrame], DataFrame]) -> BucketedTable:
        """Merge ``changes`` in and store the buckets that hold their keys in ``run``.

        ``merged(stored, changes)`` returns the new rows of those buckets; it
        must treat every key by itself.  ``changes`` is read twice.  A table
        that has outgrown its buckets is written anew with more of them.
        """
        n_rows = sum(b.n_rows for b in self.buckets)
        if n_rows > 2 * self.rows_per_bucket * len(self.buckets):
            return self.create(run, self.name, self.key, merged(self.read(), changes), n_rows, self.rows_per_bucket)
        touched = sorted(r[0] for r in changes.select(self._bucket()).distinct().collect())
        return self._replace(run, merged(self.read(touched), changes), touched)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(len(self.buckets))).cast("int").alias(BUCKET)

    def _folder(self, store: LayerStore, run_id: str) -> str:
        return store.path(f"{self.name}_buckets", run_id)

    def _replace(self, run: LayerStore, rows: DataFrame, touched: Iterable[int]) -> BucketedTable:
        """The version in which ``rows`` are all rows of the ``touched`` buckets."""
        folder = self._folder(run, run.run_id)
        # One writer per bucket, so that a bucket is one file.
        rows.select("*", self._bucket()).repartition(BUCKET).write.mode("errorifexists").partitionBy(BUCKET).parquet(folder)
        stored = run.spark.read.schema(T.StructType([*self.schema.fields, T.StructField(BUCKET, T.IntegerType())])).parquet(folder)
        counts = {r[BUCKET]: r["count"] for r in stored.groupBy(BUCKET).count().collect()}
        buckets = list(self.buckets)
        for b in touched:
            buckets[b] = Bucket(run.run_id, counts[b]) if b in counts else Bucket()
        manifest = [(i, b.run_id, b.n_rows) for i, b in enumerate(buckets)]
        run.write(f"{self.name}_manifest", run.spark.createDataFrame(manifest, "bucket int, run_id string, n_rows bigint").coalesce(1))
        return BucketedTable(run, self.name, self.key, self.schema, buckets, self.rows_per_bucket)
