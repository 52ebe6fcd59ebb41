"""Building blocks for exactly-once streaming jobs.

Every job runs as a Structured Streaming query whose checkpoint records
which input files each micro-batch read.  A batch writes only into its own
``batch_id=N`` partitions with dynamic partition overwrite, so replaying a
batch after a failure rewrites exactly the same partitions and nothing is
appended twice.  Tables are append-only.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelforge.sources.io import is_file, path_exists

# A backlog is worked off in batches of about this much input.
MAX_BATCH_BYTES = 64 << 30


def read_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """File stream over a table folder, or over one Parquet file given by its path."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
    if is_file(spark, path):
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run_until_caught_up(
    stream: DataFrame, handler, checkpoint: str, max_batches: int | None = None, output_mode: str = "append"
) -> None:
    """Process every available input with ``handler(batch_df, batch_id)``, then stop.

    A handler should read its batch once, and keep what it needs again.

    ``max_batches`` stops early (after that many batches of this run), which
    is how tests interrupt a job and restart it from its checkpoint.
    """
    seen = {"n": 0}

    def guarded(df: DataFrame, batch_id: int) -> None:
        handler(df, batch_id)
        seen["n"] += 1

    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(guarded)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    if max_batches is None:
        query.awaitTermination()
        return
    while query.isActive and seen["n"] < max_batches:
        query.awaitTermination(0.2)
    query.stop()


class BatchTable:
    """Append-only Parquet table written one micro-batch at a time."""

    def __init__(self, spark: SparkSession, path: str, partition_by: tuple[str, ...] = ()):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = partition_by

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write this batch's rows; a replay of the same batch replaces only its own partitions."""
        out = df.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
        if self.partition_by:
            # One writer task per partition value of this batch: one file per
            # folder instead of one per task and folder.
            out = out.repartition(*self.partition_by)
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*self.partition_by, "batch_id")
            .parquet(self.path)
        )

    def exists(self) -> bool:
        """Whether a batch has been written; storage errors are raised, never taken for an empty table."""
        if not path_exists(self.spark, self.path):
            return False
        try:
            self.spark.read.parquet(self.path).schema
        except AnalysisException as e:
            if e.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return False
            raise
        return True

    def read(self, before_batch: int | None = None) -> DataFrame | None:
        """All stored rows, or only those of batches before ``before_batch``; None if empty."""
        if not self.exists():
            return None
        df = self.spark.read.parquet(self.path)
        if before_batch is not None:
            df = df.where(F.col("batch_id") < F.lit(int(before_batch)))
        return df
