"""Readers, writers and the layer store.

Inputs are read with declared schemas, so a scan never infers types and
Catalyst can prune columns and push filters into the Parquet reader.
Stored layers live under one root folder; every build writes a fresh run
folder and publishes it with a commit marker only after all its tables are
complete, so a failed build never hides the last complete one.
"""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelforge.spec import (
    AB_TEXT_SCHEMA,
    CHARGE_SCHEMA,
    EXPOSURE_SCHEMA,
    FUNNEL_TEXT_SCHEMA,
    FUNNEL_UPDATE_SCHEMA,
    WEB_EVENT_SCHEMA,
)

log = logging.getLogger("funnelforge")

CHECKPOINT_CONF = "spark.checkpoint.dir"
STORE_CONF = "spark.funnelforge.store.dir"


def utc_stamp() -> str:
    """The load stamp of a run: current UTC time as 'YYYY-MM-DDTHH:MM:SS'."""
    return datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage (HDFS, S3, ...).  Only
    a local-mode session without the setting gets a fresh local folder,
    because there every task runs on this machine.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder on shared storage")
    local = tempfile.mkdtemp(prefix="funnelforge-")
    spark.conf.set(CHECKPOINT_CONF, local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    run_id = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:12]
    return f"{shared_dir(spark)}/funnelforge/{job}/{run_id}"


def job_dir(spark: SparkSession, job: str) -> str:
    """The folder where ``job`` keeps its tables and stream checkpoints.

    With ``spark.funnelforge.store.dir`` set, it is the same for every run:
    batch jobs add a run and make it the current one, and streams go on where
    they stopped.  Without the setting every run starts in a fresh folder.
    """
    root = spark.conf.get(STORE_CONF, None)
    return f"{root.rstrip('/')}/{job}" if root else new_run_dir(spark, job)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


# ---------------------------------------------------------------------------
# Sources
# ---------------------------------------------------------------------------


def _read(spark: SparkSession, path: str, schema: T.StructType, fmt: str) -> DataFrame:
    if fmt == "parquet":
        # The declared schema fixes the column types; extra columns are ignored.
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return read_csv(spark, path, schema)
    raise ValueError(f"unsupported format {fmt!r}")


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a CSV with a header line.

    With a schema, header names are checked against it (``enforceSchema``
    off), so a file with reordered columns is not silently misread.
    Without one, types are inferred, which costs an extra pass.
    """
    reader = spark.read.option("header", True).option("mode", "FAILFAST")
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.option("enforceSchema", False).schema(schema).csv(path)


def read_funnel_records(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw visitor records: the 17 text columns in file order."""
    return _read(spark, path, FUNNEL_TEXT_SCHEMA, fmt)


def read_funnel_updates(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Later partner extracts: the 17 text columns plus ``extracted_at``."""
    return _read(spark, path, FUNNEL_UPDATE_SCHEMA, fmt)


def read_enrolments(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw experiment enrolments: visitor_id, test_name, variant, converted (text)."""
    return _read(spark, path, AB_TEXT_SCHEMA, fmt)


def read_web_events(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw click-stream events as delivered by the collector."""
    return _read(spark, path, WEB_EVENT_SCHEMA, fmt)


def read_exposures(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Every time a visitor was served an arm of an experiment."""
    return _read(spark, path, EXPOSURE_SCHEMA, fmt)


def read_charges(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Amounts that the billing system booked for payments."""
    return _read(spark, path, CHARGE_SCHEMA, fmt)


def input_path(data_dir: str, table: str) -> str:
    """Path of a named input table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


# ---------------------------------------------------------------------------
# Sinks
# ---------------------------------------------------------------------------


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path``; return the stored table.

    The path must not exist: tables are replaced by publishing a new run
    folder (see :class:`LayerStore`), never by deleting earlier files.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def export_csv(df: DataFrame, path: str, order_by: list | None = None) -> int:
    """Write a small report as one CSV file with a header at ``path``; return its data row count.

    Only for bounded report tables: the rows are brought into one task so
    that the file keeps the report's order.  Spark writes a folder with one
    part file; the part file is then moved to ``path`` itself with the
    Hadoop FileSystem API (a rename on HDFS and local disks), and the
    staging folder, created by this call, is removed.  Builds export into a
    fresh folder per run, so the newest run's files are the current ones.
    """
    out = df.coalesce(1)
    if order_by:
        out = df.repartition(1).sortWithinPartitions(*order_by)
    staging = f"{path}.parts-{uuid.uuid4().hex[:8]}"
    out.write.mode("errorifexists").option("header", True).option("nullValue", "").csv(staging)
    spark = df.sparkSession
    target = _single_file(spark, staging, path)
    return spark.read.option("header", True).schema(df.schema).csv(target).count()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is anything at ``path``, asked of the storage that holds it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path_exists(spark, path) and target.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(target).isFile()


def _single_file(spark: SparkSession, staging: str, path: str) -> str:
    """Move the one part file of ``staging`` to ``path``; return the path to read back."""
    jvm = getattr(spark, "_jvm", None)
    if jvm is None:  # a remote session without a JVM gateway keeps the folder
        return staging
    hadoop_path = jvm.org.apache.hadoop.fs.Path
    conf = spark._jsc.hadoopConfiguration()
    src_dir = hadoop_path(staging)
    fs = src_dir.getFileSystem(conf)
    parts = [st.getPath() for st in fs.listStatus(src_dir) if st.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        return staging
    dest = hadoop_path(path)
    # An existing file is never removed: exports go to fresh folders, and a
    # taken name keeps the staging folder instead.
    if fs.exists(dest) or not fs.rename(parts[0], dest):
        return staging
    fs.delete(src_dir, True)
    return path


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table: (table_name, n_rows), all counted in one job."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class LayerStore:
    """Stored bronze, silver and gold tables under one root folder.

    Each build writes into ``runs/<run_id>/`` and publishes itself by
    writing ``commits/<run_id>`` last.  Readers of the store see the newest
    committed run, so a rerun replaces every table and an interrupted run
    leaves the previous complete build readable.
    """

    def __init__(self, spark: SparkSession, root: str, run_id: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_id = run_id or (
            datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
        )

    def path(self, name: str, run_id: str | None = None) -> str:
        return f"{self.root}/runs/{run_id or self.run_id}/{name}"

    def write(self, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        stored = write_table(df, self.path(name), partition_by)
        log.info("stored %s for run %s", name, self.run_id)
        return stored

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def commit(self) -> None:
        marker = self.spark.createDataFrame([(self.run_id, utc_stamp())], "run_id string, committed_at string")
        marker.coalesce(1).write.mode("errorifexists").json(f"{self.root}/commits/{self.run_id}")

    def committed_runs(self) -> list[str]:
        """Ids of all committed runs, oldest first."""
        reader = self.spark.read.option("recursiveFileLookup", "true").schema("run_id string, committed_at string")
        try:
            commits = reader.json(f"{self.root}/commits/*").select("run_id").collect()
        except AnalysisException as e:
            if e.getCondition() == "PATH_NOT_FOUND":  # no commit folder yet
                return []
            raise
        return sorted(r["run_id"] for r in commits)

    def latest_run(self) -> str | None:
        """Newest committed run id, or None before the first commit."""
        return max(self.committed_runs(), default=None)

    def read_current(self, name: str) -> DataFrame:
        run = self.latest_run()
        if run is None:
            raise FileNotFoundError(f"no committed build under {self.root}")
        return self.spark.read.parquet(self.path(name, run))


@contextmanager
def published_run(spark: SparkSession, job: str) -> Iterator[LayerStore]:
    """A new run of ``job`` whose tables replace those of the last run when the block ends.

    If the block fails, the last run stays the current one.
    """
    store = LayerStore(spark, job_dir(spark, job))
    yield store
    store.commit()
