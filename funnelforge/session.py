"""Spark settings for running the jobs on large inputs.

Most of what the jobs need is Spark's default behaviour; these settings
make the rest explicit: adaptive execution (it coalesces small shuffle
partitions, splits skewed join partitions and picks broadcast joins from
runtime sizes), a shuffle partition count sized from the input, scan
splits of a fixed size, and the UTC session time zone the reports use.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

TARGET_PARTITION_BYTES = 128 * 1024 * 1024


def large_input_conf(input_bytes: int, cores: int) -> dict[str, str]:
    """Settings for a run over ``input_bytes`` of raw data on ``cores`` executor cores.

    The initial shuffle partition count aims at about 128 MB of input per
    partition and never fewer than three waves of tasks; AQE then merges partitions that turn out small.
    """
    shuffle_partitions = max(3 * cores, -(-input_bytes // TARGET_PARTITION_BYTES))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }


def apply_conf(spark: SparkSession, conf: dict[str, str]) -> SparkSession:
    """Set runtime SQL settings on an existing session (state-store settings apply to new streams)."""
    for key, value in conf.items():
        spark.conf.set(key, value)
    return spark
