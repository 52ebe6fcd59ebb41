"""Reading the corpus tables, and storing intermediate results where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelforge.sources.io import input_path, new_run_dir, write_table


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, table))


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the cluster's shared folder and return the stored table.

    The stored copy cuts the lineage: a lost executor costs the tasks that
    ran on it, not the steps before.
    """
    return write_table(df, f"{new_run_dir(df.sparkSession, 'llm')}/{name}")
