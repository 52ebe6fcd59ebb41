"""Partitioned storage of silver by partner and landing month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTITION_COLUMNS = ("partner_id", "landing_year", "landing_month")

# Folder names cannot tell an empty partner from a missing one; this column does.
BLANK_PARTNER = "partner_is_blank"


def with_landing_partitions(silver: DataFrame) -> DataFrame:
    return silver.withColumn("landing_year", F.year("landing_date")).withColumn(
        "landing_month", F.month("landing_date")
    )


def write_partitioned_silver(silver: DataFrame, path: str, num_partitions: int | None = None) -> None:
    """Write silver to a new ``path``, partitioned by partner, landing year and landing month.

    Rows are range-partitioned on the partition columns plus the visitor id
    first: a partner with half the traffic is split over many tasks by the
    visitor id, yet each task writes only a few partition folders, so files
    stay large and few.
    """
    spark = silver.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    marked = with_landing_partitions(silver).withColumn(BLANK_PARTNER, F.col("partner_id").eqNullSafe(F.lit("")))
    laid_out = marked.repartitionByRange(n, *PARTITION_COLUMNS, "visitor_id")
    laid_out.write.mode("errorifexists").partitionBy(*PARTITION_COLUMNS).parquet(path)


def read_partitioned_silver(spark: SparkSession, path: str, silver_schema: T.StructType) -> DataFrame:
    """Read partitioned silver back with declared types, so partition values are never re-inferred.

    Rows with an empty partner are read apart from the others, so a filter on
    the partner still opens only that partner's folders.
    """
    fields = [f for f in silver_schema.fields if f.name not in PARTITION_COLUMNS]
    schema = T.StructType(
        fields
        + [
            T.StructField(BLANK_PARTNER, T.BooleanType()),
            T.StructField("partner_id", T.StringType()),
            T.StructField("landing_year", T.IntegerType()),
            T.StructField("landing_month", T.IntegerType()),
        ]
    )
    stored = spark.read.schema(schema).parquet(path)
    blank = stored.where(F.col("partner_id").isNull() & F.col(BLANK_PARTNER)).withColumn("partner_id", F.lit(""))
    return stored.where(~F.col(BLANK_PARTNER)).unionByName(blank).drop(BLANK_PARTNER)
