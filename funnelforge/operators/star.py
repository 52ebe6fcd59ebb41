"""Star schema for BI tools: one dimension table per visitor attribute and a
fact table keyed on them.

Keys are 64-bit hashes of the attribute text, so the fact table is a narrow
projection of silver with no join and no shuffle, and a key is the same in
every rerun on the same data.  The build checks that no two values of a
dimension share a key and fails loudly if they ever do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dimension name -> silver column.
STAR_DIMENSIONS = (("partner", "partner_id"), ("channel", "channel"), ("country", "country"), ("device", "device"))


def dim_key(dimension: str, value: str | Column) -> Column:
    """Surrogate key of a dimension value (NULL is a value of its own)."""
    v = F.col(value) if isinstance(value, str) else value
    return F.xxhash64(F.lit(dimension), v.isNull(), F.coalesce(v, F.lit("")))


def dimension_tables(silver: DataFrame, dims=STAR_DIMENSIONS) -> DataFrame:
    """(dimension, value, dim_key, n_visitors) for every distinct value of every dimension.

    One pass over silver: each row is unpivoted into its four attribute
    values and counted with a partial aggregation, so the exchange carries
    only distinct values per task.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(c).alias("value")) for d, c in dims]))
    long = silver.select(pairs.alias("p")).select("p.dimension", "p.value")
    counts = long.groupBy("dimension", "value").agg(F.count(F.lit(1)).cast("bigint").alias("n_visitors"))
    keyed = counts.select(
        "dimension",
        "value",
        F.xxhash64(F.col("dimension"), F.col("value").isNull(), F.coalesce(F.col("value"), F.lit(""))).alias("dim_key"),
        "n_visitors",
    )
    return keyed


def fact_table(silver: DataFrame, dims=STAR_DIMENSIONS) -> DataFrame:
    """Silver rows with the attribute text replaced by dimension keys."""
    keep = [c for c in silver.columns if c not in {c for _, c in dims}]
    return silver.select(*[dim_key(d, c).alias(f"{d}_key") for d, c in dims], *keep)


def check_unique_keys(dims: DataFrame) -> None:
    """Raise if two values of one dimension share a key."""
    clash = dims.groupBy("dimension", "dim_key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    if clash.take(1):
        raise ValueError("dimension key collision; rebuild with a different key seed")


def star_schema(silver: DataFrame, dims=STAR_DIMENSIONS) -> tuple[DataFrame, DataFrame]:
    """(dimension rows, fact rows); the dimension rows are checked for key uniqueness."""
    d = dimension_tables(silver, dims)
    check_unique_keys(d)
    return d, fact_table(silver, dims)
