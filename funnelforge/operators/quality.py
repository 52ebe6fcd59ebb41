"""Data quality of raw visitor records: row-level validation with a reason,
and a column-level profile."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelforge.functions.exprs import is_valid_flag_text, parse_date, parse_flag
from funnelforge.spec import DEFAULT_FUNNEL, FUNNEL_DATE_COLUMNS, FUNNEL_FLAG_COLUMNS, FUNNEL_RECORD_COLUMNS, FunnelSpec

# Text that stands for a missing step date.
MISSING_DATE_TEXT = ("n/a", "")

REASONS = ("bad_landing_date", "bad_flag", "bad_step_date", "broken_nesting", "date_before_landing")


def _present(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.col(c).isin(*MISSING_DATE_TEXT)


def quarantine_reasons(raw: DataFrame, spec: FunnelSpec = DEFAULT_FUNNEL) -> DataFrame:
    """Every raw row with ``reason``: the first validation rule it fails, else NULL.

    A narrow projection, so routing rows to silver or quarantine needs no
    shuffle: ``where(reason IS NULL)`` and its complement.
    """
    landing = spec.first.date
    bad_landing = parse_date(landing).isNull()
    bad_flag = F.lit(False)
    for c in FUNNEL_FLAG_COLUMNS:
        bad_flag = bad_flag | (F.col(c).isNotNull() & ~F.coalesce(is_valid_flag_text(c), F.lit(False)))
    bad_step = F.lit(False)
    for s in spec.steps[1:]:
        bad_step = bad_step | (_present(s.date) & parse_date(s.date).isNull())
    broken = F.lit(False)
    for prev, step in zip(spec.steps[1:], spec.steps[2:]):
        broken = broken | (
            F.coalesce(parse_flag(step.flag), F.lit(False)) & ~F.coalesce(parse_flag(prev.flag), F.lit(False))
        )
    before = F.lit(False)
    for s in spec.steps[1:]:
        before = before | F.coalesce(parse_date(s.date) < parse_date(landing), F.lit(False))
    reason = (
        F.when(bad_landing, F.lit(REASONS[0]))
        .when(bad_flag, F.lit(REASONS[1]))
        .when(bad_step, F.lit(REASONS[2]))
        .when(broken, F.lit(REASONS[3]))
        .when(before, F.lit(REASONS[4]))
    )
    return raw.withColumn("reason", reason)


def split_valid(raw: DataFrame, spec: FunnelSpec = DEFAULT_FUNNEL) -> tuple[DataFrame, DataFrame]:
    """(valid raw rows, quarantined rows with their reason)."""
    checked = quarantine_reasons(raw, spec)
    return checked.where(F.col("reason").isNull()).drop("reason"), checked.where(F.col("reason").isNotNull())


def reason_counts(quarantined: DataFrame) -> DataFrame:
    return quarantined.groupBy("reason").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))


def column_profile(raw: DataFrame, columns=FUNNEL_RECORD_COLUMNS) -> DataFrame:
    """Per column: rows, NULLs, blanks, unparseable values and exact distinct non-NULL values.

    The record is unpivoted to (column, value) and counted per distinct pair
    with a partial aggregation, so the exchange carries distinct values
    only; a second small aggregation folds the pairs into one row per column.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
    long = raw.select(pairs.alias("p")).select("p.column_name", "p.value")
    distinct = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    blank = F.col("value").isNotNull() & F.col("value").rlike(r"^\s*$")
    filled = F.col("value").isNotNull() & ~blank
    date_bad = F.col("column_name").isin(*FUNNEL_DATE_COLUMNS) & filled & parse_date("value").isNull()
    flag_bad = F.col("column_name").isin(*FUNNEL_FLAG_COLUMNS) & filled & ~is_valid_flag_text("value")
    return distinct.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("n_null"),
        F.sum(F.when(blank, F.col("n")).otherwise(0)).cast("bigint").alias("n_empty"),
        F.sum(F.when(date_bad | flag_bad, F.col("n")).otherwise(0)).cast("bigint").alias("n_invalid"),
        F.count("value").cast("bigint").alias("n_distinct"),
    )
