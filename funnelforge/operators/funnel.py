"""Funnel aggregates over silver rows: waterfalls, drop-off, timing and trends.

Every operator is a grouped aggregation on a handful of low-cardinality
keys.  Spark runs them as a partial aggregation in each scan task, one
small exchange of per-task partial states and a final aggregation, so a
hot key (one partner with half the traffic) costs no more than any other.
Exact medians use ``median``, whose state is a value -> count map; day
gaps take few distinct values, so that state stays small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelforge.functions.exprs import count_true, count_true_or_zero, pct, pct_even, rnd, trimmed_or_null
from funnelforge.spec import DEFAULT_FUNNEL, FunnelSpec

Keys = Sequence[str]


# ---------------------------------------------------------------------------
# Waterfall
# ---------------------------------------------------------------------------


def stage_counts(silver: DataFrame, by: Keys, spec: FunnelSpec = DEFAULT_FUNNEL) -> DataFrame:
    """Rows per group and the number of true flags of each later step.

    A step count is NULL when every flag of the group is NULL (SQL SUM).
    """
    aggs = [F.count(F.lit(1)).cast("bigint").alias(spec.first.count_name)]
    aggs += [count_true(s.flag).alias(s.count_name) for s in spec.steps[1:]]
    return silver.groupBy(*by).agg(*aggs)


def step_rate_columns(spec: FunnelSpec = DEFAULT_FUNNEL) -> list[Column]:
    """Each step as a percentage of the one before, and the last step of the first; 2 dp."""
    cols = [
        pct(spec.steps[i + 1].count_name, spec.steps[i].count_name, 2).alias(t.rate)
        for i, t in enumerate(spec.transitions)
    ]
    cols.append(pct(spec.last.count_name, spec.first.count_name, 2).alias(spec.overall_rate))
    return cols


def funnel_overview(silver: DataFrame, by: Keys = ("channel", "partner_id"), spec: FunnelSpec = DEFAULT_FUNNEL) -> DataFrame:
    """Funnel waterfall per group: step counts and step conversion rates."""
    counts = stage_counts(silver, by, spec)
    return counts.select(*by, *[s.count_name for s in spec.steps], *step_rate_columns(spec))


def select_segments(df: DataFrame, dim: str, values: Sequence[str]) -> DataFrame:
    """Rows whose ``dim`` is one of ``values`` (the filter reaches the Parquet scan)."""
    return df.where(F.col(dim).isin(*values))


def order_overview(overview: DataFrame, by: Keys = ("channel", "partner_id"), spec: FunnelSpec = DEFAULT_FUNNEL) -> DataFrame:
    """Stored order of a waterfall: best overall rate first, then the keys."""
    return overview.orderBy(F.col(spec.overall_rate).desc_nulls_last(), *[F.col(k).asc_nulls_last() for k in by])


def normalise_dimensions(silver: DataFrame, lower: Keys = ("channel",), trim: Keys = ("partner_id",)) -> DataFrame:
    """Fold spelling variants of dimension text: trim, optionally lower-case, empty to NULL."""
    out = silver
    for c in lower:
        out = out.withColumn(c, F.lower(trimmed_or_null(c)))
    for c in trim:
        if c not in lower:
            out = out.withColumn(c, trimmed_or_null(c))
    return out


# ---------------------------------------------------------------------------
# Drop-off
# ---------------------------------------------------------------------------


def dropoff_analysis(
    silver: DataFrame,
    by: Keys = ("channel", "device"),
    spec: FunnelSpec = DEFAULT_FUNNEL,
    slice_rate: str = "after_filter",
) -> DataFrame:
    """Visitors lost per exit and slice, their share of the exit, and a slice conversion rate.

    ``slice_rate='after_filter'`` computes the rate over the dropped rows
    only, the stored report's definition (0.0 unless the flags are NULL).
    ``slice_rate='whole_slice'`` computes the slice's real visit-to-paid rate
    over all of its rows, in the same single aggregation: every row of the
    slice is scanned once and the drop-off counts are conditional counts.
    """
    paid = spec.last.flag
    exits = [t.name for t in spec.transitions]
    if slice_rate == "after_filter":
        grouped = (
            silver.where(F.col("dropped_at").isNotNull())
            .groupBy("dropped_at", *by)
            .agg(
                F.count(F.lit(1)).cast("bigint").alias("visitors_dropped"),
                pct(count_true(paid), F.count(F.lit(1)), 2).alias("slice_conversion_rate"),
            )
        )
    elif slice_rate == "whole_slice":
        # One pass per slice: the exit counts become a small array, exploded
        # after aggregation, so no join back to the slice totals is needed.
        per_slice = silver.groupBy(*by).agg(
            pct(count_true(paid), F.count(F.lit(1)), 2).alias("slice_conversion_rate"),
            *[F.count_if(F.col("dropped_at") == F.lit(e)).cast("bigint").alias(f"_n{i}") for i, e in enumerate(exits)],
        )
        exploded = per_slice.select(
            *by,
            "slice_conversion_rate",
            F.explode(
                F.array(*[F.struct(F.lit(e).alias("dropped_at"), F.col(f"_n{i}").alias("n")) for i, e in enumerate(exits)])
            ).alias("x"),
        )
        grouped = exploded.where(F.col("x.n") > 0).select(
            F.col("x.dropped_at").alias("dropped_at"),
            *by,
            F.col("x.n").alias("visitors_dropped"),
            "slice_conversion_rate",
        )
    else:
        raise ValueError("slice_rate must be 'after_filter' or 'whole_slice'")
    exit_totals = grouped.groupBy("dropped_at").agg(F.sum("visitors_dropped").alias("_exit_total"))  # one row per exit
    return grouped.join(F.broadcast(exit_totals), "dropped_at").select(
        "dropped_at",
        *by,
        "visitors_dropped",
        pct("visitors_dropped", "_exit_total", 2).alias("pct_of_stage_dropoffs"),
        "slice_conversion_rate",
    )


def order_dropoff(dropoff: DataFrame, by: Keys = ("channel", "device")) -> DataFrame:
    return dropoff.orderBy(
        F.col("visitors_dropped").desc(), F.col("dropped_at").asc_nulls_last(), *[F.col(k).asc_nulls_last() for k in by]
    )


# ---------------------------------------------------------------------------
# Time to convert
# ---------------------------------------------------------------------------


def journey_days(spec: FunnelSpec = DEFAULT_FUNNEL) -> Column:
    """Sum of all step gaps for visitors who reached the last step; NULL otherwise."""
    total = None
    for t in spec.transitions:
        total = F.col(t.gap) if total is None else total + F.col(t.gap)
    return F.when(F.col(spec.last.flag), total)


def time_to_convert(silver: DataFrame, by: Keys = ("channel",), spec: FunnelSpec = DEFAULT_FUNNEL) -> DataFrame:
    """Mean and exact median of each step gap (1 dp), and the mean full journey of payers."""
    aggs = [F.count(F.lit(1)).cast("bigint").alias("total_visitors")]
    for t in spec.transitions:
        aggs.append(rnd(F.avg(t.gap), 1).alias(f"avg_days_{t.gap_key}"))
        aggs.append(rnd(F.median(t.gap), 1).alias(f"med_days_{t.gap_key}"))
    aggs.append(rnd(F.avg(journey_days(spec)), 1).alias("avg_days_full_journey"))
    return silver.groupBy(*by).agg(*aggs)


def order_time_to_convert(times: DataFrame, by: Keys = ("channel",)) -> DataFrame:
    return times.orderBy(F.col("avg_days_full_journey").asc_nulls_last(), *[F.col(k).asc_nulls_last() for k in by])


def approx_gap_percentiles(
    silver: DataFrame,
    gap: str = "time_to_paid_days",
    by: Keys = ("channel",),
    quantiles: Sequence[float] = (0.5, 0.9, 0.99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate percentiles of a day gap per group, with the exact count.

    ``percentile_approx`` keeps a bounded sketch per group, merged across
    tasks; its rank error is at most n / ``accuracy``.
    """
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    q = silver.where(F.col(gap).isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_gaps"),
        F.percentile_approx(gap, list(quantiles), accuracy).alias("_q"),
    )
    return q.select(*by, "n_gaps", *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(names)])


# ---------------------------------------------------------------------------
# Segments, cohorts and trends
# ---------------------------------------------------------------------------


def segment_conversion(silver: DataFrame, by: Keys = ("partner_id", "country"), spec: FunnelSpec = DEFAULT_FUNNEL) -> DataFrame:
    """Pooled visit-to-paid rate per slice; ``paid`` is NULL when every flag of the slice is NULL."""
    return silver.groupBy(*by).agg(
        F.count(F.lit(1)).cast("bigint").alias("visitors"),
        count_true(spec.last.flag).alias("paid"),
    ).select(*by, "visitors", "paid", pct("paid", "visitors", 2).alias("conv_rate"))


def funnel_stage_distribution(silver: DataFrame, by: Keys = ("partner_id",)) -> DataFrame:
    """Visitors per deepest stage within each group, and the stage's share of the group."""
    counts = silver.groupBy(*by, "funnel_stage").agg(F.count(F.lit(1)).cast("bigint").alias("n_visitors"))
    total = F.sum("n_visitors").over(Window.partitionBy(*by))
    return counts.select(*by, "funnel_stage", "n_visitors", pct("n_visitors", total, 2).alias("share_pct"))


def monthly_cohort_funnel(silver: DataFrame, by: Keys = ("channel",), spec: FunnelSpec = DEFAULT_FUNNEL) -> DataFrame:
    """Waterfall counts and overall conversion per landing-month cohort and group."""
    cohort = silver.withColumn("cohort_month", F.trunc(spec.first.date, "month"))
    names = ["visitors", "signups", "trials", "paid"]
    counts = stage_counts(cohort, ("cohort_month", *by), spec)
    return counts.select(
        "cohort_month",
        *by,
        *[F.col(s.count_name).alias(n) for s, n in zip(spec.steps, names)],
        pct(spec.last.count_name, spec.first.count_name, 2).alias(spec.overall_rate),
    )


def daily_funnel_trend(silver: DataFrame, spec: FunnelSpec = DEFAULT_FUNNEL, days: int = 7) -> DataFrame:
    """Landings and payers per landing day with a trailing calendar-window conversion rate.

    The window runs over one row per day (already aggregated), so its single
    ordered partition holds at most a few thousand rows however large the
    input is.
    """
    daily = (
        silver.where(F.col(spec.first.date).isNotNull())
        .groupBy(F.col(spec.first.date).alias("landing_date"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("visitors"),
            count_true_or_zero(spec.last.flag).alias("paid"),
        )
    )
    trailing = Window.orderBy(F.unix_date("landing_date")).rangeBetween(-(days - 1), 0)
    return daily.select(
        "landing_date",
        "visitors",
        "paid",
        pct("paid", "visitors", 2).alias("conv_rate"),
        pct(F.sum("paid").over(trailing), F.sum("visitors").over(trailing), 2).alias(f"conv_rate_{days}d"),
    )


def partner_scorecard(silver: DataFrame, by: str = "partner_id", spec: FunnelSpec = DEFAULT_FUNNEL) -> DataFrame:
    """Traffic, payers, conversion, median full journey and conversion rank per partner."""
    card = silver.groupBy(by).agg(
        F.count(F.lit(1)).cast("bigint").alias("visitors"),
        count_true_or_zero(spec.last.flag).alias("paid"),
        rnd(F.median(journey_days(spec)), 1).alias("med_journey_days"),
    ).withColumn("conv_rate", pct("paid", "visitors", 2))
    # rank() gives 1 + the number of strictly higher rates, ties sharing a rank;
    # the window runs over one row per partner.
    rank = F.rank().over(Window.orderBy(F.col("conv_rate").desc_nulls_last())).cast("int")
    return card.select(by, "visitors", "paid", "conv_rate", "med_journey_days", rank.alias("conv_rank"))


def signup_uplift_what_if(overview: DataFrame, uplift_pp: float = 5.0, by: str = "channel") -> DataFrame:
    """Extra signups and payers per channel if visit-to-signup rose by ``uplift_pp`` points."""
    sums = overview.groupBy(by).agg(
        F.sum("total_visitors").cast("bigint").alias("visitors"),
        F.sum("total_signups").cast("bigint").alias("signups"),
        F.sum("total_trials").cast("bigint").alias("trials"),
        F.sum("total_paid").cast("bigint").alias("paid"),
    )
    extra_signups = F.col("visitors").cast("double") * F.lit(float(uplift_pp)) / F.lit(100.0)
    trial_rate = F.try_divide(F.col("trials").cast("double"), F.col("signups"))
    paid_rate = F.try_divide(F.col("paid").cast("double"), F.col("trials"))
    return sums.select(
        by,
        "visitors",
        "signups",
        extra_signups.alias("extra_signups"),
        (extra_signups * trial_rate * paid_rate).alias("extra_paid"),
    )


# ---------------------------------------------------------------------------
# Cross-checks with half-to-even rounding
# ---------------------------------------------------------------------------


def channel_summary(typed: DataFrame, by: str = "channel", spec: FunnelSpec = DEFAULT_FUNNEL) -> DataFrame:
    """Per channel (NULL channel dropped): counts, step rates (1 dp) and overall rate (2 dp), half to even."""
    s = spec.steps
    counts = (
        typed.where(F.col(by).isNotNull())
        .groupBy(by)
        .agg(
            F.count(s[0].flag).cast("bigint").alias("visitors"),
            count_true_or_zero(s[1].flag).alias("signups"),
            count_true_or_zero(s[2].flag).alias("trials"),
            count_true_or_zero(s[3].flag).alias("paid"),
        )
    )
    return counts.select(
        by,
        "visitors",
        "signups",
        "trials",
        "paid",
        pct_even("signups", "visitors", 1).alias("visit_to_signup"),
        pct_even("trials", "signups", 1).alias("signup_to_trial"),
        pct_even("paid", "trials", 1).alias("trial_to_paid"),
        pct_even("paid", "visitors", 2).alias("overall_conv"),
    )


def funnel_totals(typed: DataFrame, spec: FunnelSpec = DEFAULT_FUNNEL) -> DataFrame:
    """Whole-input counts with signup and trial rates (1 dp) and the paid rate (2 dp), half to even."""
    s = spec.steps
    counts = typed.agg(
        F.count(s[0].flag).cast("bigint").alias("visitors"),
        count_true_or_zero(s[1].flag).alias("signups"),
        count_true_or_zero(s[2].flag).alias("trials"),
        count_true_or_zero(s[3].flag).alias("paid"),
    )
    return counts.select(
        "visitors",
        "signups",
        "trials",
        "paid",
        pct_even("signups", "visitors", 1).alias("signup_rate"),
        pct_even("trials", "signups", 1).alias("trial_rate"),
        pct_even("paid", "visitors", 2).alias("paid_rate"),
    )
