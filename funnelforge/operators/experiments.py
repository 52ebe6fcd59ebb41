"""Experiment (A/B test) operators: arm statistics, lift, cleaning, significance,
enrolment and arm assignment.

Arm statistics are grouped aggregations over (test, arm) with partial
aggregation, and the control/treatment pivot is a conditional ``max`` over
those few rows, so no step needs more than one small exchange.  Enrolment
and assignment are salted hashes of the visitor id: any executor computes
the same answer for a visitor without coordination.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelforge.functions.exprs import parse_flag, pct, rnd, salted_hash
from funnelforge.sources.io import shared_dir

Keys = Sequence[str]

# Experiments that visitors are spread over, indexed from 0 by the arm hash.
DEFAULT_TESTS = ("annual_plan_nudge", "checkout_copy", "onboarding_tour")


def variant_stats(
    enrolments: DataFrame, outcome: str | Column = "converted", by: Keys = ("test_name",), weight: str | None = None
) -> DataFrame:
    """Per group and arm: n_visitors, n_converted (NULL if every outcome is NULL) and the rate (2 dp).

    ``outcome`` is a text flag column name or an already boolean column.
    ``weight`` names a column of row multiplicities, for enrolments that
    were pre-aggregated before a join.
    """
    flag = parse_flag(outcome) if isinstance(outcome, str) else outcome
    w = F.col(weight) if weight else F.lit(1)
    return (
        enrolments.withColumn("_outcome", flag)
        .groupBy(*by, "variant")
        .agg(
            F.sum(w).cast("bigint").alias("n_visitors"),
            F.sum(F.when(F.col("_outcome"), w).when(~F.col("_outcome"), F.lit(0))).cast("bigint").alias("n_converted"),
        )
        .withColumn("conversion_rate", pct("n_converted", "n_visitors", 2))
    )


def pivot_arms(stats: DataFrame, by: Keys = ("test_name",), control: str = "control", treatment: str = "treatment") -> DataFrame:
    """One row per group with each arm's size and rate side by side; other arms are ignored."""

    def arm(v: str, c: str) -> Column:
        return F.max(F.when(F.col("variant") == F.lit(v), F.col(c)))

    return stats.groupBy(*by).agg(
        arm(control, "n_visitors").alias("control_n"),
        arm(treatment, "n_visitors").alias("treatment_n"),
        arm(control, "conversion_rate").alias("control_conv_rate"),
        arm(treatment, "conversion_rate").alias("treatment_conv_rate"),
    )


def ab_lift(pivoted: DataFrame, by: Keys = ("test_name",), min_n: int = 100) -> DataFrame:
    """Absolute lift (2 dp) and relative lift (1 dp) from the rounded rates, plus a sample-size flag."""
    diff = F.col("treatment_conv_rate") - F.col("control_conv_rate")
    small = (F.col("control_n") < F.lit(min_n)) | (F.col("treatment_n") < F.lit(min_n))
    return pivoted.select(
        *by,
        "control_n",
        "treatment_n",
        "control_conv_rate",
        "treatment_conv_rate",
        rnd(diff, 2).alias("lift_pp"),
        pct(diff, "control_conv_rate", 1).alias("lift_relative_pct"),
        F.when(small, F.lit("underpowered")).otherwise(F.lit("sufficient")).alias("sample_size_flag"),
    )


def ab_test_results(
    enrolments: DataFrame,
    outcome: str | Column = "converted",
    by: Keys = ("test_name",),
    min_n: int = 100,
    weight: str | None = None,
) -> DataFrame:
    """Experiment report: arm sizes and rates, lifts and the sample-size flag per test."""
    return ab_lift(pivot_arms(variant_stats(enrolments, outcome, by, weight), by), by, min_n)


def order_ab_results(results: DataFrame, by: Keys = ("test_name",)) -> DataFrame:
    return results.orderBy(F.col("lift_pp").desc_nulls_last(), *[F.col(k).asc_nulls_last() for k in by])


def clean_enrolments(enrolments: DataFrame) -> DataFrame:
    """Fold spelling variants, count repeats once and drop visitors seen in two arms of a test.

    One grouped aggregation per (visitor, test), partially aggregated on the
    map side: the smallest and largest cleaned arm tell whether the pair has
    a single arm, and ``bool_or`` merges the outcomes of its repeats (true if
    any copy says true, false if one says false and none true, else NULL).
    """
    folded = enrolments.select(
        "visitor_id",
        F.trim("test_name").alias("test_name"),
        F.lower(F.trim("variant")).alias("variant"),
        parse_flag("converted").alias("_c"),
    ).where(F.col("variant").isNotNull())
    pairs = folded.groupBy("visitor_id", "test_name").agg(
        F.min("variant").alias("_v0"), F.max("variant").alias("_v1"), F.bool_or("_c").alias("_c")
    )
    return pairs.where(F.col("_v0") == F.col("_v1")).select(
        "visitor_id",
        "test_name",
        F.col("_v0").alias("variant"),
        F.when(F.col("_c"), F.lit("true")).when(~F.col("_c"), F.lit("false")).alias("converted"),
    )


def assignment_conflicts(enrolments: DataFrame) -> DataFrame:
    """(test, visitor) pairs recorded with two or more distinct arms, with all their rows counted."""
    per_pair = enrolments.groupBy("test_name", "visitor_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.array_sort(F.collect_set("variant")).alias("variants"),
    )
    return per_pair.where(F.size("variants") >= 2)


def attach_outcome(
    enrolments: DataFrame, funnel_typed: DataFrame, key: str = "visitor_id", flag: str = "converted_paid"
) -> DataFrame:
    """Each enrolment with the visitor's paid outcome; false when unknown.

    The funnel side is reduced to one row per paying visitor first, so
    duplicate funnel rows can never add enrolment rows.  The join is a left
    outer join; adaptive execution splits a skewed enrolment key.
    """
    joined = enrolments.join(paying_visitors(funnel_typed, key, flag), key, "left")
    return joined.select(
        key, "test_name", "variant", F.coalesce(F.col("_paid"), F.lit(False)).alias("funnel_converted")
    )


def enrolment_counts(enrolments: DataFrame, keys: Keys = ("visitor_id", "test_name", "variant", "converted")) -> DataFrame:
    """Repeated enrolment rows collapsed to one row per distinct key with their count ``n_rows``.

    Joining these instead of raw rows keeps a visitor enrolled many times
    from skewing the join: the aggregation is partial on the map side.
    """
    return enrolments.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))


def paying_visitors(funnel_typed: DataFrame, key: str = "visitor_id", flag: str = "converted_paid") -> DataFrame:
    """One row, with ``_paid`` true, per visitor of whom any record shows the outcome.

    Others are left out before the exchange: a left join gives them no
    outcome, and the few who pay need little memory.
    """
    return funnel_typed.where(F.col(flag)).select(key).distinct().withColumn("_paid", F.lit(True))


def significance_test(enrolments: DataFrame, outcome: str = "converted", z_crit: float = 1.96) -> DataFrame:
    """Two-proportion z-test per experiment on the raw arm counts (two-sided)."""
    flag = parse_flag(outcome)
    stats = enrolments.withColumn("_o", flag).groupBy("test_name", "variant").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.count_if("_o").cast("bigint").alias("k")
    )

    def arm(v: str, c: str) -> Column:
        return F.max(F.when(F.col("variant") == F.lit(v), F.col(c)))

    p = stats.groupBy("test_name").agg(
        arm("control", "n").alias("control_n"),
        arm("control", "k").alias("control_k"),
        arm("treatment", "n").alias("treatment_n"),
        arm("treatment", "k").alias("treatment_k"),
    )
    nc, kc, nt, kt = (F.col(c).cast("double") for c in ("control_n", "control_k", "treatment_n", "treatment_k"))
    pooled = (kc + kt) / (nc + nt)
    se = F.sqrt(pooled * (F.lit(1.0) - pooled) * (F.lit(1.0) / nc + F.lit(1.0) / nt))
    z = F.try_divide(kt / nt - kc / nc, se)
    z = F.when(se > 0, z)
    return p.select(
        "test_name",
        "control_n",
        "control_k",
        "treatment_n",
        "treatment_k",
        z.alias("z_score"),
        (F.abs(z) >= F.lit(z_crit)).alias("significant"),
    )


# ---------------------------------------------------------------------------
# Enrolment and assignment
# ---------------------------------------------------------------------------


def enrol_sample(visitors: DataFrame, key: str = "visitor_id", fraction: float = 0.3, salt: str = "enrol", bucket_bits: int = 16) -> DataFrame:
    """Exactly floor(fraction x N) distinct visitors: those first by (salted hash, key).

    No global sort: the hash's top ``bucket_bits`` bits split visitors into
    buckets of near-equal size.  A histogram of bucket sizes (at most
    2^bucket_bits rows, a fixed bound) gives each bucket's cumulative count;
    buckets wholly under the cut-off are kept whole, and only the one
    bucket that holds the cut-off is ranked, inside its own partition.
    """
    shift = 32 - bucket_bits
    hashed = (
        visitors.select(key)
        .where(F.col(key).isNotNull())
        .distinct()
        .select(key, salted_hash(salt, key).alias("enrol_hash"))
        .withColumn("_bucket", F.shiftright("enrol_hash", shift))
    )
    # The histogram and both halves of the result read the distinct visitors:
    # store them once (two narrow columns) in the shared checkpoint folder
    # instead of scanning and deduplicating the input three times.
    shared_dir(visitors.sparkSession)
    hashed = hashed.checkpoint(eager=True)
    hist = hashed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    whole = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy(F.lit(0))
    cut = hist.select(
        "_bucket",
        "_n",
        (F.sum("_n").over(whole) - F.col("_n")).alias("_before"),
        # Exact decimal product, so floor(fraction x N) never suffers binary rounding.
        F.floor(F.sum("_n").over(everything).cast("decimal(38,0)") * F.lit(Decimal(repr(fraction))))
        .cast("bigint")
        .alias("_k"),
    ).where(F.col("_before") < F.col("_k"))
    # ``cut`` has at most 2^bucket_bits rows: a bounded broadcast.
    marked = hashed.join(F.broadcast(cut), "_bucket")
    in_bucket = Window.partitionBy("_bucket").orderBy("enrol_hash", key)
    full = marked.where(F.col("_before") + F.col("_n") <= F.col("_k"))
    partial = (
        marked.where(F.col("_before") + F.col("_n") > F.col("_k"))
        .withColumn("_rank", F.row_number().over(in_bucket))
        .where(F.col("_rank") <= F.col("_k") - F.col("_before"))
    )
    return full.select(key, "enrol_hash").unionByName(partial.select(key, "enrol_hash"))


def assign_arms(
    enrolled: DataFrame,
    key: str = "visitor_id",
    tests: Sequence[str] = DEFAULT_TESTS,
    test_salt: str = "test",
    variant_salt: str = "variant",
) -> DataFrame:
    """One test (uniform over ``tests``) and one arm (even hash: control) per enrolled visitor."""
    names = F.array(*[F.lit(t) for t in tests])
    idx = F.pmod(salted_hash(test_salt, key), F.lit(len(tests))).cast("int")
    arm = F.when(F.pmod(salted_hash(variant_salt, key), F.lit(2)) == 0, F.lit("control")).otherwise(F.lit("treatment"))
    return enrolled.select(key, F.get(names, idx).alias("test_name"), arm.alias("variant"))


# Normal quantiles for a two-sided 5 % test with 80 % power.
Z_ALPHA_TWO_SIDED_5PCT = 1.959963984540054
Z_POWER_80PCT = 0.8416212335729143


def power_analysis(enrolments: DataFrame, outcome: str = "converted") -> DataFrame:
    """Minimum detectable lift per experiment for the arm sizes reached.

    mde_pp = (z_alpha + z_power) x sqrt(p (1 - p) (1/nc + 1/nt)) x 100, with
    p the control rate, for a two-sided 5 % test at 80 % power.  A test whose
    observed lift is smaller than its MDE cannot tell that lift from noise.
    Arms 'control' and 'treatment' by exact text; repeats counted.
    """
    flag = parse_flag(outcome)
    stats = enrolments.withColumn("_o", flag).groupBy("test_name", "variant").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.count_if("_o").cast("bigint").alias("k")
    )

    def arm(v: str, c: str) -> Column:
        return F.max(F.when(F.col("variant") == F.lit(v), F.col(c)))

    p = stats.groupBy("test_name").agg(
        arm("control", "n").alias("control_n"),
        arm("control", "k").alias("control_k"),
        arm("treatment", "n").alias("treatment_n"),
        arm("treatment", "k").alias("treatment_k"),
    )
    pc = F.col("control_k").cast("double") / F.col("control_n")
    pt = F.col("treatment_k").cast("double") / F.col("treatment_n")
    se = F.sqrt(pc * (F.lit(1.0) - pc) * (F.lit(1.0) / F.col("control_n") + F.lit(1.0) / F.col("treatment_n")))
    mde = F.lit(100.0 * (Z_ALPHA_TWO_SIDED_5PCT + Z_POWER_80PCT)) * se
    lift = F.lit(100.0) * (pt - pc)
    return p.select(
        "test_name",
        "control_n",
        "treatment_n",
        rnd(F.lit(100.0) * pc, 2).alias("control_rate"),
        rnd(lift, 2).alias("observed_lift_pp"),
        rnd(mde, 2).alias("mde_pp"),
        F.when(mde.isNotNull(), F.abs(lift) >= mde).alias("lift_detectable"),
    )
