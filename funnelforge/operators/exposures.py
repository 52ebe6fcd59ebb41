"""Experiments followed over time, from the exposures that the servers logged.

A visitor joins a test with their first exposure to one of its two arms and
keeps that arm.  They pay on the first paid day not before the day they
joined.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelforge.functions.exprs import parse_date, parse_flag, rnd, utc_day

ARMS = ("control", "treatment")


def first_exposures(exposures: DataFrame) -> DataFrame:
    """(visitor_id, test_name, first): the exposure with which each visitor joined each test, and its arm."""
    served = exposures.where(F.col("variant").isin(*ARMS))
    return served.groupBy("visitor_id", "test_name").agg(F.min(F.struct("exposed_at", "exposure_id", "variant")).alias("first"))


def joined_and_paid(exposures: DataFrame, raw_funnel: DataFrame) -> DataFrame:
    """(visitor_id, test_name, variant, joined, paid): one row per visitor and test; ``paid`` may be NULL.

    Exposures and paid days are both reduced per visitor before they meet.
    """
    joined = first_exposures(exposures).select("visitor_id", "test_name", "first.variant", utc_day("first.exposed_at").alias("joined"))
    payers = (
        raw_funnel.where(parse_flag("converted_paid"))
        .groupBy("visitor_id")
        .agg(F.collect_set(parse_date("paid_date")).alias("days"))
    )
    paid = F.array_min(F.filter("days", lambda d: d >= F.col("joined")))
    return joined.join(payers, "visitor_id", "left").withColumn("paid", paid).drop("days")


def _always_valid_q(min_visitors: int, t: float) -> Column:
    """Inverse mixture likelihood ratio for a difference of two rates; 1 while there is too little to compare."""
    n, k = [F.col(f"{a}_n") for a in ARMS], [F.col(f"{a}_k") for a in ARMS]
    rate = F.try_divide(k[0] + k[1], n[0] + n[1])
    v = rate * (F.lit(1.0) - rate) * (F.try_divide(F.lit(1.0), n[0]) + F.try_divide(F.lit(1.0), n[1]))
    d = F.try_divide(k[1], n[1]) - F.try_divide(k[0], n[0])
    q = F.sqrt(F.try_divide(v + t, v)) * F.exp(F.try_divide(-t * d * d, 2 * v * (v + t)))
    return F.when(F.least(*n) >= min_visitors, F.coalesce(q, F.lit(1.0))).otherwise(1.0)


def sequential_monitoring(enrolled: DataFrame, min_visitors: int = 100, t: float = 0.0001, alpha: float = 0.05) -> DataFrame:
    """Each test's arms on every day with news, and a p-value that stays valid however often one looks.

    ``enrolled`` comes from :func:`joined_and_paid`.  The p-value is the
    smallest inverse of a mixture likelihood ratio so far, where ``t`` is the
    variance expected of true differences.  Visitors are counted per test and
    day first; the running sums go over these daily rows.
    """
    news = enrolled.select("test_name", "variant", F.explode(F.array(F.struct(F.col("joined").alias("day"), F.lit("n").alias("what")), F.struct(F.col("paid").alias("day"), F.lit("k").alias("what")))).alias("e"))
    counts = [(f"{a}_{w}", (F.col("variant") == a) & (F.col("e.what") == w)) for a in ARMS for w in "nk"]
    daily = news.where("e.day is not null").groupBy("test_name", "e.day").agg(*[F.count_if(hit).alias(c) for c, hit in counts])
    so_far = Window.partitionBy("test_name").orderBy("day")
    running = daily.select("test_name", "day", *[F.sum(c).over(so_far).alias(c) for c, _ in counts])
    tested = running.withColumn("q", _always_valid_q(min_visitors, t))
    p_value = F.least(F.lit(1.0), F.min("q").over(so_far))
    return tested.withColumn("p_value", p_value).drop("q").withColumn("can_stop", F.col("p_value") <= alpha)


def conversion_delay(enrolled: DataFrame) -> DataFrame:
    """Days from joining a test to payment, per arm: mean, exact median and the day by which 90 % had paid.

    ``enrolled`` comes from :func:`joined_and_paid`.
    """
    arm = ("test_name", "variant")
    delays = enrolled.groupBy(*arm, F.datediff("paid", "joined").alias("delay")).agg(F.count(F.lit(1)).alias("n"))
    paid = F.when(F.col("delay").isNotNull(), F.col("n")).otherwise(0)
    of_arm = Window.partitionBy(*arm)  # one row per delay
    ranked = delays.select(
        *arm, "delay", "n", F.sum(paid).over(of_arm.orderBy(F.col("delay").asc_nulls_first())).alias("until"), F.sum(paid).over(of_arm).alias("all_paid")
    )
    late_enough = F.col("delay").isNotNull() & (10 * F.col("until") >= 9 * F.col("all_paid"))
    return ranked.groupBy(*arm).agg(
        F.sum("n").alias("n_enrolled"),
        F.max("all_paid").alias("n_paid"),
        rnd(F.try_divide(F.sum(F.col("delay") * F.col("n")), F.max("all_paid")), 1).alias("avg_days"),
        rnd(F.expr("percentile(delay, 0.5, n)"), 1).alias("med_days"),
        F.min(F.when(late_enough, F.col("delay"))).cast("bigint").alias("days_to_90_pct"),
    )


def redrawn_means(values: np.ndarray, visitors: np.ndarray, draws: int, seed: int) -> np.ndarray:
    """Means of ``draws`` samples of all visitors with replacement, from how many visitors have each value."""
    rng = np.random.default_rng(seed)
    n = int(visitors.sum())
    at_once = max(1, 2_000_000 // len(values))
    sizes = [min(at_once, draws - done) for done in range(0, draws, at_once)]
    return np.concatenate([rng.multinomial(n, visitors / n, size=size) @ values for size in sizes]) / n


def revenue_lift(exposures: DataFrame, payments: DataFrame, draws: int = 10_000, min_visitors: int = 100) -> DataFrame:
    """Mean revenue per visitor of both arms of each test, and a 95 % bootstrap interval of the difference.

    ``payments`` has ``visitor_id, event_ts, revenue_cents``; those before a
    visitor joined the test do not count.  Only the number of visitors per
    amount is redrawn, which gives the same means as redrawing visitors, so
    the work depends on the number of different amounts.  The seed comes from
    the names of test and arm: a rerun gives the same interval.  An arm with
    fewer than ``min_visitors`` gives no interval.
    """
    joined = first_exposures(exposures).select("visitor_id", "test_name", "first.variant", "first.exposed_at")
    earned = joined.join(payments, "visitor_id").where("event_ts >= exposed_at")
    earned = earned.groupBy("visitor_id", "test_name").agg(F.sum("revenue_cents").alias("cents"))
    per_visitor = joined.join(earned, ["visitor_id", "test_name"], "left").withColumn("cents", F.coalesce("cents", F.lit(0)))
    amounts = per_visitor.groupBy("test_name", "variant", "cents").agg(F.count(F.lit(1)).alias("n"))

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        test = frame["test_name"].iloc[0]
        arms = [frame[frame["variant"] == a].sort_values("cents") for a in ARMS]
        counts = [int(a["n"].sum()) for a in arms]
        means = [float((a["cents"] * a["n"]).sum()) / n if n else None for a, n in zip(arms, counts, strict=True)]
        low = high = None
        if min(counts) >= min_visitors:
            seeds = [zlib.crc32(f"{test}:{a}".encode()) for a in ARMS]
            c, t = (redrawn_means(a["cents"].to_numpy(np.float64), a["n"].to_numpy(), draws, s) for a, s in zip(arms, seeds, strict=True))
            low, high = np.quantile(t - c, [0.025, 0.975])
        difference = means[1] - means[0] if all(counts) else None
        return pd.DataFrame([(test, *counts, *means, difference, low, high)], columns=[f.split()[0] for f in schema.split(", ")])

    schema = (
        "test_name string, control_n long, treatment_n long, control_mean_cents double, treatment_mean_cents double, "
        "diff_cents double, ci_low_cents double, ci_high_cents double"
    )
    return amounts.groupBy("test_name").applyInPandas(compare, schema)
