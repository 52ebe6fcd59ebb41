"""Models on top of the funnel and experiment layers.

* Conversion propensity: a logistic regression (Spark ML) on the visitor's
  acquisition attributes, trained on earlier visitors and scored on later
  ones.  Fitting is distributed (tree aggregation of gradients), and the
  model is stored with its feature list and evaluation metrics.
* Paid-conversion forecast: expected new payers per channel and day,
  convolving daily landings with the empirical landing-to-payment delay
  distribution of mature cohorts.  All inputs are small aggregates, so the
  convolution is a join of two tables of (channel, day) rows.
* Segment uplift: per experiment and segment, arm rates and lift, shrunk
  toward the experiment's overall lift by an empirical-Bayes weight, with a
  targeting recommendation.
"""

from __future__ import annotations

import json
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelforge.functions.exprs import rnd, trimmed_or_null


PROPENSITY_FEATURES = ("channel", "partner_id", "device", "country", "landing_month")
PROPENSITY_CUTOFF = date(2025, 10, 1)


# ---------------------------------------------------------------------------
# Conversion propensity
# ---------------------------------------------------------------------------


def propensity_frame(kept_silver: DataFrame) -> DataFrame:
    """One row per visitor: normalised categorical features, landing date and the paid label."""
    return kept_silver.select(
        "visitor_id",
        "landing_date",
        F.lower(trimmed_or_null("channel")).alias("channel"),
        trimmed_or_null("partner_id").alias("partner_id"),
        F.lower(trimmed_or_null("device")).alias("device"),
        F.upper(trimmed_or_null("country")).alias("country"),
        F.month("landing_date").cast("string").alias("landing_month"),
        F.col("converted_paid").alias("label"),
    )


def propensity_pipeline(features=PROPENSITY_FEATURES, reg_param: float = 0.01, slots: int = 1 << 14) -> Pipeline:
    """Logistic regression on hashed category values; the model has ``slots`` weights however many values occur."""
    return Pipeline(
        stages=[
            FeatureHasher(inputCols=list(features), outputCol="features", numFeatures=slots),
            LogisticRegression(featuresCol="features", labelCol="y", regParam=reg_param, maxIter=50),
        ]
    )


def _filled(frame: DataFrame, features) -> DataFrame:
    # The hasher skips NULL; a visible token makes it a category of its own.
    return frame.fillna({c: "(none)" for c in features})


def train_propensity(frame: DataFrame, cutoff: date = PROPENSITY_CUTOFF, features=PROPENSITY_FEATURES) -> PipelineModel:
    train = _filled(frame, features).where(
        (F.col("landing_date") < F.lit(cutoff)) & F.col("label").isNotNull()
    ).withColumn("y", F.col("label").cast("double"))
    return propensity_pipeline(features).fit(train)


def score_propensity(model: PipelineModel, frame: DataFrame, cutoff: date = PROPENSITY_CUTOFF, features=PROPENSITY_FEATURES) -> DataFrame:
    """(visitor_id, p_paid, label) for visitors landing on or after the cut-off with a known label."""
    later = _filled(frame, features).where(
        (F.col("landing_date") >= F.lit(cutoff)) & F.col("label").isNotNull()
    ).withColumn("y", F.col("label").cast("double"))
    scored = model.transform(later)
    return scored.select("visitor_id", vector_to_array("probability")[1].alias("p_paid"), "label")


def evaluate_propensity(scored: DataFrame) -> dict[str, float]:
    """Area under the ROC curve, mean predicted probability and observed paid share."""
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_paid", labelCol="y", metricName="areaUnderROC").evaluate(
        scored.withColumn("y", F.col("label").cast("double"))
    )
    row = scored.agg(F.avg("p_paid").alias("mean_p"), F.avg(F.col("label").cast("double")).alias("share"), F.count(F.lit(1)).alias("n")).first()
    return {"auc": float(auc), "mean_p_paid": float(row["mean_p"] or 0.0), "paid_share": float(row["share"] or 0.0), "n_scored": int(row["n"])}


def store_propensity_model(model: PipelineModel, path: str) -> PipelineModel:
    """Store the fitted pipeline at a new ``path`` and return the stored copy.

    Scoring uses the stored copy: it is what later scoring jobs load, and
    it carries no training summary (which holds a reference to the session).
    """
    model.write().save(f"{path}/model")
    return PipelineModel.load(f"{path}/model")


def store_model_info(spark: SparkSession, metrics: dict, path: str, features=PROPENSITY_FEATURES) -> None:
    """Store a one-row table with the model's feature list, cut-off and evaluation metrics."""
    info = spark.createDataFrame(
        [(json.dumps(list(features)), json.dumps(metrics), PROPENSITY_CUTOFF.isoformat())],
        "features string, metrics string, train_before string",
    )
    info.coalesce(1).write.mode("errorifexists").json(f"{path}/model_info")


# ---------------------------------------------------------------------------
# Paid-conversion forecast
# ---------------------------------------------------------------------------


def paid_conversion_forecast(
    visitors: DataFrame, horizon_days: int = 28, mature_after_days: int = 40, recent_days: int = 28, by: str = "channel"
) -> DataFrame:
    """Expected new payers per channel and day for the ``horizon_days`` after the last landing day.

    * delay distribution: share of a channel's visitors who pay k days after
      landing (or before it, where a feed dates the payment so), from cohorts old enough (``mature_after_days``) to be complete;
    * landings: observed daily landings, and for future days the channel's
      mean daily landings over the last ``recent_days``;
    * forecast(d) = sum over landing days l of landings(l) x share(d - l).

    Every input is aggregated to (channel, day) first, so the convolution
    join involves a few thousand rows however many visitors there are.
    ``actual_new_paid`` gives the payers already observed on each day.
    """
    # Wrapped, so that visitors without a channel join and group like those of any other.
    v = visitors.select(F.struct(F.col(by).alias("name")).alias("channel"), "landing_date", "paid_date", "converted_paid").where(
        F.col("landing_date").isNotNull()
    )
    as_of = v.agg(F.max("landing_date").alias("as_of"))
    v = v.crossJoin(F.broadcast(as_of))  # one row: the as-of day
    mature = v.where(F.col("landing_date") <= F.date_sub("as_of", mature_after_days))
    cohort = mature.groupBy("channel").agg(F.count(F.lit(1)).alias("cohort_n"))
    delays = (
        mature.where(F.col("converted_paid") & F.col("paid_date").isNotNull())
        .select("channel", F.datediff("paid_date", "landing_date").alias("delay"))
        .groupBy("channel", "delay")
        .agg(F.count(F.lit(1)).alias("n_paid"))
        .join(cohort, "channel")
        .select("channel", "delay", (F.col("n_paid") / F.col("cohort_n")).alias("share"))
    )
    daily = v.groupBy("channel", "landing_date", "as_of").agg(F.count(F.lit(1)).cast("double").alias("landings"))
    recent = (
        daily.where(F.col("landing_date") > F.date_sub("as_of", recent_days))
        .groupBy("channel", "as_of")
        .agg((F.sum("landings") / F.lit(float(recent_days))).alias("landings"))
    )
    future = recent.select(
        "channel",
        "as_of",
        "landings",
        F.explode(F.sequence(F.date_add("as_of", 1), F.date_add("as_of", horizon_days))).alias("landing_date"),
    ).withColumn("source", F.lit("future"))
    landed = daily.withColumn("source", F.lit("landed")).select("channel", "as_of", "landings", "landing_date", "source")
    flows = landed.unionByName(future.select(*landed.columns))
    expected = (
        flows.join(delays, "channel")
        .select(
            "channel",
            "source",
            F.date_add("landing_date", F.col("delay")).alias("forecast_date"),
            "as_of",
            (F.col("landings") * F.col("share")).alias("expected"),
        )
        .where((F.col("forecast_date") > F.col("as_of")) & (F.col("forecast_date") <= F.date_add("as_of", horizon_days)))
        .groupBy("channel", "forecast_date")
        .agg(
            F.sum("expected").alias("expected_new_paid"),
            F.sum(F.when(F.col("source") == "landed", F.col("expected")).otherwise(0.0)).alias("from_landed_visitors"),
            F.sum(F.when(F.col("source") == "future", F.col("expected")).otherwise(0.0)).alias("from_future_landings"),
        )
    )
    actual = (
        v.where(F.col("converted_paid") & F.col("paid_date").isNotNull())
        .groupBy("channel", F.col("paid_date").alias("forecast_date"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("actual_new_paid"))
    )
    return expected.join(actual, ["channel", "forecast_date"], "left").select(
        F.col("channel.name").alias("channel"),
        "forecast_date",
        "expected_new_paid",
        "from_landed_visitors",
        "from_future_landings",
        F.coalesce("actual_new_paid", F.lit(0)).cast("bigint").alias("actual_new_paid"),
    )


# ---------------------------------------------------------------------------
# Segment uplift
# ---------------------------------------------------------------------------

UPLIFT_SEGMENTS = (("channel", "channel"), ("device", "device"), ("partner", "partner_id"), ("country", "country"))


def segment_uplift(enrolled: DataFrame, min_arm_n: int = 30, z_crit: float = 1.96) -> DataFrame:
    """Lift per (experiment, segment) with an empirical-Bayes shrunk estimate and a recommendation.

    ``enrolled`` has one row per enrolment: test_name, variant ('control' or
    'treatment'), converted (boolean) and the segment columns.  Each
    enrolment is unpivoted into its segments and counted; the shrinkage
    weight of a segment is tau^2 / (tau^2 + se^2), where tau^2 is the
    between-segment variance of lifts within the experiment and dimension
    beyond what sampling noise explains.
    """
    arms = enrolled.where(F.col("variant").isin("control", "treatment"))
    seg = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(c).alias("segment")) for d, c in UPLIFT_SEGMENTS]))
    counts = (
        arms.select("test_name", "variant", F.col("converted").cast("int").alias("k"), seg.alias("s"))
        .select("test_name", "variant", "k", "s.dimension", "s.segment")
        .groupBy("test_name", "dimension", "segment")
        .agg(
            F.count(F.when(F.col("variant") == "control", 1)).alias("control_n"),
            F.sum(F.when(F.col("variant") == "control", F.col("k")).otherwise(0)).alias("control_k"),
            F.count(F.when(F.col("variant") == "treatment", 1)).alias("treatment_n"),
            F.sum(F.when(F.col("variant") == "treatment", F.col("k")).otherwise(0)).alias("treatment_k"),
        )
    )
    pc = F.try_divide(F.col("control_k").cast("double"), F.col("control_n"))
    pt = F.try_divide(F.col("treatment_k").cast("double"), F.col("treatment_n"))
    var = F.try_divide(pc * (1 - pc), F.col("control_n")) + F.try_divide(pt * (1 - pt), F.col("treatment_n"))
    rated = counts.select(
        "*",
        (F.lit(100.0) * pc).alias("control_rate"),
        (F.lit(100.0) * pt).alias("treatment_rate"),
        (F.lit(100.0) * (pt - pc)).alias("lift_pp"),
        (F.lit(10_000.0) * var).alias("se2"),
    )
    usable = (F.col("control_n") >= min_arm_n) & (F.col("treatment_n") >= min_arm_n)
    group = Window.partitionBy("test_name", "dimension")
    pooled = F.sum(F.when(usable, F.col("lift_pp") * (F.col("control_n") + F.col("treatment_n")))).over(group) / F.sum(
        F.when(usable, F.col("control_n") + F.col("treatment_n"))
    ).over(group)
    spread = F.var_pop(F.when(usable, F.col("lift_pp"))).over(group) - F.avg(F.when(usable, F.col("se2"))).over(group)
    with_prior = rated.withColumn("overall_lift_pp", pooled).withColumn("tau2", F.greatest(spread, F.lit(0.0)))
    weight = F.when(usable & (F.col("tau2") + F.col("se2") > 0), F.col("tau2") / (F.col("tau2") + F.col("se2"))).otherwise(0.0)
    shrunk = weight * F.col("lift_pp") + (F.lit(1.0) - weight) * F.col("overall_lift_pp")
    z = F.when(F.col("se2") > 0, F.col("lift_pp") / F.sqrt("se2"))
    out = with_prior.select(
        "test_name",
        "dimension",
        "segment",
        "control_n",
        "treatment_n",
        rnd("control_rate", 2).alias("control_rate"),
        rnd("treatment_rate", 2).alias("treatment_rate"),
        rnd("lift_pp", 2).alias("lift_pp"),
        rnd(shrunk, 2).alias("shrunk_lift_pp"),
        z.alias("z_score"),
    )
    return out.withColumn(
        "recommendation",
        F.when(F.col("control_n").isNull() | (F.col("control_n") < min_arm_n) | (F.col("treatment_n") < min_arm_n), F.lit("too_small"))
        .when((F.col("shrunk_lift_pp") > 0) & (F.col("z_score") >= z_crit), F.lit("treat"))
        .when((F.col("shrunk_lift_pp") < 0) & (F.col("z_score") <= -z_crit), F.lit("avoid"))
        .otherwise(F.lit("no_clear_effect")),
    )
