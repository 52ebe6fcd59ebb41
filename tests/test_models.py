"""Models, checked by held-out accuracy and by brute-force recomputation."""

from __future__ import annotations

import duckdb
from pyspark.sql import functions as F

from funnelforge.operators import models
from funnelforge.plans import jobs


def test_propensity_model_meets_quality_bar(spark, sf001):
    scored = jobs.conversion_propensity_model(spark, sf001)
    m = models.evaluate_propensity(scored)
    assert m["auc"] >= 0.62
    assert abs(m["mean_p_paid"] - m["paid_share"]) <= 0.02
    assert scored.where((F.col("p_paid") < 0) | (F.col("p_paid") > 1)).count() == 0
    assert scored.select("visitor_id").distinct().count() == scored.count()


def test_propensity_model_on_dirty_records(spark, odd):
    m = models.evaluate_propensity(jobs.conversion_propensity_model(spark, odd))
    assert m["auc"] >= 0.62
    assert abs(m["mean_p_paid"] - m["paid_share"]) <= 0.02


def test_forecast_is_the_convolution_of_landings_and_delays(spark):
    # Made-up visitors: one channel, 10 landings a day for 60 days; half pay
    # exactly 10 days after landing.
    rows = []
    import datetime as dt

    start = dt.date(2025, 1, 1)
    for d in range(60):
        for i in range(10):
            landing = start + dt.timedelta(days=d)
            paid = landing + dt.timedelta(days=10) if i < 5 else None
            rows.append(("web", landing, paid, paid is not None))
    visitors = spark.createDataFrame(rows, "channel string, landing_date date, paid_date date, converted_paid boolean")
    fc = models.paid_conversion_forecast(visitors, horizon_days=14, mature_after_days=20, recent_days=14).collect()
    by_day = {r["forecast_date"]: r for r in fc}
    assert len(by_day) == 14
    for r in fc:
        assert abs(r["expected_new_paid"] - 5.0) < 1e-9
    last = start + dt.timedelta(days=59)
    # Days 1-10 after the last landing come from visitors already landed.
    assert abs(by_day[last + dt.timedelta(days=5)]["from_landed_visitors"] - 5.0) < 1e-9
    assert abs(by_day[last + dt.timedelta(days=12)]["from_future_landings"] - 5.0) < 1e-9


def test_segment_uplift_counts_match_brute_force(spark, sf001):
    out = jobs.segment_uplift_model(spark, sf001)
    got = {(r["test_name"], r["dimension"], r["segment"]): (r["control_n"], r["treatment_n"]) for r in out.collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW ab_tests AS SELECT * FROM read_parquet('{sf001}/ab_tests.parquet')")
    con.execute(f"CREATE VIEW funnel_events AS SELECT * FROM read_parquet('{sf001}/funnel_events.parquet')")
    want = con.execute(
        """
        WITH c AS (
            SELECT visitor_id, trim(test_name) AS test_name, min(lower(trim(variant))) AS v0, max(lower(trim(variant))) AS v1
            FROM ab_tests WHERE variant IS NOT NULL GROUP BY 1, 2),
        k AS (
            SELECT visitor_id, lower(trim(device)) AS device FROM funnel_events
            QUALIFY row_number() OVER (PARTITION BY visitor_id
                ORDER BY CAST(regexp_extract(event_id, '([0-9]+)$', 1) AS DECIMAL(38, 0)) DESC, event_id DESC) = 1)
        SELECT test_name, device, count(*) FILTER (WHERE v0 = 'control'), count(*) FILTER (WHERE v0 = 'treatment')
        FROM c LEFT JOIN k USING (visitor_id) WHERE v0 = v1 AND v0 IN ('control', 'treatment')
        GROUP BY 1, 2
        """
    ).fetchall()
    for test, device, nc, nt in want:
        assert got[(test, "device", device)] == (nc, nt)
    recs = {r["recommendation"] for r in out.collect()}
    assert recs <= {"treat", "avoid", "no_clear_effect", "too_small"}
