"""Reference SQL (DuckDB dialect) for the funnel aggregates and findings.

Each constant computes one query's full result from the raw tables
(views ``funnel_events`` and ``ab_tests``); tests compare the Spark
operators with them.
"""

from __future__ import annotations

from funnelforge.operators.silver_sql import SILVER_CTE, flag_sql


def _pct(k: str, n: str, d: int = 2) -> str:
    return f"ROUND(100.0 * ({k}) / NULLIF({n}, 0), {d})"


BIGGEST_DROPOFF_SQL = f"""
WITH {SILVER_CTE}
SELECT dropped_at, CAST(COUNT(*) AS BIGINT) AS n_dropped
FROM silver WHERE dropped_at IS NOT NULL GROUP BY dropped_at
ORDER BY n_dropped DESC, dropped_at ASC LIMIT 1
"""

BEST_DEVICE_SQL = f"""
WITH {SILVER_CTE}
SELECT device, {_pct('SUM(CAST(converted_paid AS INT))', 'COUNT(*)')} AS conv_rate
FROM silver GROUP BY device
ORDER BY conv_rate DESC NULLS LAST, device ASC NULLS LAST LIMIT 1
"""

BEST_CHANNEL_DEVICE_SQL = f"""
WITH {SILVER_CTE}
SELECT channel, device, {_pct('SUM(CAST(converted_paid AS INT))', 'COUNT(*)')} AS conv_rate
FROM silver GROUP BY channel, device
ORDER BY conv_rate DESC NULLS LAST, channel ASC NULLS LAST, device ASC NULLS LAST LIMIT 1
"""


SEGMENT_CONVERSION_SQL = f"""
WITH {SILVER_CTE}
SELECT partner_id, country, CAST(COUNT(*) AS BIGINT) AS visitors,
       CAST(SUM(CAST(converted_paid AS INT)) AS BIGINT) AS paid,
       {_pct('SUM(CAST(converted_paid AS INT))', 'COUNT(*)')} AS conv_rate
FROM silver GROUP BY partner_id, country
"""

FUNNEL_STAGE_DISTRIBUTION_SQL = f"""
WITH {SILVER_CTE}
SELECT partner_id, funnel_stage, CAST(COUNT(*) AS BIGINT) AS n_visitors,
       ROUND(100.0 * COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY partner_id), 2) AS share_pct
FROM silver GROUP BY partner_id, funnel_stage
"""

MONTHLY_COHORT_FUNNEL_SQL = f"""
WITH {SILVER_CTE}
SELECT CAST(date_trunc('month', landing_date) AS DATE) AS cohort_month, channel,
       CAST(COUNT(*) AS BIGINT) AS visitors,
       CAST(SUM(CAST(signed_up AS INT)) AS BIGINT) AS signups,
       CAST(SUM(CAST(started_trial AS INT)) AS BIGINT) AS trials,
       CAST(SUM(CAST(converted_paid AS INT)) AS BIGINT) AS paid,
       {_pct('SUM(CAST(converted_paid AS INT))', 'COUNT(*)')} AS pct_overall_conversion
FROM silver GROUP BY 1, 2
"""

DAILY_FUNNEL_TREND_SQL = f"""
WITH {SILVER_CTE},
daily AS (
    SELECT landing_date, CAST(COUNT(*) AS BIGINT) AS visitors,
           CAST(COUNT(*) FILTER (WHERE converted_paid) AS BIGINT) AS paid
    FROM silver WHERE landing_date IS NOT NULL GROUP BY landing_date)
SELECT landing_date, visitors, paid, {_pct('paid', 'visitors')} AS conv_rate,
       {_pct('SUM(paid) OVER w', 'SUM(visitors) OVER w')} AS conv_rate_7d
FROM daily
WINDOW w AS (ORDER BY landing_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

PARTNER_SCORECARD_SQL = f"""
WITH {SILVER_CTE},
card AS (
    SELECT partner_id, CAST(COUNT(*) AS BIGINT) AS visitors,
           CAST(COUNT(*) FILTER (WHERE converted_paid) AS BIGINT) AS paid,
           {_pct('COUNT(*) FILTER (WHERE converted_paid)', 'COUNT(*)')} AS conv_rate,
           ROUND(MEDIAN(CASE WHEN converted_paid THEN time_to_signup_days + time_to_trial_days + time_to_paid_days END), 1)
               AS med_journey_days
    FROM silver GROUP BY partner_id)
SELECT partner_id, visitors, paid, conv_rate, med_journey_days,
       CAST(rank() OVER (ORDER BY conv_rate DESC NULLS LAST) AS INTEGER) AS conv_rank
FROM card
"""

SIGNUP_UPLIFT_WHAT_IF_SQL = f"""
WITH {SILVER_CTE},
c AS (SELECT channel, CAST(COUNT(*) AS BIGINT) AS visitors,
             CAST(SUM(CAST(signed_up AS INT)) AS BIGINT) AS signups,
             CAST(SUM(CAST(started_trial AS INT)) AS BIGINT) AS trials,
             CAST(SUM(CAST(converted_paid AS INT)) AS BIGINT) AS paid
      FROM silver GROUP BY channel)
SELECT channel, visitors, signups,
       visitors * 5.0 / 100.0 AS extra_signups,
       (visitors * 5.0 / 100.0) * (CAST(trials AS DOUBLE) / NULLIF(signups, 0)) * (CAST(paid AS DOUBLE) / NULLIF(trials, 0))
           AS extra_paid
FROM c
"""


def _typed_flags_cte() -> str:
    return f"""typed AS (
    SELECT channel,
           {flag_sql('visited')} AS visited, {flag_sql('signed_up')} AS signed_up,
           {flag_sql('started_trial')} AS started_trial, {flag_sql('converted_paid')} AS converted_paid
    FROM funnel_events)"""


CHANNEL_SUMMARY_SQL = f"""
WITH {_typed_flags_cte()},
c AS (SELECT channel, CAST(COUNT(visited) AS BIGINT) AS visitors,
             CAST(COUNT(*) FILTER (WHERE signed_up) AS BIGINT) AS signups,
             CAST(COUNT(*) FILTER (WHERE started_trial) AS BIGINT) AS trials,
             CAST(COUNT(*) FILTER (WHERE converted_paid) AS BIGINT) AS paid
      FROM typed WHERE channel IS NOT NULL GROUP BY channel)
SELECT channel, visitors, signups, trials, paid,
       ROUND_EVEN(100.0 * signups / NULLIF(visitors, 0), 1) AS visit_to_signup,
       ROUND_EVEN(100.0 * trials / NULLIF(signups, 0), 1) AS signup_to_trial,
       ROUND_EVEN(100.0 * paid / NULLIF(trials, 0), 1) AS trial_to_paid,
       ROUND_EVEN(100.0 * paid / NULLIF(visitors, 0), 2) AS overall_conv
FROM c
"""

FUNNEL_TOTALS_SQL = f"""
WITH {_typed_flags_cte()},
c AS (SELECT CAST(COUNT(visited) AS BIGINT) AS visitors,
             CAST(COUNT(*) FILTER (WHERE signed_up) AS BIGINT) AS signups,
             CAST(COUNT(*) FILTER (WHERE started_trial) AS BIGINT) AS trials,
             CAST(COUNT(*) FILTER (WHERE converted_paid) AS BIGINT) AS paid
      FROM typed)
SELECT visitors, signups, trials, paid,
       ROUND_EVEN(100.0 * signups / NULLIF(visitors, 0), 1) AS signup_rate,
       ROUND_EVEN(100.0 * trials / NULLIF(signups, 0), 1) AS trial_rate,
       ROUND_EVEN(100.0 * paid / NULLIF(visitors, 0), 2) AS paid_rate
FROM c
"""

SILVER_PARTITIONED_WRITE_SQL = f"""
WITH {SILVER_CTE}
SELECT partner_id, CAST(year(landing_date) AS INTEGER) AS landing_year,
       CAST(month(landing_date) AS INTEGER) AS landing_month, CAST(COUNT(*) AS BIGINT) AS n_rows
FROM silver GROUP BY 1, 2, 3
"""

GOLD_TABLE_ROW_COUNTS_SQL = f"""
WITH {SILVER_CTE}
SELECT 'gold_funnel_overview' AS table_name,
       CAST((SELECT COUNT(*) FROM (SELECT DISTINCT channel, partner_id FROM silver)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'gold_dropoff_analysis',
       CAST((SELECT COUNT(*) FROM (SELECT DISTINCT dropped_at, channel, device FROM silver WHERE dropped_at IS NOT NULL)) AS BIGINT)
UNION ALL
SELECT 'gold_time_to_convert', CAST((SELECT COUNT(*) FROM (SELECT DISTINCT channel FROM silver)) AS BIGINT)
UNION ALL
SELECT 'gold_ab_test_results', CAST((SELECT COUNT(DISTINCT test_name) FROM ab_tests) AS BIGINT)
"""

LAYER_ROW_COUNTS_SQL = f"""
SELECT 'bronze_funnel_events' AS table_name, CAST(COUNT(*) AS BIGINT) AS n_rows FROM funnel_events
UNION ALL SELECT 'bronze_ab_tests', CAST(COUNT(*) AS BIGINT) FROM ab_tests
UNION ALL SELECT 'silver_funnel', CAST(COUNT(*) AS BIGINT) FROM funnel_events
UNION ALL SELECT * FROM ({GOLD_TABLE_ROW_COUNTS_SQL})
"""


