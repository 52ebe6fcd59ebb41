"""Reference SQL (DuckDB dialect) for the experiment queries.

Each constant computes one query's full result from the raw tables
(views ``ab_tests``, ``funnel_events`` and ``web_events``); tests compare
the Spark operators with them.
"""

from __future__ import annotations

from funnelforge.operators.silver_sql import SILVER_CTE, flag_sql


AB_ASSIGNMENT_CONFLICTS_SQL = """
SELECT test_name, visitor_id, CAST(COUNT(*) AS BIGINT) AS n_rows,
       list_sort(list_distinct(list(variant) FILTER (WHERE variant IS NOT NULL))) AS variants
FROM ab_tests GROUP BY test_name, visitor_id
HAVING COUNT(DISTINCT variant) >= 2
"""

AB_OUTCOME_ATTACH_SQL = f"""
WITH {SILVER_CTE},
o AS (SELECT visitor_id, bool_or(converted_paid) AS paid FROM silver GROUP BY visitor_id)
SELECT a.visitor_id, a.test_name, a.variant, coalesce(o.paid, FALSE) AS funnel_converted
FROM ab_tests a LEFT JOIN o ON a.visitor_id = o.visitor_id
"""


AB_SIGNIFICANCE_TEST_SQL = f"""
WITH s AS (
    SELECT test_name,
           MAX(CASE WHEN variant = 'control' THEN n END) AS control_n,
           MAX(CASE WHEN variant = 'control' THEN k END) AS control_k,
           MAX(CASE WHEN variant = 'treatment' THEN n END) AS treatment_n,
           MAX(CASE WHEN variant = 'treatment' THEN k END) AS treatment_k
    FROM (SELECT test_name, variant, CAST(COUNT(*) AS BIGINT) AS n,
                 CAST(COUNT(*) FILTER (WHERE {flag_sql('converted')}) AS BIGINT) AS k
          FROM ab_tests GROUP BY test_name, variant)
    GROUP BY test_name),
z AS (
    SELECT *,
           (CAST(control_k + treatment_k AS DOUBLE) / (control_n + treatment_n)) AS p
    FROM s),
zz AS (
    SELECT *, sqrt(p * (1 - p) * (1.0 / control_n + 1.0 / treatment_n)) AS se FROM z)
SELECT test_name, control_n, control_k, treatment_n, treatment_k,
       CASE WHEN se > 0 THEN (CAST(treatment_k AS DOUBLE) / treatment_n - CAST(control_k AS DOUBLE) / control_n) / se END
           AS z_score,
       CASE WHEN se > 0 THEN abs((CAST(treatment_k AS DOUBLE) / treatment_n - CAST(control_k AS DOUBLE) / control_n) / se) >= 1.96 END
           AS significant
FROM zz
"""


def hash_sql(salt: str, key: str) -> str:
    """First 8 hex digits of md5(salt:key) as an unsigned integer."""
    return f"CAST(('0x' || substr(md5('{salt}:' || {key}), 1, 8)) AS BIGINT)"


def enrol_select(visitors: str, fraction: float = 0.3) -> str:
    return f"""
    SELECT visitor_id, enrol_hash FROM (
        SELECT visitor_id, {hash_sql('enrol', 'visitor_id')} AS enrol_hash,
               row_number() OVER (ORDER BY {hash_sql('enrol', 'visitor_id')}, visitor_id) AS rn,
               COUNT(*) OVER () AS n
        FROM (SELECT DISTINCT visitor_id FROM {visitors} WHERE visitor_id IS NOT NULL))
    WHERE rn <= floor({fraction} * n)"""


def arms_select(enrolled: str) -> str:
    return f"""
    SELECT visitor_id,
           (['annual_plan_nudge', 'checkout_copy', 'onboarding_tour'])[{hash_sql('test', 'visitor_id')} % 3 + 1] AS test_name,
           CASE WHEN {hash_sql('variant', 'visitor_id')} % 2 = 0 THEN 'control' ELSE 'treatment' END AS variant
    FROM {enrolled}"""


ENROL_SAMPLE_SQL = enrol_select("funnel_events")

ASSIGN_ARMS_SQL = f"WITH enrolled AS ({enrol_select('funnel_events')}) {arms_select('enrolled')}"

AB_POWER_ANALYSIS_SQL = f"""
WITH s AS (
    SELECT test_name,
           MAX(CASE WHEN variant = 'control' THEN n END) AS control_n,
           MAX(CASE WHEN variant = 'control' THEN k END) AS control_k,
           MAX(CASE WHEN variant = 'treatment' THEN n END) AS treatment_n,
           MAX(CASE WHEN variant = 'treatment' THEN k END) AS treatment_k
    FROM (SELECT test_name, variant, CAST(COUNT(*) AS BIGINT) AS n,
                 CAST(COUNT(*) FILTER (WHERE {flag_sql('converted')}) AS BIGINT) AS k
          FROM ab_tests GROUP BY test_name, variant)
    GROUP BY test_name),
r AS (SELECT *, CAST(control_k AS DOUBLE) / control_n AS pc, CAST(treatment_k AS DOUBLE) / treatment_n AS pt FROM s),
m AS (SELECT *, (CAST(100.0 AS DOUBLE) * (CAST(1.959963984540054 AS DOUBLE) + CAST(0.8416212335729143 AS DOUBLE))) * sqrt(pc * (1 - pc) * (1.0 / control_n + 1.0 / treatment_n)) AS mde,
             100.0 * (pt - pc) AS lift FROM r)
SELECT test_name, control_n, treatment_n, ROUND(100.0 * pc, 2) AS control_rate, ROUND(lift, 2) AS observed_lift_pp,
       ROUND(mde, 2) AS mde_pp, CASE WHEN mde IS NOT NULL THEN abs(lift) >= mde END AS lift_detectable
FROM m
"""
