"""Reference SQL (DuckDB dialect) for experiments followed over time."""

from funnelforge.operators.silver_sql import date_sql, flag_sql

_ENROLLED_CTE = f"""
joined AS (
    SELECT visitor_id, test_name, variant, CAST(timezone('UTC', exposed_at) AS DATE) AS joined FROM ab_exposures
    WHERE variant IN ('control', 'treatment')
    QUALIFY row_number() OVER (PARTITION BY visitor_id, test_name ORDER BY exposed_at, exposure_id) = 1),
payers AS (SELECT visitor_id, {date_sql('paid_date')} AS day FROM funnel_events WHERE {flag_sql('converted_paid')}),
enrolled AS (
    SELECT j.*, (SELECT min(day) FROM payers p WHERE p.visitor_id = j.visitor_id AND day >= joined) AS paid FROM joined j)"""

AB_SEQUENTIAL_MONITORING_SQL = f"""
WITH {_ENROLLED_CTE},
days AS (SELECT test_name, joined AS day FROM enrolled UNION SELECT test_name, paid FROM enrolled WHERE paid IS NOT NULL),
counts AS (
    SELECT d.test_name, d.day,
           count(*) FILTER (WHERE variant = 'control' AND joined <= day) AS cn,
           count(*) FILTER (WHERE variant = 'control' AND paid <= day) AS ck,
           count(*) FILTER (WHERE variant = 'treatment' AND joined <= day) AS tn,
           count(*) FILTER (WHERE variant = 'treatment' AND paid <= day) AS tk
    FROM days d JOIN enrolled e USING (test_name) GROUP BY ALL),
moments AS (
    SELECT *, (ck + tk) / (cn + tn) AS p, p * (1 - p) * (1 / cn + 1 / tn) AS v, tk / tn - ck / cn AS d, 0.0001::DOUBLE AS t FROM counts),
ratios AS (
    SELECT *, CASE WHEN cn < 100 OR tn < 100 OR v = 0 THEN 1 ELSE sqrt((v + t) / v) * exp(-t * d * d / (2 * v * (v + t))) END AS q
    FROM moments)
SELECT test_name, day, cn, ck, tn, tk,
       least(1, min(q) OVER (PARTITION BY test_name ORDER BY day)) AS p_value, p_value <= 0.05 AS can_stop
FROM ratios
"""

AB_CONVERSION_DELAY_SQL = f"""
WITH {_ENROLLED_CTE},
delays AS (
    SELECT *, paid - joined AS delay, count(paid) OVER (PARTITION BY test_name, variant) AS n,
           count(paid) OVER (PARTITION BY test_name, variant ORDER BY paid - joined NULLS LAST) AS until
    FROM enrolled)
SELECT test_name, variant, count(*), count(paid), round(avg(delay) * 10) / 10, round(median(delay) * 10) / 10,
       min(delay) FILTER (WHERE until * 10 >= n * 9)
FROM delays GROUP BY test_name, variant
"""
