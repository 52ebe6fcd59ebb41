"""Reference SQL (DuckDB dialect) for the revenue reports."""

from funnelforge.operators.events_sql import FUNNEL_FROM_EVENTS_CTE

_PAYMENTS_CTE = f"""
{FUNNEL_FROM_EVENTS_CTE},
revenue AS (SELECT event_id, sum(amount_cents) AS cents FROM (SELECT DISTINCT * FROM charges) GROUP BY event_id),
payments AS (
    SELECT d.*, coalesce(r.cents, 0) AS cents FROM dedup d LEFT JOIN revenue r USING (event_id)
    WHERE lower(d.event_type) = 'payment')"""

RENEWAL_REVENUE_BY_PLAN_SQL = f"""
WITH {_PAYMENTS_CTE},
p AS (
    SELECT *, visitor_id IS NOT NULL AND row_number() OVER (PARTITION BY visitor_id ORDER BY event_ts, event_id) > 1 AS renewal
    FROM payments)
SELECT CAST(date_trunc('month', timezone('UTC', p.event_ts)) AS DATE) AS month, v.channel,
       CASE WHEN json_valid(p.props) THEN json_extract_string(p.props, '$.plan') END AS plan,
       count(*) AS n_payments, count(*) FILTER (WHERE renewal) AS n_renewals,
       CAST(sum(cents) AS BIGINT) AS revenue_cents,
       CAST(coalesce(sum(cents) FILTER (WHERE renewal), 0) AS BIGINT) AS renewal_revenue_cents
FROM p LEFT JOIN visitors v USING (visitor_id)
GROUP BY ALL
"""

CHANNEL_ATTRIBUTION_SQL = f"""
WITH {_PAYMENTS_CTE},
payers AS (SELECT visitor_id, min(event_ts) AS paid_at, sum(cents) AS cents FROM payments GROUP BY visitor_id),
touches AS (
    SELECT visitor_id, d.channel, cents, count(*) OVER (PARTITION BY visitor_id) AS n,
           row_number() OVER (PARTITION BY visitor_id ORDER BY event_ts, event_id) AS nth
    FROM dedup d JOIN payers USING (visitor_id)
    WHERE lower(event_type) = 'landing' AND event_ts <= paid_at)
SELECT channel, count(DISTINCT visitor_id), count(*) FILTER (WHERE nth = 1), count(*) FILTER (WHERE nth = n),
       sum(1.0::DOUBLE / n), sum(cents::DOUBLE / n)
FROM touches GROUP BY channel
"""
