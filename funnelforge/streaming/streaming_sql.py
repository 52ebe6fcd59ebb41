"""Reference SQL (DuckDB dialect) for the final state of the streaming jobs.

Once all input has been processed, each streaming job must hold the same
rows as one batch query over the whole input; these statements are those
batch queries over the raw views ``web_events``, ``ab_tests``,
``funnel_events`` and ``funnel_updates``.
"""

from __future__ import annotations

from funnelforge.operators.events_sql import FUNNEL_FROM_EVENTS_CTE, WEB_EVENTS_DEDUP_SQL
from funnelforge.operators.silver_sql import SILVER_UPSERT_FROM_UPDATES_SQL, flag_sql

# First deliveries that are neither over 48 h late nor more than 5 minutes "early".
COUNTED_EVENTS_CTE = f"""
counted AS (
    SELECT * FROM ({WEB_EVENTS_DEDUP_SQL})
    WHERE (epoch_us(received_ts) - epoch_us(event_ts)) <= 172800000000
      AND (epoch_us(event_ts) - epoch_us(received_ts)) <= 300000000)"""

STREAM_EVENTS_TO_BRONZE_SQL = WEB_EVENTS_DEDUP_SQL

STREAM_LANDING_COUNTS_HOURLY_SQL = f"""
WITH {COUNTED_EVENTS_CTE}
SELECT CAST(date_trunc('hour', timezone('UTC', event_ts)) AS TIMESTAMP) AS window_start, channel,
       CAST(COUNT(*) AS BIGINT) AS n_landings, CAST(COUNT(DISTINCT visitor_id) AS BIGINT) AS n_visitors
FROM counted WHERE lower(event_type) = 'landing'
GROUP BY 1, 2
"""

STREAM_STEP_COUNTS_DAILY_SQL = f"""
WITH {COUNTED_EVENTS_CTE}
SELECT CAST(timezone('UTC', event_ts) AS DATE) AS day, lower(event_type) AS event_type,
       CAST(COUNT(*) AS BIGINT) AS n_events, CAST(COUNT(DISTINCT visitor_id) AS BIGINT) AS n_visitors
FROM counted WHERE event_type IS NOT NULL
GROUP BY 1, 2
"""

STREAM_VISITOR_FUNNEL_STATE_SQL = "WITH " + FUNNEL_FROM_EVENTS_CTE.replace(
    f"dedup AS ({WEB_EVENTS_DEDUP_SQL})", COUNTED_EVENTS_CTE.replace("counted AS", "dedup AS", 1), 1
) + " SELECT * EXCLUDE (utm_campaign) FROM visitors"

STREAM_AB_RUNNING_STATS_SQL = f"""
SELECT test_name, variant, CAST(COUNT(*) AS BIGINT) AS n_visitors,
       CAST(SUM(CAST({flag_sql('converted')} AS INT)) AS BIGINT) AS n_converted,
       ROUND(100.0 * SUM(CAST({flag_sql('converted')} AS INT)) / COUNT(*), 2) AS conversion_rate
FROM ab_tests GROUP BY test_name, variant
"""

STREAM_FUNNEL_UPDATES_MERGE_SQL = SILVER_UPSERT_FROM_UPDATES_SQL
