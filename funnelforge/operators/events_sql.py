"""Reference SQL (DuckDB dialect) for the click-stream queries.

Each constant computes one query's full result from the raw ``web_events``
view; tests compare the Spark operators with them.  The funnel build here
joins each visitor's landing with later step events, a different
formulation from the window plan Spark runs.
"""

from __future__ import annotations


WEB_EVENTS_DEDUP_SQL = """
SELECT event_id, visitor_id, event_type, event_ts, received_ts, partner_id, channel, device, country,
       page_path, props
FROM web_events
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_ts) = 1
"""

_UTC_DAY = "CAST(timezone('UTC', event_ts) AS DATE)"

FUNNEL_FROM_EVENTS_CTE = f"""
dedup AS ({WEB_EVENTS_DEDUP_SQL}),
ev AS (
    SELECT visitor_id, lower(event_type) AS kind, {_UTC_DAY} AS day, event_ts, event_id,
           partner_id, channel, country, device, props
    FROM dedup WHERE visitor_id IS NOT NULL AND event_type IS NOT NULL),
landing AS (
    SELECT visitor_id, day AS landing_date, partner_id, channel, country, device, props
    FROM ev WHERE kind = 'landing'
    QUALIFY row_number() OVER (PARTITION BY visitor_id ORDER BY event_ts, event_id) = 1),
signup AS (
    SELECT l.visitor_id, min(e.day) AS signup_date FROM landing l JOIN ev e
      ON e.visitor_id = l.visitor_id AND e.kind = 'signup'
     AND e.day BETWEEN l.landing_date AND l.landing_date + 3
    GROUP BY l.visitor_id),
trial AS (
    SELECT s.visitor_id, min(e.day) AS trial_date FROM signup s JOIN ev e
      ON e.visitor_id = s.visitor_id AND e.kind = 'trial_start'
     AND e.day BETWEEN s.signup_date + 1 AND s.signup_date + 7
    GROUP BY s.visitor_id),
paid AS (
    SELECT t.visitor_id, min(e.day) AS paid_date FROM trial t JOIN ev e
      ON e.visitor_id = t.visitor_id AND e.kind = 'payment'
     AND e.day BETWEEN t.trial_date + 7 AND t.trial_date + 30
    GROUP BY t.visitor_id),
visitors AS (
    SELECT l.visitor_id, l.partner_id, l.channel, l.country, l.device, l.landing_date,
           s.signup_date, t.trial_date, p.paid_date,
           s.signup_date IS NOT NULL AS signed_up,
           t.trial_date IS NOT NULL AS started_trial,
           p.paid_date IS NOT NULL AS converted_paid,
           CASE WHEN json_valid(l.props) THEN json_extract_string(l.props, '$.utm_campaign') END AS utm_campaign
    FROM landing l
    LEFT JOIN signup s USING (visitor_id)
    LEFT JOIN trial t USING (visitor_id)
    LEFT JOIN paid p USING (visitor_id))"""

FUNNEL_FROM_EVENTS_SQL = f"WITH {FUNNEL_FROM_EVENTS_CTE} SELECT * EXCLUDE (utm_campaign) FROM visitors"


DAILY_ACTIVE_VISITORS_SQL = f"""
SELECT {_UTC_DAY} AS day, partner_id,
       CAST(COUNT(DISTINCT visitor_id) AS BIGINT) AS active_visitors,
       CAST(COUNT(DISTINCT event_id) AS BIGINT) AS n_events
FROM web_events WHERE visitor_id IS NOT NULL
GROUP BY 1, 2
"""

LATE_ARRIVAL_PROFILE_SQL = f"""
WITH d AS ({WEB_EVENTS_DEDUP_SQL}),
x AS (SELECT {_UTC_DAY} AS event_day,
             (epoch_us(received_ts) - epoch_us(event_ts)) / 1000000.0 AS delay FROM d)
SELECT event_day, CAST(COUNT(*) AS BIGINT) AS n_events,
       CAST(COUNT(*) FILTER (WHERE delay > 3600) AS BIGINT) AS n_late_1h,
       CAST(COUNT(*) FILTER (WHERE delay > 172800) AS BIGINT) AS n_late_2d,
       max(delay) / 3600.0 AS max_delay_hours
FROM x GROUP BY event_day
"""

VISITOR_SESSIONS_SQL = f"""
WITH ev AS (
    SELECT *, lower(event_type) AS kind, split_part(page_path, '?', 1) AS page,
           coalesce(event_ts - lag(event_ts) OVER w > INTERVAL 30 MINUTE, TRUE) AS opens
    FROM ({WEB_EVENTS_DEDUP_SQL}) WHERE visitor_id IS NOT NULL
    WINDOW w AS (PARTITION BY visitor_id ORDER BY event_ts, event_id)),
numbered AS (
    SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY visitor_id ORDER BY event_ts, event_id) AS session FROM ev)
SELECT visitor_id, min(event_ts), max(event_ts), count(*), first(page ORDER BY event_ts, event_id),
       last(page ORDER BY event_ts, event_id), first(channel ORDER BY event_ts, event_id) FILTER (WHERE kind = 'landing'),
       coalesce(bool_or(kind = 'signup'), FALSE)
FROM numbered GROUP BY visitor_id, session
"""

ROBOT_TRAFFIC_SQL = f"""
WITH d AS (SELECT *, lower(event_type) AS kind, {_UTC_DAY} AS day FROM ({WEB_EVENTS_DEDUP_SQL})),
robots AS (
    SELECT visitor_id FROM d WHERE visitor_id IS NOT NULL GROUP BY visitor_id
    HAVING count(*) >= 100 AND count(*) FILTER (WHERE kind NOT IN ('landing', 'page_view')) = 0)
SELECT partner_id, day, count(*), count(r.visitor_id), count(*) FILTER (WHERE kind = 'landing'),
       count(r.visitor_id) FILTER (WHERE kind = 'landing'), count(DISTINCT r.visitor_id)
FROM d LEFT JOIN robots r USING (visitor_id) GROUP BY partner_id, day
"""
