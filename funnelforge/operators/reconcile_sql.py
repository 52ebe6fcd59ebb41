"""Reference SQL (DuckDB dialect) for the comparison of partner records with the click-stream."""

from funnelforge.operators.events_sql import FUNNEL_FROM_EVENTS_SQL
from funnelforge.operators.silver_sql import SILVER_UPSERT_FROM_UPDATES_SQL

_STEPS = {"visit": ("TRUE", "landing_date"), "signup": ("signed_up", "signup_date"), "trial": ("started_trial", "trial_date"), "paid": ("converted_paid", "paid_date")}


def _side(table: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT visitor_id, partner_id, '{step}' AS step, coalesce({flag}, FALSE) AS has, {day} AS day FROM ({table})" for step, (flag, day) in _STEPS.items()
    )


PARTNER_EVENT_RECONCILIATION_SQL = f"""
WITH p AS ({_side(SILVER_UPSERT_FROM_UPDATES_SQL)}),
e AS ({_side(FUNNEL_FROM_EVENTS_SQL)})
SELECT CASE WHEN p.visitor_id IS NULL THEN e.partner_id ELSE p.partner_id END AS partner_id, step,
       count(*) FILTER (WHERE p.has AND e.has), count(*) FILTER (WHERE p.has AND e.has IS NOT TRUE),
       count(*) FILTER (WHERE e.has AND p.has IS NOT TRUE), count(*) FILTER (WHERE p.has AND e.has AND p.day = e.day)
FROM p FULL JOIN e USING (visitor_id, step)
GROUP BY ALL
"""
