"""Reference SQL (DuckDB dialect) for the silver-level queries.

Each constant computes one query's full result from the raw tables,
registered as views named ``funnel_events``, ``ab_tests``,
``funnel_updates`` and ``web_events``.  Tests compare the Spark operators
with these statements; they are independent formulations, not the plan
Spark runs.
"""

from __future__ import annotations

RAW_COLUMNS = (
    "event_id, visitor_id, partner_id, channel, country, device, landing_date, visited, signed_up, "
    "signup_date, started_trial, trial_date, converted_paid, paid_date, visit_to_signup, "
    "signup_to_trial, trial_to_paid"
)


def flag_sql(c: str) -> str:
    return (
        f"CASE WHEN lower({c}) IN ('true', 't', '1', 'yes') THEN TRUE "
        f"WHEN lower({c}) IN ('false', 'f', '0', 'no') THEN FALSE END"
    )


def date_sql(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}|[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}') "
        f"THEN TRY_CAST(replace({c}, '/', '-') AS DATE) END"
    )


def typed_sql(source: str) -> str:
    """Parsed dates and flags of raw records from ``source``."""
    return f"""
    SELECT event_id, visitor_id, partner_id, channel, country, device,
           {date_sql('landing_date')} AS landing_date,
           {date_sql('signup_date')} AS signup_date,
           {date_sql('trial_date')} AS trial_date,
           {date_sql('paid_date')} AS paid_date,
           {flag_sql('visited')} AS visited,
           {flag_sql('signed_up')} AS signed_up,
           {flag_sql('started_trial')} AS started_trial,
           {flag_sql('converted_paid')} AS converted_paid
    FROM {source}"""


def silver_sql(source: str) -> str:
    return f"""
    SELECT *,
           CAST(date_diff('day', landing_date, signup_date) AS BIGINT) AS time_to_signup_days,
           CAST(date_diff('day', signup_date, trial_date) AS BIGINT) AS time_to_trial_days,
           CAST(date_diff('day', trial_date, paid_date) AS BIGINT) AS time_to_paid_days,
           CASE WHEN converted_paid THEN 'converted' WHEN started_trial THEN 'trialing'
                WHEN signed_up THEN 'signed_up' ELSE 'visited' END AS funnel_stage,
           CASE WHEN converted_paid THEN NULL WHEN started_trial THEN 'trial_to_paid'
                WHEN signed_up THEN 'signup_to_trial' ELSE 'visit_to_signup' END AS dropped_at
    FROM ({typed_sql(source)})"""


# Silver rows of every raw visitor record, as a CTE named ``silver``.
SILVER_CTE = f"silver AS ({silver_sql('funnel_events')})"

SILVER_FUNNEL_ROWS_SQL = f"""
WITH {SILVER_CTE}
SELECT event_id, visitor_id, partner_id, channel, country, device, landing_date, signup_date,
       trial_date, paid_date, visited, signed_up, started_trial, converted_paid,
       time_to_signup_days, time_to_trial_days, time_to_paid_days, funnel_stage, dropped_at
FROM silver
"""

INTEGRITY_VIOLATION_ROWS_SQL = f"""
WITH {SILVER_CTE}
SELECT event_id, visitor_id, partner_id, landing_date, trial_date
FROM silver WHERE signed_up = FALSE AND started_trial = TRUE
"""

# The kept record of every visitor: the highest number after the id prefix.
KEPT_RECORD_CTE = f"""
kept_raw AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
                   PARTITION BY visitor_id
                   ORDER BY CAST(regexp_extract(event_id, '([0-9]+)$', 1) AS DECIMAL(38, 0)) DESC, event_id DESC,
                            {', '.join(c.strip() + ' DESC NULLS LAST' for c in RAW_COLUMNS.split(','))}) AS rn,
               count(*) OVER (PARTITION BY visitor_id) AS n_records
        FROM funnel_events)
    WHERE rn = 1),
kept AS ({silver_sql('kept_raw')})"""

FUNNEL_VISITOR_DEDUP_SQL = f"""
WITH {KEPT_RECORD_CTE}
SELECT k.visitor_id, k.event_id, r.n_records, k.funnel_stage, k.dropped_at
FROM kept k JOIN kept_raw r USING (visitor_id)
"""

SILVER_UPSERT_FROM_UPDATES_SQL = f"""
WITH versions AS (
    SELECT {RAW_COLUMNS}, CAST(NULL AS TIMESTAMPTZ) AS extracted_at FROM funnel_events
    UNION ALL
    SELECT {RAW_COLUMNS}, extracted_at FROM funnel_updates),
latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY visitor_id
            ORDER BY extracted_at DESC NULLS LAST,
                     {', '.join(c.strip() + ' DESC NULLS LAST' for c in RAW_COLUMNS.split(','))}) AS rn
        FROM versions)
    WHERE rn = 1),
enriched AS (
    SELECT s.*, l.extracted_at FROM ({silver_sql('latest')}) s
    JOIN latest l ON s.visitor_id = l.visitor_id)
SELECT visitor_id, event_id, partner_id, channel, country, device, landing_date, signup_date,
       trial_date, paid_date, signed_up, started_trial, converted_paid, funnel_stage, dropped_at,
       extracted_at
FROM enriched
"""

VISITOR_HISTORY_SCD2_SQL = f"""
WITH v AS (
    SELECT * FROM funnel_updates
    QUALIFY row_number() OVER (
        PARTITION BY visitor_id, extracted_at
        ORDER BY {', '.join(c.strip() + ' DESC NULLS LAST' for c in RAW_COLUMNS.split(','))}) = 1)
SELECT visitor_id,
       extracted_at AS valid_from,
       lead(extracted_at) OVER w AS valid_to,
       lead(extracted_at) OVER w IS NULL AS is_current,
       event_id,
       CASE WHEN {flag_sql('converted_paid')} THEN 'converted' WHEN {flag_sql('started_trial')} THEN 'trialing'
            WHEN {flag_sql('signed_up')} THEN 'signed_up' ELSE 'visited' END AS funnel_stage
FROM v
WINDOW w AS (PARTITION BY visitor_id ORDER BY extracted_at)
"""

FUNNEL_RECORD_QUARANTINE_SQL = f"""
WITH t AS (
    SELECT r.event_id, r.visitor_id,
           r.visited, r.signed_up, r.started_trial, r.converted_paid,
           r.visit_to_signup, r.signup_to_trial, r.trial_to_paid,
           r.signup_date AS signup_text, r.trial_date AS trial_text, r.paid_date AS paid_text,
           {date_sql('r.landing_date')} AS landing_d,
           {date_sql('r.signup_date')} AS signup_d,
           {date_sql('r.trial_date')} AS trial_d,
           {date_sql('r.paid_date')} AS paid_d
    FROM funnel_events r)
SELECT event_id, visitor_id,
       CASE
         WHEN landing_d IS NULL THEN 'bad_landing_date'
         WHEN (visited IS NOT NULL AND lower(visited) NOT IN ('true','t','1','yes','false','f','0','no'))
           OR (signed_up IS NOT NULL AND lower(signed_up) NOT IN ('true','t','1','yes','false','f','0','no'))
           OR (started_trial IS NOT NULL AND lower(started_trial) NOT IN ('true','t','1','yes','false','f','0','no'))
           OR (converted_paid IS NOT NULL AND lower(converted_paid) NOT IN ('true','t','1','yes','false','f','0','no'))
           OR (visit_to_signup IS NOT NULL AND lower(visit_to_signup) NOT IN ('true','t','1','yes','false','f','0','no'))
           OR (signup_to_trial IS NOT NULL AND lower(signup_to_trial) NOT IN ('true','t','1','yes','false','f','0','no'))
           OR (trial_to_paid IS NOT NULL AND lower(trial_to_paid) NOT IN ('true','t','1','yes','false','f','0','no'))
           THEN 'bad_flag'
         WHEN (signup_text IS NOT NULL AND signup_text NOT IN ('n/a', '') AND signup_d IS NULL)
           OR (trial_text IS NOT NULL AND trial_text NOT IN ('n/a', '') AND trial_d IS NULL)
           OR (paid_text IS NOT NULL AND paid_text NOT IN ('n/a', '') AND paid_d IS NULL)
           THEN 'bad_step_date'
         WHEN (coalesce({flag_sql('started_trial')}, FALSE) AND NOT coalesce({flag_sql('signed_up')}, FALSE))
           OR (coalesce({flag_sql('converted_paid')}, FALSE) AND NOT coalesce({flag_sql('started_trial')}, FALSE))
           THEN 'broken_nesting'
         WHEN coalesce(signup_d < landing_d, FALSE) OR coalesce(trial_d < landing_d, FALSE)
           OR coalesce(paid_d < landing_d, FALSE)
           THEN 'date_before_landing'
       END AS reason
FROM t
"""


def _profile_part(c: str, kind: str) -> str:
    if kind == "date":
        invalid = f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT regexp_full_match({c}, '\\s*') AND ({date_sql(c)}) IS NULL)"
    elif kind == "flag":
        invalid = (
            f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT regexp_full_match({c}, '\\s*') AND "
            f"lower({c}) NOT IN ('true','t','1','yes','false','f','0','no'))"
        )
    else:
        invalid = "0"
    return (
        f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, "
        f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS n_null, "
        f"CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND regexp_full_match({c}, '\\s*')) AS BIGINT) AS n_empty, "
        f"CAST({invalid} AS BIGINT) AS n_invalid, CAST(count(DISTINCT {c}) AS BIGINT) AS n_distinct "
        f"FROM funnel_events"
    )


_DATES = ("landing_date", "signup_date", "trial_date", "paid_date")
_FLAGS = ("visited", "signed_up", "started_trial", "converted_paid", "visit_to_signup", "signup_to_trial", "trial_to_paid")

FUNNEL_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    _profile_part(c.strip(), "date" if c.strip() in _DATES else "flag" if c.strip() in _FLAGS else "text")
    for c in RAW_COLUMNS.split(",")
)
