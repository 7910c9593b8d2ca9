"""DuckDB reference queries for the event and session jobs."""

from cartwise.plans.shared_sql import EVENTS, SESSIONS, round_ratio_half_up, quantile

CLEAN_EVENTS_WITHOUT_IDS = (
    f"WITH {EVENTS} SELECT * EXCLUDE (load_timestamp) FROM events_clean"
)

SESSIONIZE_EVENTS = f"""
WITH {SESSIONS}
SELECT visitorid, event_ts_ms, event_datetime, event_type, itemid, transactionid,
       session_id, session_seq, event_order_in_session
FROM numbered
"""

BUILD_SESSIONS = f"""
WITH {SESSIONS}
SELECT session_id, visitorid, session_start, session_end, session_duration_seconds,
       total_events, views, addtocarts, transactions, has_transaction
FROM sessions
"""

SESSION_OVERVIEW = f"""
WITH {SESSIONS}
SELECT count(*) AS total_sessions, count(DISTINCT visitorid) AS unique_visitors,
       {round_ratio_half_up("sum(session_duration_seconds)", "60 * count(*)")} AS avg_session_minutes,
       min(session_start) AS first_session, max(session_start) AS last_session,
       {round_ratio_half_up("100 * sum(has_transaction)", "count(*)")} AS conversion_pct
FROM sessions
"""

SESSIONS_PER_DAY = f"""
WITH {SESSIONS} SELECT session_start::DATE AS session_date, count(*) AS sessions FROM sessions GROUP BY ALL
"""

SESSION_ANOMALIES = f"""
WITH {SESSIONS}
SELECT session_id, visitorid, session_duration_seconds, total_events,
       transactions > 0 AND views = 0 AS purchase_without_view,
       transactions > 1 AS multiple_purchases, session_duration_seconds > 14400 AS very_long
FROM sessions
WHERE purchase_without_view OR multiple_purchases OR very_long
"""

_DURATIONS = "durations AS (SELECT list_sort(list(session_duration_seconds)) AS seconds FROM valid_sessions)"

DURATION_PERCENTILE_CURVE = f"""
WITH {SESSIONS}, {_DURATIONS}
SELECT percentile::INT AS percentile, {quantile("seconds", "percentile", 100)} / 60 AS duration_minutes
FROM (SELECT seconds, unnest(range(0, 101, 5)) AS percentile FROM durations)
"""

DURATION_OUTLIERS = f"""
WITH {SESSIONS}, {_DURATIONS}
SELECT * FROM (
    SELECT session_id, session_duration_seconds,
           (SELECT {quantile("seconds", 99, 100)} FROM durations) AS threshold_seconds
    FROM valid_sessions
)
WHERE session_duration_seconds > threshold_seconds
"""

PARAMETERISED_SESSION_QUERY = f"""
WITH {SESSIONS}
SELECT session_id, session_duration_seconds, addtocarts, first_addtocart_time, has_transaction
FROM valid_sessions WHERE addtocarts >= 1 AND session_duration_seconds > 300
"""

EXPORT_SESSION_EXTRACTS = f"""
WITH {SESSIONS}
SELECT metric, value AS table_value, value AS extract_value, true AS matches
FROM (
    SELECT 'sessions', count(*) FROM sessions
    UNION ALL SELECT 'visitors', count(DISTINCT visitorid) FROM events_clean
    UNION ALL SELECT 'events', count(*) FROM events_clean
    UNION ALL SELECT 'funnels', count(*) FROM sessions
    UNION ALL SELECT 'valid_sessions', count(*) FROM valid_sessions
    UNION ALL SELECT 'valid_carts', count(*) FROM valid_sessions WHERE addtocarts > 0
    UNION ALL SELECT 'valid_purchases', count(*) FROM valid_sessions WHERE transactions > 0
) AS metrics (metric, value)
"""
