"""DuckDB reference queries for the streaming jobs' output after all input is processed."""

from cartwise.plans.shared_sql import EVENTS, build_session_ctes

_ON_TIME_SESSIONS = f"""{EVENTS},
punctual AS (SELECT * FROM events_clean WHERE load_timestamp <= event_datetime + INTERVAL 3600 SECOND),
{build_session_ctes("punctual")}"""

STREAM_CLEAN_EVENTS = f"WITH {EVENTS} SELECT * FROM events_clean"

STREAM_HOURLY_ACTIVITY = f"""
WITH {EVENTS}
SELECT date_trunc('hour', event_datetime) AS hour_start, count(*) FILTER (event_type = 'view') AS views,
       count(*) FILTER (event_type = 'addtocart') AS addtocarts,
       count(*) FILTER (event_type = 'transaction') AS transactions
FROM events_clean GROUP BY 1
"""

STREAM_CART_ABANDONMENT = f"""
WITH {_ON_TIME_SESSIONS}
SELECT visitorid, session_start, session_end, addtocarts, session_end + INTERVAL 1800 SECOND AS trigger_time
FROM sessions WHERE addtocarts > 0 AND transactions = 0
"""

STREAM_DECISION_COUNTS = f"""
WITH {_ON_TIME_SESSIONS}
SELECT visitorid, session_start, session_start + INTERVAL 300 SECOND AS decision_time,
       views_so_far + addtocarts_so_far AS events_so_far, views_so_far, addtocarts_so_far
FROM sessions
"""
