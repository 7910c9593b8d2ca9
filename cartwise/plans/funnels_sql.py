"""DuckDB reference queries for the funnel jobs."""

from cartwise.plans.catalogue_sql import VERSIONS, as_of_join_sql
from cartwise.plans.shared_sql import (
    FEATURES,
    SESSIONS,
    chi_square_tail,
    round_ratio_half_up,
    normal_tail,
)

BUILD_SESSION_FUNNELS = f"""
WITH {SESSIONS}
SELECT session_id, visitorid, session_start, session_end, session_duration_seconds,
       COLUMNS('^has_'), COLUMNS('^first_'), invalid_reason, valid_funnel
FROM sessions
"""

_FUNNEL_RATE_AGGREGATES = f"""
    count(*) AS total_sessions, count(*) FILTER (valid_funnel = 1) AS valid_sessions,
    count(*) FILTER (valid_funnel = 1 AND views > 0) AS with_view,
    count(*) FILTER (valid_funnel = 1 AND addtocarts > 0) AS with_addtocart,
    count(*) FILTER (valid_funnel = 1 AND transactions > 0) AS with_transaction,
    {round_ratio_half_up("100 * with_transaction", "valid_sessions")} AS valid_session_conversion_pct,
    {round_ratio_half_up("100 * with_addtocart", "with_view")} AS view_to_cart_pct_valid,
    {round_ratio_half_up("100 * with_transaction", "with_addtocart")} AS cart_to_transaction_pct_valid
"""

FUNNEL_KPI_LOCK = f"""
WITH {SESSIONS}
SELECT * EXCLUDE (with_view, with_addtocart, with_transaction) FROM (SELECT {_FUNNEL_RATE_AGGREGATES} FROM sessions)
"""

WEEKLY_FUNNEL_RATES = f"""
WITH {SESSIONS}
SELECT date_trunc('week', session_start)::DATE AS week_start, {_FUNNEL_RATE_AGGREGATES} FROM sessions GROUP BY 1
"""

_SESSION_SHARE_AGGREGATES = f"count(*) AS sessions, {round_ratio_half_up('100 * count(*)', 'sum(count(*)) OVER ()')} AS pct_of_sessions"

FUNNEL_VALIDITY = f"""
WITH {SESSIONS} SELECT ifnull(invalid_reason, 'VALID') AS funnel_status, {_SESSION_SHARE_AGGREGATES} FROM sessions GROUP BY 1
"""

FUNNEL_DROPOFF = f"""
WITH {SESSIONS}
SELECT ['Dropped after view', 'Dropped after addtocart', 'Converted'][1 + has_addtocart + target]
           AS funnel_outcome,
       {_SESSION_SHARE_AGGREGATES}
FROM valid_sessions GROUP BY 1
"""

FUNNEL_STAGE_COUNTS = f"""
WITH {SESSIONS},
reached AS (
    SELECT 'full' AS funnel,
           [count(*), count(first_view_time), count(first_addtocart_time), count(first_transaction_time)] AS n
    FROM valid_sessions
    UNION ALL
    SELECT 'early', [count(*), count(*) FILTER (views_so_far > 0), count(*) FILTER (addtocarts_so_far > 0),
                     count(first_transaction_time)]
    FROM valid_sessions
)
SELECT funnel, ['session', 'view', 'addtocart', 'transaction'][step] AS stage,
       list_min(n[:step]) AS sessions, 100 * list_min(n[:step]) / nullif(n[1], 0) AS pct_of_sessions,
       list_min(n[:step - 1]) - list_min(n[:step]) AS lost,
       100 * lost / nullif(list_min(n[:step - 1]), 0) AS lost_pct
FROM (SELECT *, unnest([1, 2, 3, 4]) AS step FROM reached)
"""

BEHAVIOUR_BY_OUTCOME = f"""
WITH {SESSIONS}
SELECT has_transaction, count(*) AS sessions,
       {round_ratio_half_up("sum(session_duration_seconds)", "60 * count(*)")} AS avg_session_minutes,
       {round_ratio_half_up("sum(total_events)", "count(*)")} AS avg_events_per_session
FROM valid_sessions GROUP BY 1
"""

CONVERSION_SPEED = f"""
WITH {SESSIONS},
buyers AS (
    SELECT *, date_diff('second', first_view_time, first_transaction_time) AS seconds,
           CASE WHEN seconds < 300 THEN 'fast' WHEN seconds <= 1800 THEN 'medium' ELSE 'slow' END AS speed
    FROM valid_sessions WHERE target = 1
)
SELECT coalesce(speed, 'all') AS band, count(*) AS sessions,
       avg(seconds) / 60 AS avg_minutes_to_convert, median(seconds) / 60 AS median_minutes_to_convert,
       avg(date_diff('second', first_view_time, first_addtocart_time)) AS avg_view_to_cart_seconds,
       avg(date_diff('second', first_addtocart_time, first_transaction_time)) AS avg_cart_to_purchase_seconds
FROM buyers GROUP BY ROLLUP (speed) HAVING count(*) > 0
"""

VISITOR_FREQUENCY = f"""
WITH {SESSIONS}
SELECT CASE WHEN visits > 10 THEN 'Power User' WHEN visits > 3 THEN 'Regular'
            WHEN visits > 1 THEN 'Occasional' ELSE 'One-time' END AS band,
       count(*) AS visitors, 100 * count(*) / sum(count(*)) OVER () AS pct_of_visitors,
       sum(visits)::BIGINT AS sessions, avg(visits) AS avg_sessions
FROM (SELECT count(*) AS visits FROM valid_sessions GROUP BY visitorid) GROUP BY 1
"""

_CONVERSION_AGGREGATES = "count(*) AS sessions, sum(target)::BIGINT AS conversions, sum(target) / count(*) AS conv_rate"

CONVERSION_BY_HOUR = f"""
WITH {SESSIONS},
hours AS (SELECT hour(session_start)::INT AS hour, {_CONVERSION_AGGREGATES} FROM valid_sessions GROUP BY 1)
SELECT *, hour = (SELECT first(hour ORDER BY conv_rate DESC, hour) FROM hours) AS is_peak,
       hour = (SELECT first(hour ORDER BY conv_rate, hour) FROM hours) AS is_trough
FROM hours
"""

CONVERSION_BY_WEEKDAY = f"""
WITH {SESSIONS}
SELECT *, 100 * abs(workday_rate - weekend_rate) AS gap_points
FROM (
    SELECT (isodow(session_start) - 1)::INT AS weekday, dayname(session_start) AS day_name, {_CONVERSION_AGGREGATES},
           (SELECT avg(target) FROM valid_sessions WHERE isodow(session_start) <= 5) AS workday_rate,
           (SELECT avg(target) FROM valid_sessions WHERE isodow(session_start) > 5) AS weekend_rate
    FROM valid_sessions GROUP BY 1, 2
)
"""

CONVERSION_HEATMAP = f"""
WITH {SESSIONS}
SELECT (isodow(session_start) - 1)::INT AS weekday, hour(session_start)::INT AS hour, {_CONVERSION_AGGREGATES}
FROM valid_sessions GROUP BY 1, 2
"""

DAILY_CONVERSION_TREND = f"""
WITH {SESSIONS},
days AS (
    SELECT session_start::DATE AS session_date, count(*) AS all_sessions,
           count(*) FILTER (valid_funnel = 1) AS valid_sessions,
           count(*) FILTER (valid_funnel = 1 AND transactions > 0) AS conversions,
           avg(has_transaction) FILTER (valid_funnel = 1) AS conv_rate
    FROM sessions GROUP BY 1
)
SELECT *, avg(conv_rate) OVER (ORDER BY session_date ROWS 6 PRECEDING) AS conv_rate_ma7
FROM days WHERE conv_rate IS NOT NULL
UNION ALL
SELECT *, NULL FROM days WHERE conv_rate IS NULL
"""

HOUR_CONVERSION_CHI_SQUARE = f"""
WITH {SESSIONS},
hours AS (
    SELECT count(*) AS n, sum(target) AS bought, sum(sum(target)) OVER () / sum(count(*)) OVER () AS rate,
           count(*) OVER () AS hour_count
    FROM valid_sessions GROUP BY hour(session_start)
),
cells AS (
    SELECT unnest([bought, n - bought]) AS observed, unnest([n * rate, n * (1 - rate)]) AS expected,
           if(rate IN (0, 1), 0, hour_count - 1) AS degrees
    FROM hours
),
test AS (
    SELECT coalesce(sum(observed), 0)::BIGINT AS sessions,
           coalesce(max(degrees), 0)::INT AS degrees_of_freedom,
           coalesce(sum(pow(greatest(abs(observed - expected) - if(degrees = 1, 0.5, 0), 0), 2)
                        / nullif(expected, 0)) FILTER (degrees > 0), 0) AS chi_square
    FROM cells
)
SELECT *, if(degrees_of_freedom = 0, 1, {chi_square_tail("chi_square", "degrees_of_freedom")}) AS p_value
FROM test
"""

WEEKEND_MANN_WHITNEY = f"""
WITH {SESSIONS},
ranks AS (
    SELECT isodow(session_start) <= 5 AS workday, count(*) OVER (PARTITION BY target) AS tied,
           rank() OVER (ORDER BY target) + (tied - 1) / 2 AS mid_rank
    FROM valid_sessions
),
test AS (
    SELECT count(*) FILTER (workday) AS a, count(*) FILTER (NOT workday) AS b, count(*) AS n,
           if(a * b > 0, sum(mid_rank) FILTER (workday) - a * (a + 1) / 2, NULL) AS u,
           a * b / 12 * (n + 1 - sum(tied * tied - 1) / nullif(n * (n - 1), 0)) AS variance,
           greatest(abs(u - a * b / 2) - 0.5, 0) / sqrt(nullif(variance, 0)) AS z
    FROM ranks
)
SELECT a AS workday_sessions, b AS weekend_sessions, u AS u_statistic, {normal_tail("z", sides=2)} AS p_value
FROM test
"""

STRATIFIED_FUNNELS = f"""
WITH {FEATURES}, {VERSIONS},
placed AS (
    SELECT session_id, event_type, unnest(['user_type', 'part_of_day', 'category']) AS dimension,
           unnest([user_type, part_of_day, categoryid_then.whole::VARCHAR]) AS segment
    FROM numbered e {as_of_join_sql("categoryid")} JOIN features USING (session_id)
),
reached AS (SELECT dimension, segment, list(event_type) AS stages FROM placed GROUP BY 1, 2, session_id)
SELECT dimension, segment, count(*) AS view_sessions,
       count(*) FILTER ('addtocart' IN stages) AS cart_sessions,
       count(*) FILTER ('addtocart' IN stages AND 'transaction' IN stages) AS purchase_sessions,
       {round_ratio_half_up("100 * cart_sessions", "view_sessions")} AS view_to_cart_pct,
       {round_ratio_half_up("100 * purchase_sessions", "cart_sessions")} AS cart_to_transaction_pct,
       {round_ratio_half_up("100 * purchase_sessions", "view_sessions")} AS conversion_pct
FROM reached WHERE segment IS NOT NULL AND 'view' IN stages GROUP BY 1, 2
"""
