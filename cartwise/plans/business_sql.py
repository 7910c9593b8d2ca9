"""DuckDB reference queries for the business value jobs."""

from cartwise.plans.catalogue_sql import VERSIONS, as_of_join_sql
from cartwise.plans.evaluation_sql import BUDGETS
from cartwise.plans.shared_sql import (
    EVENTS,
    FEATURES,
    SESSIONS,
    bin_number,
    quantile_edges,
)

TRAFFIC_SUMMARY = f"""
WITH {SESSIONS}
SELECT count(*) AS row_count, min(session_start) AS first_time, max(session_start) AS last_time,
       count(DISTINCT visitorid) AS distinct_visitorid, count(first_transaction_time) AS positives,
       avg(target) AS positive_rate,
       coalesce(30 * count(*) / (last_time::DATE - first_time::DATE + 1), 0) AS monthly_sessions
FROM valid_sessions
"""

BUSINESS_IMPACT_REPORT = f"""
WITH {BUDGETS}
SELECT model_name, share AS target_pct, monthly_sessions, hits / score_rank AS precision_at_k,
       monthly_sessions * share / 100 AS targeted, targeted * precision_at_k * 0.05 AS extra_conversions,
       85 * extra_conversions AS revenue, 0.5 * targeted AS cost, revenue - cost AS net_gain,
       100 * net_gain / nullif(cost, 0) AS roi_pct
FROM (SELECT *, (SELECT monthly_sessions FROM ({TRAFFIC_SUMMARY})) AS monthly_sessions FROM budgets)
"""

SEGMENT_LIFT = f"""
WITH {FEATURES},
quartiles AS (
    SELECT {quantile_edges("ladder", 4)} AS edges
    FROM (SELECT list_sort(list(engagement_score)) AS ladder FROM features)
)
SELECT dimension, segment, count(*) AS sessions, sum(target)::BIGINT AS conversions, avg(target) AS conv_rate,
       100 * (avg(target) / (SELECT nullif(avg(target), 0) FROM features) - 1) AS lift_pct
FROM (
    SELECT 'Day Type', if(is_weekend = 1, 'Weekend', 'Weekday'), target FROM features
    UNION ALL SELECT 'Part of Day', part_of_day, target FROM features
    UNION ALL SELECT 'User Type', user_type, target FROM features
    UNION ALL SELECT 'Engagement', 'Q' || {bin_number("engagement_score", "edges")}, target
              FROM (SELECT *, (SELECT edges FROM quartiles) AS edges FROM features)
) AS labelled (dimension, segment, target)
GROUP BY dimension, segment
"""

VISITOR_TYPE_CONVERSION = f"""
WITH {FEATURES}
SELECT user_type, n AS sessions, conversions, p AS conv_rate, (centre - reach) / scale AS low,
       (centre + reach) / scale AS high
FROM (
    SELECT user_type, count(*) AS n, sum(target)::BIGINT AS conversions, avg(target) AS p,
           1.959963984540054::DOUBLE AS z, p + z * z / (2 * n) AS centre, 1 + z * z / n AS scale,
           z * sqrt(p * (1 - p) / n + pow(z / (2 * n), 2)) AS reach
    FROM features GROUP BY user_type
)
"""


def _follow_up_purchase_sql(sessions_table: str) -> str:
    return f"""
    SELECT *, EXISTS (
        FROM {sessions_table} later
        WHERE later.visitorid = s.visitorid AND later.target = 1
          AND epoch_us(later.session_start) // 1000000 - epoch_us(s.session_start) // 1000000
              BETWEEN 0 AND 7 * 86400
    )::INT AS buys
    FROM {sessions_table} s"""


INTERVENTION_AUDIENCES = f"""
WITH {SESSIONS},
scored AS (FROM score_log WHERE conversion_prob BETWEEN 0 AND 1),
web AS ({_follow_up_purchase_sql("valid_sessions")}),
app AS ({_follow_up_purchase_sql("scored")})
SELECT audience, count(*) AS sessions, count(DISTINCT visitorid) AS visitors, avg(buys) AS conv_rate
FROM (
    SELECT 'cart_reminder' AS audience, visitorid, buys FROM web WHERE addtocarts > 0 AND target = 0
    UNION ALL SELECT 'exit_discount', visitorid, buys FROM web
              WHERE addtocarts_so_far = 0 AND views_so_far > 2
    UNION ALL SELECT 'live_chat', visitorid, buys FROM web
              WHERE addtocarts_so_far > 0 AND session_duration_seconds > 300
                AND coalesce(date_diff('second', session_start, first_transaction_time) > 300, true)
    UNION ALL SELECT 'free_shipping_hint', visitorid, buys FROM web WHERE addtocarts > 0
    UNION ALL SELECT 'recommendations', visitorid, buys FROM web WHERE views_so_far + addtocarts_so_far < 2
    UNION ALL SELECT 'urgency_notice', visitorid, buys FROM app WHERE 1 - conversion_prob >= 0.9
)
GROUP BY audience
"""

INTERVENTION_ROI_MONITOR = """
WITH decisions AS (
    SELECT *, date_trunc('week', make_timestamp(epoch_us(decided_at)))::DATE AS week_start,
           (SELECT coalesce(sum(amount_cents), 0) FROM (SELECT DISTINCT * FROM credited_orders) o
            WHERE o.decision_id = d.decision_id) AS cents
    FROM (SELECT DISTINCT * FROM intervention_log) d
),
weeks AS (
    SELECT offer, week_start, count(*) FILTER (treatment = 1) AS treated, count(*) - treated AS held_out,
           sum(if(treatment = 1, cents, 0)) / 100 AS treated_revenue,
           sum(if(treatment = 0, cents, 0)) / 100 AS held_out_revenue,
           coalesce(sum(cost_cents) FILTER (treatment = 1), 0) / 100 AS cost,
           treated_revenue - nullif(treated, 0) * held_out_revenue / nullif(held_out, 0)
               AS incremental_revenue,
           if(cost > 0, 100 * (incremental_revenue - cost) / cost, NULL) AS roi_pct,
           coalesce(round(roi_pct, 9) < 150, false) AS below_limit
    FROM decisions GROUP BY 1, 2
)
SELECT w.*, w.below_limit AND coalesce(earlier.below_limit, false) AS roi_alert
FROM weeks w LEFT JOIN weeks earlier ON earlier.offer = w.offer AND earlier.week_start = w.week_start - 7
"""

ABANDONED_CART_VALUE = f"""
WITH {SESSIONS}, {VERSIONS},
left_in_cart AS (
    SELECT session_id, session_start, itemid, min(event_ts_ms) AS event_ts_ms
    FROM numbered JOIN valid_sessions USING (session_id)
    WHERE event_type = 'addtocart' AND itemid IS NOT NULL AND target = 0
    GROUP BY ALL
)
SELECT session_start::DATE AS session_date, count(DISTINCT session_id) AS sessions, count(*) AS items,
       count(*) FILTER (is_number IS NOT TRUE) AS unpriced_items,
       sum(if(is_number, try_cast(value AS DOUBLE), 0)) AS abandoned_value
FROM left_in_cart e {as_of_join_sql("price")}
GROUP BY 1
"""

EXACT_DISTINCT_VISITORS = f"""
WITH {EVENTS}
SELECT grain, period_start, event_type, count(*) AS event_count, count(DISTINCT visitorid) AS visitors
FROM (
    SELECT 'day' AS grain, event_datetime::DATE AS period_start, * FROM events_clean
    UNION ALL SELECT 'week', date_trunc('week', event_datetime)::DATE, * FROM events_clean
    UNION ALL SELECT 'all', min(event_datetime::DATE) OVER (PARTITION BY event_type), * FROM events_clean
)
GROUP BY ALL
"""
