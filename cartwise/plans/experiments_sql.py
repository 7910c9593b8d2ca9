"""DuckDB SQL reference queries for the experiment and bandit campaign jobs."""

from cartwise.plans.catalogue_sql import PRICE_AS_OF, VERSIONS, as_of_join_sql
from cartwise.plans.shared_sql import (
    FEATURES,
    SESSIONS,
    chi_square_tail,
    round_ratio_half_up,
    normal_tail,
)

_UNITS = """
exposures AS (
    SELECT * REPLACE (make_timestamp(epoch_us(exposed_at)) AS exposed_at) FROM experiment_log
    WHERE visitorid IS NOT NULL AND variant_name IN ('Control', 'Treatment')
),
units AS (
    SELECT *, coalesce(max(outcome) OVER (PARTITION BY experiment, visitorid), 0) AS converted FROM exposures
    QUALIFY row_number() OVER (PARTITION BY experiment, visitorid ORDER BY exposed_at, exposure_id) = 1
)"""

SAMPLE_SIZE_PLAN = f"""
WITH {FEATURES},
segments AS (
    SELECT coalesce(user_type, 'all') AS segment, count(*) AS n, sum(target) / count(*) AS p0,
           count(*) / (SELECT max(session_start)::DATE - min(session_start)::DATE + 1 FROM features) AS daily
    FROM features GROUP BY ROLLUP (user_type) HAVING count(*) > 0
),
sizes AS (
    SELECT *, if(p0 > 0 AND p0 * (1 + lift_pct / 100) <= 1, p0 * (1 + lift_pct / 100), NULL) AS p1,
           2 * pow(2.801585 / (2 * (asin(sqrt(p1)) - asin(sqrt(p0)))), 2) AS arcsine,
           2 * pow(2.8, 2) * ((p0 + p1) / 2) * (1 - (p0 + p1) / 2) / pow(p1 - p0, 2) AS pooled
    FROM (SELECT *, unnest([5, 10, 15]) AS lift_pct FROM segments)
)
SELECT segment, lift_pct, n AS sessions, p0 AS base_rate, daily AS daily_sessions,
       ceil(arcsine)::BIGINT AS n_arcsine, ceil(pooled)::BIGINT AS n_pooled,
       ceil(2 * arcsine / daily)::BIGINT AS days_arcsine, ceil(2 * pooled / daily)::BIGINT AS days_pooled
FROM sizes
"""

CART_INTENT_VISITORS = f"""
WITH {SESSIONS}
SELECT visitorid, count(*) AS cart_sessions FROM valid_sessions WHERE addtocarts_so_far > 0 GROUP BY 1
"""


def _arm_totals_sql(variant: str) -> str:
    arm = variant.lower()
    z = "1.959963984540054::DOUBLE"
    n, p = f"nullif({arm}_units, 0)", f"{arm}_rate"
    centre = f"{p} + pow({z}, 2) / (2 * {n})"
    denominator = f"(1 + pow({z}, 2) / {n})"
    margin = f"{z} * sqrt({p} * (1 - {p}) / {n} + pow({z} / (2 * {n}), 2))"
    return f"""
        count(*) FILTER (variant_name = '{variant}') AS {arm}_units,
        count(*) FILTER (variant_name = '{variant}' AND converted = 1) AS {arm}_conversions,
        {arm}_conversions / {n} AS {p},
        if({p} = 0, 0, ({centre} - {margin}) / {denominator}) AS {arm}_low,
        ({centre} + {margin}) / {denominator} AS {arm}_high"""


AB_TEST_READOUT = f"""
WITH {_UNITS},
tests AS (
    SELECT experiment, {_arm_totals_sql("Control")}, {_arm_totals_sql("Treatment")},
           100 * (treatment_rate - control_rate) AS lift_points,
           100 * (treatment_rate / nullif(control_rate, 0) - 1) AS lift_pct,
           (treatment_rate - control_rate) / nullif(stddev_pop(converted), 0)
               * sqrt(control_units * treatment_units / count(*)) AS z_score
    FROM units GROUP BY experiment
)
SELECT *, coalesce(p_value < 0.05, false) AS significant
FROM (SELECT *, {normal_tail("z_score")} AS p_value FROM tests)
"""

EXPERIMENT_ROI = f"""
WITH {_UNITS},
spans AS (
    SELECT experiment, max(exposed_at)::DATE - min(exposed_at)::DATE + 1 AS days FROM exposures GROUP BY 1
)
SELECT experiment, segment, count(*) * 30 / days AS monthly_units,
       avg(converted) FILTER (variant_name = 'Treatment')
           - avg(converted) FILTER (variant_name = 'Control') AS lift,
       monthly_units * lift * 85 AS revenue, monthly_units * 0.5 AS cost, revenue - cost AS net_benefit,
       100 * net_benefit / cost AS roi_pct, 12 * net_benefit AS annual_net,
       0.5::DOUBLE / 85 AS break_even_lift
FROM (SELECT *, unnest(['all', 'device:' || coalesce(device, 'unknown')]) AS segment FROM units)
JOIN spans USING (experiment)
GROUP BY experiment, segment, days HAVING count(DISTINCT variant_name) = 2
"""

EXPERIMENT_FUNNEL = f"""
WITH {SESSIONS}, {_UNITS}
SELECT experiment, variant_name, count(DISTINCT u.visitorid) AS units, count(session_id) AS sessions,
       count(first_addtocart_time) AS cart_sessions, count(first_transaction_time) AS purchase_sessions,
       {round_ratio_half_up("100 * cart_sessions", "count(session_id)")} AS view_to_cart_pct,
       {round_ratio_half_up("100 * purchase_sessions", "cart_sessions")} AS cart_to_transaction_pct,
       {round_ratio_half_up("100 * purchase_sessions", "count(session_id)")} AS conversion_pct
FROM units u LEFT JOIN valid_sessions s ON u.visitorid = s.visitorid AND session_end >= exposed_at
GROUP BY 1, 2
"""

_SESSIONS_WITH_REVENUE = f"""{SESSIONS}, {VERSIONS},
takings AS (
    SELECT session_id, sum({PRICE_AS_OF}) AS taken
    FROM numbered e {as_of_join_sql("price")} WHERE event_type = 'transaction' GROUP BY 1
),
paid_sessions AS (
    SELECT *, coalesce(taken, 0) AS revenue FROM valid_sessions LEFT JOIN takings USING (session_id)
)"""

EXPERIMENT_GUARDRAILS = f"""
WITH {_SESSIONS_WITH_REVENUE}, {_UNITS},
sums AS (
    SELECT experiment, variant_name, count(session_id) AS visits, count(first_addtocart_time) AS carts,
           count(first_transaction_time) AS orders, count(*) FILTER (total_events = 1) AS bounces,
           coalesce(sum(session_duration_seconds), 0) / 60 AS length, coalesce(sum(revenue), 0) AS money
    FROM units u LEFT JOIN paid_sessions s ON u.visitorid = s.visitorid AND session_end >= exposed_at
    GROUP BY experiment, variant_name, u.visitorid
),
rails AS (
    SELECT *, sum(y) OVER arm / nullif(sum(x) OVER arm, 0) AS value
    FROM (
        SELECT *, 'bounce_rate' AS guardrail, 1 AS harm, bounces::DOUBLE AS y, visits AS x FROM sums
        UNION ALL SELECT *, 'cart_abandonment_rate', 1, carts - orders, carts FROM sums
        UNION ALL SELECT *, 'avg_session_minutes', -1, length, visits FROM sums
        UNION ALL SELECT *, 'revenue_per_session', -1, money, visits FROM sums
        UNION ALL SELECT *, 'order_value', -1, money, orders FROM sums
    )
    WINDOW arm AS (PARTITION BY experiment, guardrail, variant_name)
),
arms AS (
    SELECT experiment, guardrail, harm, variant_name, max(value) AS value,
           var_samp(y - value * x) FILTER (x > 0) * count(*) FILTER (x > 0) / pow(sum(x), 2) AS variance
    FROM rails GROUP BY 1, 2, 3, 4
),
compared AS (
    SELECT experiment, guardrail, max(value) FILTER (variant_name = 'Control') AS control,
           max(value) FILTER (variant_name = 'Treatment') AS treatment, treatment - control AS difference,
           if(count(variance) = 2, harm * difference / nullif(sqrt(sum(variance)), 0), NULL) AS z
    FROM arms GROUP BY experiment, guardrail, harm
)
SELECT * EXCLUDE (z), coalesce(p_value < 0.05, false) AS breached
FROM (SELECT *, {normal_tail("z")} AS p_value FROM compared)
"""


def _revenue_ratio_sql(variant: str, metric: str, denominator: str) -> str:
    arm_filter = f"FILTER (variant_name = '{variant}')"
    return f"sum(money) {arm_filter} / nullif(sum({denominator}) {arm_filter}, 0) AS {variant.lower()}_{metric}"


AB_TEST_HETEROGENEITY = f"""
WITH {_SESSIONS_WITH_REVENUE}, {_UNITS},
followed AS (
    SELECT experiment, u.visitorid, variant_name, converted, coalesce(device, 'unknown') AS device,
           count(*) FILTER (session_end < exposed_at) AS past,
           count(*) FILTER (session_end >= exposed_at) AS visits,
           count(*) FILTER (session_end >= exposed_at AND target = 1) AS orders,
           coalesce(sum(revenue) FILTER (session_end >= exposed_at), 0) AS money
    FROM units u LEFT JOIN paid_sessions s USING (visitorid) GROUP BY 1, 2, 3, 4, 5
),
segmented AS (
    SELECT *, 'device' AS dimension, device AS segment FROM followed
    UNION ALL SELECT *, 'user_type', CASE WHEN past > 10 THEN 'power' WHEN past > 2 THEN 'regular'
                                          WHEN past > 0 THEN 'casual' ELSE 'new' END FROM followed
),
tests AS (
    SELECT experiment, dimension, segment, {_arm_totals_sql("Control")}, {_arm_totals_sql("Treatment")},
           treatment_rate - control_rate AS lift,
           lift / nullif(stddev_pop(converted), 0)
               * sqrt(control_units * treatment_units / count(*)) AS z_score,
           {_revenue_ratio_sql("Control", "revenue_per_session", "visits")},
           {_revenue_ratio_sql("Treatment", "revenue_per_session", "visits")},
           {_revenue_ratio_sql("Control", "order_value", "orders")}, {_revenue_ratio_sql("Treatment", "order_value", "orders")},
           nullif(control_rate * (1 - control_rate) / control_units
                  + treatment_rate * (1 - treatment_rate) / treatment_units, 0) AS v
    FROM segmented GROUP BY 1, 2, 3
),
spread AS (
    SELECT experiment, dimension, count(v) - 1 AS degrees,
           greatest(sum(lift * lift / v) - pow(sum(lift / v), 2) / sum(1 / v), 0) AS q
    FROM tests GROUP BY 1, 2 HAVING count(v) > 1
)
SELECT experiment, dimension, segment, COLUMNS('_(units|conversions|rate)$'), 100 * lift AS lift_points,
       z_score, p_value, coalesce(p_value < 0.05, false) AS significant,
       COLUMNS('_(revenue_per_session|order_value)$'), heterogeneity_p
FROM (SELECT *, {normal_tail("z_score")} AS p_value FROM tests)
LEFT JOIN (SELECT *, {chi_square_tail("q", "degrees")} AS heterogeneity_p FROM spread)
USING (experiment, dimension)
"""

_ARMS = """
pulls AS (SELECT DISTINCT * FROM bandit_log WHERE reward IS NOT NULL),
arms AS (
    SELECT campaign, arm, count(*) AS pulls, sum(reward)::BIGINT AS successes,
           sum(reward) / count(*) AS success_rate,
           count(*) / sum(count(*)) OVER (PARTITION BY campaign) AS pull_share,
           1 + successes AS posterior_alpha, 1 + count(*) - successes AS posterior_beta,
           row_number() OVER (PARTITION BY campaign ORDER BY success_rate DESC, arm) = 1 AS is_best
    FROM pulls GROUP BY 1, 2
)"""

BANDIT_ARM_REPORT = f"WITH {_ARMS} SELECT * FROM arms"

BANDIT_REGRET_CURVE = f"""
WITH {_ARMS}
SELECT pull_id, campaign, arm, row_number() OVER history AS pull_number,
       sum(best_rate - success_rate) OVER history AS cumulative_regret,
       if(pull_number >= 50, avg(is_best::INT) OVER (history ROWS 49 PRECEDING), NULL) AS best_arm_share
FROM pulls
JOIN (SELECT *, max(success_rate) OVER (PARTITION BY campaign) AS best_rate FROM arms) USING (campaign, arm)
WINDOW history AS (PARTITION BY campaign ORDER BY pulled_at, pull_id)
"""
