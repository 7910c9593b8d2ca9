"""DuckDB reference queries for the uplift jobs."""

from cartwise.plans.shared_sql import (
    FEATURES,
    bin_number,
    quantile_edges,
    student_t_tails,
)

_OFFERS = """
offers AS (
    SELECT *, pred_treated - pred_control AS uplift FROM offer_log
    WHERE pred_control BETWEEN 0 AND 1 AND pred_treated BETWEEN 0 AND 1
)"""

CART_ABANDONER_AUDIENCE = f"""
WITH {FEATURES}
SELECT session_id, visitorid, engagement_score,
       least(0.6, greatest(0.4, 0.5 + 0.05 * coalesce(z, 0))) AS propensity
FROM (
    SELECT *, (engagement_score - avg(engagement_score) OVER ())
              / nullif(stddev_samp(engagement_score) OVER (), 0) AS z
    FROM features WHERE cart_within_window = 1 AND target = 0
)
"""

TRIAL_CONTACTS = f"""
WITH {FEATURES}
SELECT contact_id, session_id, treatment, outcome
FROM (SELECT DISTINCT * FROM contact_log WHERE outcome IS NOT NULL) AS c
ASOF JOIN sessions s ON c.visitorid = s.visitorid AND epoch_us(contacted_at) >= epoch_us(s.session_start)
WHERE session_id IN (SELECT session_id FROM features WHERE cart_within_window = 1 AND target = 0)
"""

UPLIFT_SEGMENTS = f"""
WITH {_OFFERS}
SELECT segment, count(*) AS sessions, avg(uplift) AS avg_uplift, stddev_pop(uplift) AS stddev_uplift,
       min(uplift) AS min_uplift, max(uplift) AS max_uplift, avg((uplift < 0)::INT) AS negative_share,
       avg(outcome) AS outcome_rate
FROM (
    SELECT *, unnest(['All', CASE WHEN uplift > 0.10 THEN 'High Uplift'
               WHEN uplift > 0.02 THEN 'Moderate Uplift'
                                  WHEN uplift > -0.02 THEN 'No Effect' ELSE 'Sleeping Dogs' END]) AS segment
    FROM offers
)
GROUP BY segment
"""

UPLIFT_ECDF = f"""
WITH {_OFFERS}
SELECT DISTINCT dense_rank() OVER (ORDER BY uplift) AS point, uplift AS uplift_score,
       count(*) OVER (PARTITION BY uplift) AS sessions, cume_dist() OVER (ORDER BY uplift) AS cumulative_share
FROM offers
"""

QINI_CURVE = f"""
WITH {_OFFERS},
curve AS (
    SELECT session_id, row_number() OVER best_first AS uplift_rank,
           sum(treatment) OVER best_first::BIGINT AS treated_so_far,
           sum(1 - treatment) OVER best_first::BIGINT AS control_so_far,
           (coalesce(avg(outcome) FILTER (treatment = 1) OVER best_first, 0)
            - coalesce(avg(outcome) FILTER (treatment = 0) OVER best_first, 0)) * uplift_rank AS qini
    FROM offers WHERE outcome IS NOT NULL
    WINDOW best_first AS (ORDER BY uplift DESC, session_id)
)
SELECT *, avg(qini - baseline) OVER () AS qini_coefficient
FROM (SELECT *, arg_max(qini, uplift_rank) OVER () * percent_rank() OVER (ORDER BY uplift_rank) AS baseline
    FROM curve)
"""

TREATMENT_EFFECT_BY_ENGAGEMENT = f"""
WITH {_OFFERS},
known AS (SELECT * FROM offers WHERE outcome IS NOT NULL AND engagement_score IS NOT NULL),
quartiles AS (
    SELECT {quantile_edges("ladder", 4)} AS edges
    FROM (SELECT list_sort(list(engagement_score)) AS ladder FROM known)
),
arms AS (
    SELECT 'Q' || {bin_number("engagement_score", "edges")} AS segment, treatment, count(*) AS n,
           avg(outcome) AS rate, var_pop(outcome) * count(*) AS squares, sum(uplift) AS uplift
    FROM (SELECT *, (SELECT edges FROM quartiles) AS edges FROM known) GROUP BY 1, 2
),
effects AS (
    SELECT segment, t.n + c.n AS sessions, t.rate - c.rate AS observed_effect,
           (t.uplift + c.uplift) / sessions AS predicted_uplift,
           observed_effect / sqrt(nullif(t.squares + c.squares, 0) / nullif(sessions - 2, 0)
                      * (1 / t.n + 1 / c.n))
               AS t_statistic
    FROM arms t JOIN arms c USING (segment) WHERE t.treatment = 1 AND c.treatment = 0
)
SELECT *, coalesce(p_value < 0.05, false) AS significant
FROM (SELECT *, {student_t_tails("t_statistic", "sessions - 2")} AS p_value FROM effects)
"""

TREATMENT_POLICY = f"""
WITH {_OFFERS}
SELECT session_id, row_number() OVER best_first AS benefit_rank, 85 * uplift - 2.5 AS net_benefit,
       2.5::DOUBLE * benefit_rank AS cumulative_cost, 85 * sum(uplift) OVER best_first AS cumulative_revenue,
       cumulative_revenue - cumulative_cost AS cumulative_profit,
       100 * cumulative_profit / cumulative_cost AS roi_pct, net_benefit > 0 AS treat
FROM offers WINDOW best_first AS (ORDER BY uplift DESC, session_id)
"""
