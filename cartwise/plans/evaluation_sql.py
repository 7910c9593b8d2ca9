"""DuckDB SQL reference queries for the score evaluation jobs."""

from cartwise.plans.shared_sql import (
    SCORES,
    round_ratio_half_up,
    kolmogorov_tail,
    quantile,
)

_CURVES = f"""{SCORES},
curves AS (
    SELECT model_name, score, max(hits) AS tp, max(score_rank) - max(hits) AS fp, sum(target) AS gained,
           tp / nullif(positives, 0) AS tpr, fp / nullif(n - positives, 0) AS fpr,
           tp * (n - positives) - fp * positives AS separation
    FROM scores GROUP BY model_name, score, n, positives
)"""


def _with_mid_ranks(table: str, group_cols: str) -> str:
    return f"""(
        SELECT *, rank() OVER (PARTITION BY {group_cols} ORDER BY score)
                  + (count(*) OVER (PARTITION BY {group_cols}, score) - 1) / 2 AS mid_rank
        FROM {table}
    )"""


_AUC = """(sum(target * mid_rank) - sum(target) * (sum(target) + 1) / 2)
          / nullif(sum(target) * sum(1 - target), 0)"""

EVALUATE_SCORES = f"""
WITH {_CURVES},
by_row AS (
    SELECT model_name, count(*) AS sessions, sum(target)::BIGINT AS positives, {_AUC} AS roc_auc,
           avg(pow(score - target, 2)) AS brier_score,
           avg(-ln(greatest(if(target = 1, score, 1 - score), 1e-15))) AS log_loss
    FROM {_with_mid_ranks("scores", "model_name")} GROUP BY model_name
),
by_score AS (
    SELECT model_name, sum(gained * tp / (tp + fp)) / max(tp) AS avg_precision,
           max(abs(tpr - fpr)) AS ks_statistic
    FROM curves WHERE tpr + fpr IS NOT NULL GROUP BY model_name
)
SELECT model_name, sessions, positives, roc_auc, avg_precision, brier_score, log_loss, ks_statistic,
       {kolmogorov_tail("ks_statistic * sqrt(positives * (sessions - positives) / sessions)")} AS ks_p_value,
       roc_auc IS NOT NULL AND row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, model_name) = 1 AS is_best
FROM by_row LEFT JOIN by_score USING (model_name)
"""

SEGMENT_MODEL_METRICS = f"""
WITH {SCORES},
segments AS (
    SELECT *, hour(make_timestamp(epoch_us(session_start)) + INTERVAL 300 SECOND) AS hour,
           CASE WHEN hour < 5 OR hour > 20 THEN 'night' WHEN hour < 12 THEN 'morning'
                WHEN hour < 17 THEN 'afternoon' ELSE 'evening' END AS part_of_day
    FROM scores
)
SELECT model_name, part_of_day, count(*) AS sessions, sum(target)::BIGINT AS positives, {_AUC} AS roc_auc,
       avg(pow(score - target, 2)) AS brier_score
FROM {_with_mid_ranks("segments", "model_name, part_of_day")} GROUP BY model_name, part_of_day
"""

SCORE_ECDF = f"""
WITH {SCORES}
SELECT DISTINCT model_name, target, dense_rank() OVER upward AS point, conversion_prob,
       count(*) OVER (PARTITION BY model_name, target, score) AS sessions,
       cume_dist() OVER upward AS cumulative_share
FROM scores WINDOW upward AS (PARTITION BY model_name, target ORDER BY score)
"""

ROC_PR_CURVES = f"""
WITH {_CURVES}
SELECT model_name, row_number() OVER (PARTITION BY model_name ORDER BY score DESC) AS point,
       score AS threshold, tp, fp, tpr, fpr, tp / (tp + fp) AS "precision",
       tpr + fpr IS NOT NULL
           AND row_number() OVER (PARTITION BY model_name ORDER BY separation DESC, score DESC)
                      = 1 AS is_youden
FROM curves
"""


def _calibration_sql(table: str, group_cols: str) -> str:
    return f"""
    SELECT {group_cols}, (1 + len([edge FOR edge IN edges IF edge < score]))::INT AS bin, count(*) AS sessions,
           avg(score) AS mean_score, avg(target) AS observed_rate
    FROM {table} JOIN (
        SELECT {group_cols}, [{quantile("ladder", "i", 10)} FOR i IN range(1, 10)] AS edges
        FROM (SELECT {group_cols}, list_sort(list(score)) AS ladder FROM {table} GROUP BY ALL)
    ) USING ({group_cols})
    GROUP BY {group_cols}, bin"""


CALIBRATION_CURVE = f"WITH {SCORES} {_calibration_sql('scores', 'model_name')}"

_POPULATIONS = f"""{SCORES},
populations AS (
    SELECT model_name, 'all' AS population, score FROM scores
    UNION ALL SELECT model_name, ['non_converters', 'converters'][target + 1], score FROM scores
)"""

SCORE_DISTRIBUTION = f"""
WITH {_POPULATIONS}
SELECT model_name, population, count(*) AS sessions, avg(score) AS mean, stddev_samp(score) AS stddev,
       quantile_cont(score, 0.25) AS q1, median(score) AS median, quantile_cont(score, 0.75) AS q3
FROM populations GROUP BY ALL
"""

SCORE_HISTOGRAMS = f"""
WITH {_POPULATIONS},
extents AS (
    SELECT model_name, population, count(*) AS n, 0 AS low, 1 / 50 AS width FROM populations GROUP BY 1, 2
),
bins AS (
    SELECT *, low + (bin - 1) * width AS lo, low + bin * width AS hi
    FROM (SELECT *, unnest(range(1, 51))::INT AS bin FROM extents)
)
SELECT b.model_name, b.population, bin, lo, hi, count(score) AS sessions,
       count(score) / (n * width) AS density
FROM bins b LEFT JOIN populations p
  ON b.model_name = p.model_name AND b.population = p.population
 AND score >= lo - 1e-9 AND score < if(bin = 50, hi + 1, hi - 1e-9)
GROUP BY b.model_name, b.population, bin, lo, hi, n, width
"""

SCORE_DECILES = f"""
WITH {SCORES}
SELECT session_id, model_name, conversion_prob, 1 - score AS risk_score, r AS score_rank,
       'D' || greatest(1, ceil(10 * (r - 1) / nullif(n - 1, 0)))::INT AS score_decile
FROM (SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY score, session_id) AS r FROM scores)
"""

RISK_SEGMENTS = f"""
WITH {SCORES}
SELECT model_name,
       CASE WHEN 1 - score > 0.95 THEN 'Very High Risk' WHEN 1 - score > 0.8 THEN 'High Risk'
            WHEN 1 - score > 0.5 THEN 'Medium Risk' ELSE 'Low Risk' END AS risk_segment,
       count(*) AS sessions, sum(target)::BIGINT AS conversions, avg(target) AS conv_rate,
       avg(1 - score) AS avg_risk, avg(score) AS avg_conversion_prob
FROM scores GROUP BY ALL
"""

HIGH_RISK_AUDIENCE = f"""
WITH {SCORES}
SELECT session_id, visitorid, model_name, 1 - score AS risk_score,
       count(*) OVER (PARTITION BY model_name) AS audience_size,
       avg(target) OVER (PARTITION BY model_name) AS audience_conv_rate
FROM scores WHERE 1 - score >= 0.9
"""

_CONFUSION_COUNTS = """count(*) FILTER (predicted AND target = 1) AS tp,
       count(*) FILTER (predicted AND target = 0) AS fp,
           count(*) FILTER (NOT predicted AND target = 0) AS tn,
           count(*) FILTER (NOT predicted AND target = 1) AS fn"""

_PRECISION_RECALL_F1 = """tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall,
           2 * tp / greatest(2 * tp + fp + fn, 1) AS f1"""

_SWEEP = f"""{SCORES},
sweep AS (
    SELECT model_name, step, threshold, {_CONFUSION_COUNTS}, {_PRECISION_RECALL_F1}
    FROM (
        SELECT *, (99 + 98 * step) / 9900 AS threshold, score >= threshold AS predicted
        FROM (SELECT model_name, score, target, unnest(range(100))::INT AS step FROM scores)
    )
    GROUP BY 1, 2, 3
),
best AS (SELECT DISTINCT ON (model_name) * FROM sweep ORDER BY model_name, f1 DESC, step)"""

THRESHOLD_SWEEP = f"""
WITH {_SWEEP}
SELECT * EXCLUDE (tn), row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, step) = 1 AS is_best_f1,
       step IS NOT DISTINCT FROM min(step) FILTER ("precision" >= 0.9) OVER steps AS is_high_precision,
       step IS NOT DISTINCT FROM max(step) FILTER (recall >= 0.8) OVER steps AS is_high_recall
FROM sweep WINDOW steps AS (PARTITION BY model_name)
"""

OPTIMAL_THRESHOLDS = f"""
WITH {_SWEEP}
SELECT model_name, max(f1) AS best_f1, first(threshold ORDER BY f1 DESC, step) AS best_f1_threshold,
       min(threshold) FILTER ("precision" >= 0.9) AS high_precision_threshold,
       max(threshold) FILTER (recall >= 0.8) AS high_recall_threshold
FROM sweep GROUP BY model_name
"""

CONFUSION_MATRIX = f"""
WITH {_SWEEP}
SELECT *, tp / nullif(tp + fn, 0) AS sensitivity, tn / nullif(tn + fp, 0) AS specificity,
       tp / nullif(tp + fp, 0) AS ppv, tn / nullif(tn + fn, 0) AS npv,
       fp / nullif(fp + tn, 0) AS fpr, fn / nullif(fn + tp, 0) AS fnr
FROM (
    SELECT model_name, 'best_f1' AS setting, threshold, tp, fp, tn, fn FROM best
    UNION ALL
    SELECT model_name, 'default', 0.5, {_CONFUSION_COUNTS}
    FROM (SELECT *, score >= 0.5 AS predicted FROM scores) GROUP BY model_name
)
"""

CLASSIFICATION_REPORT = f"""
WITH {SCORES},
classes AS (
    SELECT model_name, label, {_CONFUSION_COUNTS}, {_PRECISION_RECALL_F1}, tp + fn AS support, (tp + tn) / count(*) AS accuracy
    FROM (
        SELECT model_name, 'converted' AS label, target, score > 0.5 AS predicted FROM scores
        UNION ALL SELECT model_name, 'no_conversion', 1 - target, score <= 0.5 FROM scores
    )
    GROUP BY 1, 2
)
SELECT * EXCLUDE (tp, fp, tn, fn) FROM classes
UNION ALL
SELECT model_name, 'macro_avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted_avg', sum("precision" * support) / sum(support),
       sum(recall * support) / sum(support), sum(f1 * support) / sum(support), sum(support)::BIGINT,
       max(accuracy)
FROM classes GROUP BY model_name
"""

ERROR_ANALYSIS = f"""
WITH {_SWEEP},
observed AS (
    SELECT model_name, threshold, target, score >= threshold AS predicted,
           unnest(['events_so_far', 'views_so_far', 'addtocarts_so_far', 'event_density', 'engagement_score'])
               AS feature,
           unnest([events_so_far, views_so_far, addtocarts_so_far, events_so_far / 6, events_so_far * 2 / 3])
               AS value
    FROM scores JOIN best USING (model_name)
)
SELECT model_name, feature, threshold,
       100 * avg((predicted AND target = 0)::INT) AS false_positive_pct,
       100 * avg((NOT predicted AND target = 1)::INT) AS false_negative_pct,
       avg(value) FILTER (predicted AND target = 0) AS fp_mean,
       avg(value) FILTER (NOT predicted AND target = 0) AS tn_mean,
       CASE WHEN fp_mean IS NULL THEN NULL WHEN tn_mean = 0 THEN 0
            ELSE 100 * (fp_mean - tn_mean) / tn_mean END AS diff_pct
FROM observed GROUP BY 1, 2, 3
"""

CUMULATIVE_GAINS = f"""
WITH {SCORES}
SELECT *, avg(lift) OVER (PARTITION BY model_name, block) AS block_lift
FROM (
    SELECT session_id, model_name, score_rank, hits AS positives_so_far,
           100 * score_rank / n AS population_pct,
           hits / nullif(positives, 0) AS gain, gain * n / score_rank AS lift,
           ceil(score_rank / greatest(n // 20, 1))::INT AS block
    FROM scores
)
"""

LIFT_BLOCKS = f"""
SELECT model_name, block, count(*) AS sessions, avg(population_pct) AS avg_population_pct,
       avg(lift) AS block_lift
FROM ({CUMULATIVE_GAINS}) GROUP BY ALL
"""

BUDGETS = f"""{SCORES},
budgets AS (
    SELECT * FROM (SELECT *, unnest([1, 2, 5, 10]) AS share FROM scores)
    WHERE score_rank = greatest(n * share // 100, 1)
)"""

TOPK_METRICS = f"""
WITH {BUDGETS}
SELECT model_name, share || '.0%' AS target_pct, score_rank AS k,
       {round_ratio_half_up("100 * hits", "k", places=3)} AS precision_at_k,
       {round_ratio_half_up("hits * n", "k * positives")} AS lift,
       {round_ratio_half_up("100 * hits", "greatest(positives, 1)")} AS recall_at_k
FROM budgets
"""

TOPK_COMPOSITION = f"""
WITH {SCORES}
SELECT model_name, target, count(*) AS sessions, avg(score) AS avg_conversion_prob,
       avg(events_so_far) / 6 AS avg_event_density, avg(events_so_far) * 2 / 3 AS avg_engagement_score,
       avg((events_so_far <= 1)::INT) AS bounce_rate
FROM scores WHERE score_rank <= greatest(n // 20, 1) GROUP BY ALL
"""

WEEKLY_MODEL_MONITOR = f"""
WITH {SCORES},
weekly AS (
    SELECT model_name, date_trunc('week', make_timestamp(epoch_us(session_start)))::DATE AS week_start,
           score, target
    FROM scores
),
first_week AS (SELECT * FROM weekly QUALIFY week_start = min(week_start) OVER (PARTITION BY model_name)),
ranking AS (
    SELECT model_name, week_start, count(*) AS sessions, {_AUC} AS roc_auc
    FROM {_with_mid_ranks("weekly", "model_name, week_start")} GROUP BY ALL
),
calibration AS (
    SELECT model_name, week_start,
           sum(sessions * abs(mean_score - observed_rate)) / sum(sessions) AS calibration_error
    FROM ({_calibration_sql("weekly", "model_name, week_start")}) GROUP BY ALL
),
gaps AS (
    SELECT model_name, week_start, sum(1 - own) OVER pooled AS m,
           abs(sum(own) OVER upto / sum(own) OVER pooled - sum(1 - own) OVER upto / m) AS gap
    FROM (
        SELECT model_name, week_start, score, 1 AS own FROM weekly
        UNION ALL
        SELECT model_name, ranking.week_start, score, 0 FROM ranking JOIN first_week USING (model_name)
    )
    WINDOW pooled AS (PARTITION BY model_name, week_start),
           upto AS (PARTITION BY model_name, week_start ORDER BY score)
),
measured AS (
    SELECT * EXCLUDE (m), {kolmogorov_tail("drift_ks * sqrt(sessions * m / (sessions + m))")} AS drift_p
    FROM ranking NATURAL JOIN calibration
    NATURAL JOIN (SELECT model_name, week_start, m, max(gap) AS drift_ks FROM gaps GROUP BY ALL)
)
SELECT *, coalesce(roc_auc < 0.75, false) AS auc_alert, calibration_error > 0.15 AS calibration_alert,
       drift_p < 0.01 AS drift_alert
FROM measured
"""

MODEL_TREND_ALERTS = f"""
WITH monitored AS ({WEEKLY_MODEL_MONITOR})
SELECT w.model_name, w.week_start, w.roc_auc, w.calibration_error,
       100 * (w.roc_auc / nullif(earlier.roc_auc, 0) - 1) AS auc_change_pct,
       100 * (w.calibration_error / nullif(earlier.calibration_error, 0) - 1) AS calibration_change_pct,
       coalesce(auc_change_pct < -5, false) AS auc_alert,
       coalesce(calibration_change_pct > 50, false) AS calibration_alert
FROM monitored w
LEFT JOIN monitored earlier ON earlier.model_name = w.model_name AND earlier.week_start = w.week_start - 14
"""

DAILY_SCORING_MONITOR = """
SELECT make_timestamp(epoch_us(session_start))::DATE AS session_date, count(*) AS sessions,
       avg(target) AS conv_rate, count(*) FILTER (conversion_prob BETWEEN 0 AND 1) / count(*) AS coverage,
       (count(*) - least(count(events_so_far), count(views_so_far), count(addtocarts_so_far))) / count(*)
           AS missing_rate,
       10 * sum(target) * sum(count(*)) OVER () < 9 * count(*) * sum(sum(target)) OVER () AS conversion_alert,
       coverage < 0.9 AS coverage_alert, missing_rate > 0.1 AS missing_alert
FROM score_log GROUP BY 1
"""
