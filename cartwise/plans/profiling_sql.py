"""DuckDB reference queries for the feature profiling jobs."""

from cartwise.operators.features import CONTINUOUS_FEATURES
from cartwise.plans.shared_sql import (
    FEATURES,
    bin_number,
    kolmogorov_tail,
    quantile,
    quantile_edges,
    student_t_tails,
)

_FEATURE_VALUES = f"""{FEATURES},
observed AS (
    SELECT target, unnest({list(CONTINUOUS_FEATURES)}) AS feature,
           unnest([{", ".join(CONTINUOUS_FEATURES)}]::DOUBLE[]) AS value
    FROM features
),
quartiles AS (
    SELECT feature, {quantile("ladder", 1, 4)} AS q1, {quantile("ladder", 2, 4)} AS q2,
           {quantile("ladder", 3, 4)} AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM (SELECT feature, list_sort(list(value)) AS ladder FROM observed GROUP BY feature)
),
kept AS (
    SELECT feature, value FROM observed JOIN quartiles USING (feature)
    WHERE value BETWEEN lower_fence - 1e-9 AND upper_fence + 1e-9
),
extents AS (
    SELECT feature, count(*) AS n, min(value) AS low, max(value) - min(value) AS extent,
           stddev_samp(value) * pow(count(*), -0.2) AS bandwidth
    FROM kept GROUP BY feature HAVING count(DISTINCT value) > 1
)"""

DESCRIBE_FEATURES = f"""
WITH {_FEATURE_VALUES}
SELECT feature, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS min_value,
       min(q1) AS q1, min(q2) AS median, min(q3) AS q3, max(value) AS max_value,
       CASE WHEN n < 3 THEN NULL WHEN min_value = max_value THEN 0 ELSE skewness(value - q2) END AS skewness,
       CASE WHEN n < 4 THEN NULL WHEN min_value = max_value THEN 0 ELSE kurtosis(value - q2) END AS kurtosis
FROM (SELECT unnest({list(CONTINUOUS_FEATURES)}) AS feature)
LEFT JOIN observed USING (feature) LEFT JOIN quartiles USING (feature)
GROUP BY feature
"""

FEATURE_OUTLIERS = f"""
WITH {_FEATURE_VALUES}
SELECT feature, lower_fence, upper_fence, count(*) AS sessions,
       count(*) FILTER (value < lower_fence - 1e-9) AS low_outliers,
       count(*) FILTER (value > upper_fence + 1e-9) AS high_outliers,
       100 * (low_outliers + high_outliers) / count(*) AS outlier_pct
FROM observed JOIN quartiles USING (feature) GROUP BY 1, 2, 3
"""

FEATURE_HISTOGRAMS = f"""
WITH {_FEATURE_VALUES},
bins AS (
    SELECT *, low + (bin - 1) * extent / 50 AS lo, low + bin * extent / 50 AS hi
    FROM (SELECT *, unnest(range(1, 51))::INT AS bin FROM extents)
)
SELECT bins.feature, bin, lo, hi, count(value) AS sessions, count(value) / (n * extent / 50) AS density,
       (SELECT count(*) FROM features) - n AS outliers
FROM bins LEFT JOIN kept
  ON kept.feature = bins.feature AND value >= lo - 1e-9 AND value < if(bin = 50, hi + 1, hi - 1e-9)
GROUP BY bins.feature, bin, lo, hi, n, extent
"""

FEATURE_DENSITY = f"""
WITH {_FEATURE_VALUES},
grid AS (
    SELECT *, low - extent / 2 + point * 2 * extent / 999 AS x
    FROM (SELECT *, unnest(range(1000))::INT AS point FROM extents)
),
curve AS (
    SELECT feature, point, x, bandwidth,
           sum(copies / n * exp(-pow((x - value) / bandwidth, 2) / 2)) / bandwidth / sqrt(2 * pi()) AS density
    FROM grid JOIN (SELECT feature, value, count(*) AS copies FROM kept GROUP BY ALL) USING (feature)
    GROUP BY feature, point, x, bandwidth
)
SELECT * REPLACE (if(abs(x) < 1e-12, 0, x) AS x, if(density < 1e-12, 0, density) AS density) FROM curve
"""

CATEGORICAL_FEATURE_COUNTS = f"""
WITH {FEATURES}
SELECT feature, value, count(*) AS records, row_number() OVER commonest AS rank,
       100 * count(*) / (SELECT count(*) FROM features) AS pct,
       100 * sum(count(*)) OVER commonest / (SELECT count(*) FROM features) AS cumulative_pct
FROM (
    SELECT 'part_of_day' AS feature, part_of_day AS value FROM features
    UNION ALL SELECT 'user_type', user_type FROM features
)
GROUP BY feature, value
WINDOW commonest AS (PARTITION BY feature ORDER BY count(*) DESC, value)
"""

CONVERSION_BY_BINS = f"""
WITH {_FEATURE_VALUES},
activity AS (
    SELECT * FROM observed WHERE feature = 'events_so_far' OR feature = 'event_density' AND value <= 10
),
deciles AS (
    SELECT feature, {quantile_edges("ladder", 10)} AS edges
    FROM (SELECT feature, list_sort(list(value)) AS ladder FROM activity GROUP BY feature)
)
SELECT feature, bin, edges[bin] AS lo, coalesce(edges[bin + 1], edges[bin]) AS hi, count(*) AS sessions,
       sum(target)::BIGINT AS conversions, avg(target) AS conv_rate
FROM (SELECT *, {bin_number("value", "edges")} AS bin FROM activity JOIN deciles USING (feature))
GROUP BY ALL
"""

TARGET_CORRELATIONS = f"""
WITH {_FEATURE_VALUES},
measured AS (
    SELECT feature, count(*) AS n,
           if(n > 2 AND count(DISTINCT target) > 1, corr(value, target), NULL) AS correlation,
           correlation * sqrt((n - 2) / greatest(1 - pow(correlation, 2), 1e-300)) AS t
    FROM observed GROUP BY feature HAVING count(DISTINCT value) > 1
)
SELECT *, coalesce(p_value < 0.05, false) AS significant
FROM (
    SELECT feature, n, correlation,
           if(abs(correlation) > 1 - 1e-14, 0, {student_t_tails("t", "n - 2")}) AS p_value
    FROM measured
)
"""

FEATURE_SEPARATION = f"""
WITH {_FEATURE_VALUES},
curves AS (
    SELECT feature, target, sum(target) OVER upward / nullif(sum(target) OVER whole, 0) AS of_buyers,
           sum(1 - target) OVER upward / nullif(sum(1 - target) OVER whole, 0) AS of_others
    FROM observed WINDOW whole AS (PARTITION BY feature), upward AS (PARTITION BY feature ORDER BY value)
)
SELECT *, {kolmogorov_tail("ks_statistic * sqrt(buyers * non_buyers / (buyers + non_buyers))")} AS p_value
FROM (
    SELECT feature, sum(target)::BIGINT AS buyers, sum(1 - target)::BIGINT AS non_buyers,
           max(abs(of_buyers - of_others)) AS ks_statistic
    FROM curves GROUP BY feature
)
"""
