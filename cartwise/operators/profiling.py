"""Exact summaries of numeric distributions for descriptive tables and plots.

To profile several columns in one pass, reshape them with :func:`unpivot_features` and group by feature.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.operators.groups import join_group_summary, summarise
from cartwise.operators.quantiles import bin_values, cumulative_counts, quantile


def unpivot_features(
    df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into ``(feature, value)`` rows, retaining the ``keep`` columns."""
    numeric_df = df.selectExpr(
        *keep, *[f"double(`{name}`) AS `{name}`" for name in features]
    )
    return numeric_df.unpivot(list(keep), list(features), "feature", "value")


def describe(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute summary statistics for each feature.

    Returns the count, mean, sample standard deviation, minimum, quartiles, maximum, and
    bias-corrected skewness and excess kurtosis.
    """
    counts = cumulative_counts(
        unpivot_features(df, features), "value", ["feature"], sums={"mass": "value"}
    )
    stats = summarise(
        counts,
        ["feature"],
        size="sum(n)",
        mean="sum(mass) / sum(n)",
        min_value="min(value)",
        q1=quantile(0.25),
        median=quantile(0.5),
        q3=quantile(0.75),
        max_value="max(value)",
        constant="count(*) = 1",
        **{
            f"m{k}": f"sum(n * pow(value - mass_total / n_total, {k})) / sum(n)"
            for k in (2, 3, 4)
        },
    )
    feature_names = df.sparkSession.tvf.explode(F.lit(list(features))).toDF("feature")
    skewness = "m3 / pow(m2, 1.5) * sqrt(size * (size - 1D)) / (size - 2)"
    kurtosis = "(size - 1) * ((size + 1) * (m4 / (m2 * m2) - 3) + 6) / ((size - 2D) * (size - 3))"
    return feature_names.join(stats, "feature", "left").selectExpr(
        "feature",
        "coalesce(size, 0) AS n",
        "mean",
        "CASE WHEN size > 1 THEN if(constant, 0, sqrt(m2 * size / (size - 1))) END AS stddev",
        "min_value",
        "q1",
        "median",
        "q3",
        "max_value",
        f"CASE WHEN size > 2 THEN if(constant, 0, {skewness}) END AS skewness",
        f"CASE WHEN size > 3 THEN if(constant, 0, {kurtosis}) END AS kurtosis",
    )


def percentile_curve(
    df: DataFrame, value_col: str, step: int = 5, by: Sequence[str] = ()
) -> DataFrame:
    """Compute percentiles 0, ``step``, ... 100 of ``value_col``, returned under the same column name."""
    quantiles = F.array(
        *[quantile(Fraction(percentile, 100)) for percentile in range(0, 101, step)]
    )
    return (
        summarise(cumulative_counts(df, value_col, by), by, curve=quantiles)
        .select(*by, F.posexplode("curve"))
        .selectExpr(*by, f"pos * {step} AS percentile", f"col AS `{value_col}`")
    )


def with_quantile_threshold(
    df: DataFrame, value_col: str, probability: float = 0.99, by: Sequence[str] = ()
) -> DataFrame:
    """Add the given quantile as ``threshold`` and flag rows strictly above it with ``is_outlier``."""
    thresholds = summarise(
        cumulative_counts(df, value_col, by), by, threshold=quantile(probability)
    )
    return join_group_summary(df, thresholds, by).withColumn(
        "is_outlier", F.col(value_col) > F.col("threshold")
    )


def ecdf(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the empirical CDF at each distinct value, with the value's ascending rank as ``point``."""
    return cumulative_counts(df, value_col, by).selectExpr(
        *by,
        "rank AS point",
        f"value AS `{value_col}`",
        "n AS sessions",
        "n_so_far / n_total AS cumulative_share",
    )


def conversion_by_bins(
    df: DataFrame,
    value_col: str,
    outcome_col: str,
    by: Sequence[str] = (),
    num_bins: int = 10,
) -> DataFrame:
    """Compute session counts and conversion rates for each non-empty quantile bin of ``value_col``."""
    counts = cumulative_counts(df, value_col, by, sums={"converted": outcome_col})
    return summarise(
        bin_values(counts, num_bins, by),
        [*by, "bin", "lo", "hi"],
        sessions="sum(n)",
        conversions="sum(converted)",
        conv_rate="sum(converted) / sum(n)",
    )
