"""Jobs that profile the modelling features before training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.operators import correlation, densities, profiling, quality
from cartwise.operators.features import (
    CATEGORICAL_FEATURES,
    CONTINUOUS_FEATURES,
    LABEL,
    NUMERIC_FEATURES,
)
from cartwise.operators.significance import ks_test
from cartwise.plans._inputs import read_features

# Sessions above this many events per minute are treated as bot traffic and excluded from the density bins.
MAX_HUMAN_DENSITY = 10


def _read_continuous_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.unpivot_features(
        read_features(spark, data_dir), CONTINUOUS_FEATURES
    )


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each continuous feature, including exact quartiles, skewness and kurtosis."""
    return profiling.describe(read_features(spark, data_dir), CONTINUOUS_FEATURES)


def feature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the IQR fences and outlier counts for each continuous feature."""
    return densities.outlier_summary(
        _read_continuous_features(spark, data_dir), "value", ["feature"]
    )


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 50 equal-width bins for each continuous feature, excluding outliers."""
    values_df = _read_continuous_features(spark, data_dir)
    return densities.histogram(
        values_df, "value", ["feature"], fence_reach=densities.IQR_MULTIPLIER
    )


def feature_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate for each continuous feature, excluding outliers."""
    values_df = _read_continuous_features(spark, data_dir)
    return densities.kernel_density(
        values_df, "value", ["feature"], fence_reach=densities.IQR_MULTIPLIER
    )


def categorical_feature_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the values of each categorical feature by session count."""
    values_df = read_features(spark, data_dir).unpivot(
        [], list(CATEGORICAL_FEATURES), "feature", "value"
    )
    return quality.value_counts(values_df, "value", ["feature"])


def conversion_by_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion rate by decile of early-session event count and event density."""
    activity_cols = ["events_so_far", "event_density"]
    values_df = profiling.unpivot_features(
        read_features(spark, data_dir), activity_cols, keep=[LABEL]
    )
    filtered_df = values_df.filter(
        f"feature <> 'event_density' OR value <= {MAX_HUMAN_DENSITY}"
    )
    return profiling.conversion_by_bins(filtered_df, "value", LABEL, ["feature"])


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each continuous feature's correlation with conversion and test its significance."""
    return correlation.target_correlations(
        read_features(spark, data_dir), CONTINUOUS_FEATURES, LABEL
    )


def feature_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare buyers and non-buyers on each continuous feature with a two-sample Kolmogorov-Smirnov test."""
    values_df = profiling.unpivot_features(
        read_features(spark, data_dir), CONTINUOUS_FEATURES, keep=[LABEL]
    )
    ks_results_df = ks_test(values_df, "value", F.col(LABEL) == 1, ["feature"])
    return ks_results_df.withColumnsRenamed(
        {"first_size": "buyers", "second_size": "non_buyers"}
    )


def feature_collinearity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect multicollinearity using the feature correlation matrix and variance inflation factors."""
    return correlation.collinearity(read_features(spark, data_dir), NUMERIC_FEATURES)
