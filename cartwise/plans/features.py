"""Jobs that build the feature tables and train/test splits."""

from pyspark.sql import DataFrame, SparkSession

from cartwise.models.encoding import Encoding
from cartwise.operators import features, hierarchy, recency, splits
from cartwise.operators.features import FEATURES, LABEL
from cartwise.operators.funnels import DECISION_WINDOW_SECONDS
from cartwise.operators.sessions import SESSION_TIMEOUT_SECONDS
from cartwise.plans._inputs import (
    origin,
    read_events,
    read_features,
    read_funnels,
    read_properties,
    read_stored_features,
)
from cartwise.sources.scratch import checkpoint
from cartwise.sources.store import TableStore
from cartwise.sources.tables import read_table


def build_ml_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    gap_s: int = SESSION_TIMEOUT_SECONDS,
    window_s: int = DECISION_WINDOW_SECONDS,
) -> DataFrame:
    """Overwrite the feature table with a label and 24 leakage-free features per valid session."""
    lineage = origin(spark, data_dir, gap_s=gap_s, window_s=window_s)
    table = features.feature_table(read_events(spark, data_dir), gap_s, window_s)
    return TableStore(spark, output_dir).replace("ml_features", table, note=lineage)


def build_item_recency_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the table of decision-window item features and visitor recency per valid session."""
    category_tree = hierarchy.category_table(
        read_table(spark, data_dir, "category_tree_raw")
    )
    table = recency.item_recency_features(
        read_events(spark, data_dir), read_properties(spark, data_dir), category_tree
    )
    return TableStore(spark, output_dir).replace(
        "item_recency_features", table.drop("visitorid", "session_start")
    )


def prefix_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity features for each valid session's first five minutes, without target leakage."""
    return read_features(spark, data_dir).select(
        "session_id", *features.ACTIVITY_FEATURES
    )


def temporal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive calendar features for each valid session from its decision time."""
    sessions = features.with_calendar_features(
        features.label_sessions(read_funnels(spark, data_dir))
    )
    return sessions.select("session_id", "decision_time", *features.CALENDAR_FEATURES)


def visitor_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute visitor history features as of the start of each valid session."""
    history = features.with_history_features(
        features.label_sessions(read_funnels(spark, data_dir))
    )
    return history.select("session_id", "visitorid", *features.HISTORY_FEATURES)


def time_splits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split valid sessions chronologically into train and test, and add class weights to training rows."""
    labelled_sessions = features.label_sessions(read_funnels(spark, data_dir))
    sessions = checkpoint(
        labelled_sessions.select("session_id", LABEL, "session_start")
    )
    quantile_split_df = splits.split_by_time_quantile(sessions, column="quantile_split")
    split_df = splits.split_last_days(quantile_split_df, column="holdout_split")
    TableStore(spark, output_dir).report(
        holdout=splits.split_summary(split_df, "holdout_split")
    )
    return splits.with_class_weights(split_df, "holdout_split").drop("session_start")


def split_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split a trial's contacts into 70% train and 30% test, with exact stratification by arm."""
    contacts = read_table(
        spark, data_dir, "contact_log", ["contact_id", "treatment"]
    ).distinct()
    return splits.split_stratified(
        checkpoint(contacts), "contact_id", ["treatment"]
    ).withColumnsRenamed(
        {"stratum_rows": "arm_rows", "stratum_test_rows": "arm_test_rows"}
    )


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and standardise the features with statistics from the training rows only."""
    split_df = splits.split_last_days(read_stored_features(spark, data_dir))
    train_df = split_df.filter("split = 'train'")
    encoding = Encoding.fit(train_df, FEATURES).standardised(train_df)
    return encoding.apply(split_df.select("session_id", "split", *FEATURES))
