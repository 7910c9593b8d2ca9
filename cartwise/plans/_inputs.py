"""Readers for the input DataFrames shared across jobs.

A table materialised in the data directory by an earlier job is reused if its metadata shows that it was
built from that directory's current click log with the default session parameters. Otherwise it is derived
lazily from the log, so Spark prunes what a job does not use.
"""

import json
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cartwise.operators.catalogue import clean_item_properties
from cartwise.operators.events import EVENT_COLUMNS, clean_events
from cartwise.operators.features import feature_table, with_engagement
from cartwise.operators.funnels import (
    DECISION_WINDOW_SECONDS,
    funnel_table,
    with_validity,
)
from cartwise.operators.monitoring import LOGGED_INPUTS
from cartwise.operators.scores import filter_scored
from cartwise.operators.sessions import (
    SESSION_TIMEOUT_SECONDS,
    session_summary,
    session_table,
)
from cartwise.operators.spans import STAGE_COUNTS
from cartwise.sources.scratch import checkpoint
from cartwise.sources.tables import (
    compute_table_fingerprint,
    has_table,
    read_table,
    read_table_note,
)

logger = logging.getLogger(__name__)

DEFAULT_SESSION_PARAMS = {
    "gap_s": SESSION_TIMEOUT_SECONDS,
    "window_s": DECISION_WINDOW_SECONDS,
}


def _read_table_metadata(spark: SparkSession, base_dir: str, name: str) -> dict:
    return {
        "log": None,
        "limits": DEFAULT_SESSION_PARAMS,
        **json.loads(read_table_note(spark, base_dir, name) or "{}"),
    }


def _get_click_log_fingerprint(spark: SparkSession, data_dir: str) -> str | None:
    """Return the fingerprint of the click log in ``data_dir``, or None if there is no log."""
    if has_table(spark, data_dir, "events_raw"):
        return compute_table_fingerprint(spark, data_dir, "events_raw")
    if has_table(spark, data_dir, "events_clean"):
        return _read_table_metadata(spark, data_dir, "events_clean")[
            "log"
        ] or compute_table_fingerprint(spark, data_dir, "events_clean")
    return None


def origin(spark: SparkSession, data_dir: str, **overrides: int) -> str:
    """Return JSON lineage metadata for a table to be built from the click log. Call this before reading the log."""
    return json.dumps(
        {
            "log": _get_click_log_fingerprint(spark, data_dir),
            "limits": DEFAULT_SESSION_PARAMS | overrides,
        }
    )


def is_up_to_date(
    spark: SparkSession, data_dir: str, name: str, base_dir: str | None = None
) -> bool:
    """Check whether a table in ``base_dir`` (default ``data_dir``) can be reused instead of rebuilt from the click log.

    Raises ValueError if it was built with non-default session parameters and there is no log to rebuild it from.
    """
    if not has_table(spark, base_dir or data_dir, name):
        return False
    metadata = _read_table_metadata(spark, base_dir or data_dir, name)
    fingerprint = _get_click_log_fingerprint(spark, data_dir)
    if metadata["limits"] == DEFAULT_SESSION_PARAMS and fingerprint in (
        None,
        metadata["log"],
    ):
        return True
    if fingerprint is None:
        raise ValueError(
            f"{name} was built with {metadata['limits']}, and there is no click log to rebuild it"
        )
    logger.warning(
        "Passing over %s, which is not from the current click log with standard limits",
        name,
    )
    return False


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned click events."""
    if is_up_to_date(spark, data_dir, "events_clean"):
        return read_table(spark, data_dir, "events_clean", EVENT_COLUMNS)
    return clean_events(read_table(spark, data_dir, "events_raw"))


def _read_or_build(
    spark: SparkSession,
    data_dir: str,
    name: str,
    build_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    if is_up_to_date(spark, data_dir, name):
        return read_table(spark, data_dir, name)
    return build_fn(read_events(spark, data_dir))


def read_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every session with its start and end times and event counts."""
    return _read_or_build(spark, data_dir, "sessions", session_table)


def read_funnels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every session with its funnel and funnel validity flag."""
    return _read_or_build(spark, data_dir, "session_funnels", funnel_table)


def read_sessions_with_funnels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session and funnel columns together. A join is only needed for materialised tables."""
    if not all(
        is_up_to_date(spark, data_dir, name) for name in ("sessions", "session_funnels")
    ):
        return with_validity(session_summary(read_events(spark, data_dir)))
    event_counts = read_sessions(spark, data_dir).select(
        "session_id", "total_events", *STAGE_COUNTS
    )
    return read_funnels(spark, data_dir).join(event_counts, "session_id")


def read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table."""
    return _read_or_build(spark, data_dir, "ml_features", feature_table)


def read_stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table for jobs that scan it several times, checkpointing it if it had to be rebuilt."""
    features = read_features(spark, data_dir)
    return (
        features
        if is_up_to_date(spark, data_dir, "ml_features")
        else checkpoint(features)
    )


def read_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned item property log."""
    return clean_item_properties(read_table(spark, data_dir, "item_properties_raw"))


def read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read scored sessions from ``score_log``, falling back to ``test_predictions`` if it is missing."""
    if has_table(spark, data_dir, "score_log") or not has_table(
        spark, data_dir, "test_predictions"
    ):
        return filter_scored(read_table(spark, data_dir, "score_log"))
    return filter_scored(read_table(spark, data_dir, "test_predictions"))


def read_scores_with_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scored sessions with early-activity features, joining any missing columns from the feature table."""
    scores = read_scores(spark, data_dir)
    missing_cols = [column for column in LOGGED_INPUTS if column not in scores.columns]
    if missing_cols:
        features = read_features(spark, data_dir).select("session_id", *missing_cols)
        scores = scores.join(features, "session_id", "left")
    return with_engagement(scores)
