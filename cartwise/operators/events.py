"""Validation and cleaning of raw clickstream events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.arithmetic import percent
from cartwise.operators.groups import summarise

# The event types that make up the funnel, in funnel order.
STAGES = ("view", "addtocart", "transaction")

EVENT_COLUMNS = (
    "visitorid",
    "event_ts_ms",
    "event_datetime",
    "event_type",
    "itemid",
    "transactionid",
)


def _get_validation_rules() -> dict[str, Column]:
    """Return the conditions a raw event must satisfy, keyed by rejection reason."""
    return {
        "bad_time": F.expr("event_ts_ms > 0"),
        "no_visitor": F.expr("visitorid IS NOT NULL"),
        "unknown_type": F.lower("event").isin(*STAGES),
    }


def clean_events(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return valid, typed funnel events with timestamps rounded half up to the second.

    Rows are not deduplicated. ``keep`` lists additional raw columns to pass through.
    """
    has_timestamp, has_visitor, is_funnel_event = _get_validation_rules().values()
    derived_columns = {
        "event_datetime": F.expr("timestamp_seconds((event_ts_ms + 500) div 1000)"),
        "event_type": F.lower("event"),
    }
    valid_events = raw.filter(has_timestamp & has_visitor & is_funnel_event)
    return valid_events.withColumns(derived_columns).select(*EVENT_COLUMNS, *keep)


def event_table(raw: DataFrame) -> DataFrame:
    """Build the cleaned event table with a run timestamp. ``event_id`` is stable once written."""
    return clean_events(raw).selectExpr(
        "monotonically_increasing_id() AS event_id",
        "*",
        "current_timestamp() AS cleaned_at",
    )


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Summarise all raw events by status: the event type if valid, otherwise the first rejection reason."""
    failures = [
        F.when(rule, None).otherwise(reason)
        for reason, rule in _get_validation_rules().items()
    ]
    status_summary = summarise(
        raw,
        [F.coalesce(*failures, F.lower("event")).alias("status")],
        row_count="count(*)",
        distinct_visitors="count(DISTINCT visitorid)",
        distinct_items="count(DISTINCT itemid)",
        first_ts_ms="min(event_ts_ms)",
        last_ts_ms="max(event_ts_ms)",
    )
    global_window = (
        Window.partitionBy()
    )  # At most six statuses, so a single partition is safe.
    return status_summary.select(
        "status",
        F.col("status").isin(*STAGES).alias("kept"),
        "row_count",
        percent("row_count", F.sum("row_count").over(global_window)).alias(
            "pct_of_rows"
        ),
        "distinct_visitors",
        "distinct_items",
        "first_ts_ms",
        "last_ts_ms",
    )
