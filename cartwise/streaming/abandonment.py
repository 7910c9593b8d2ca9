"""Detect abandoned carts in an event stream to trigger reminders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.utc import add_seconds
from cartwise.operators.groups import summarise
from cartwise.operators.sessions import SESSION_TIMEOUT_SECONDS
from cartwise.streaming.lateness import LATENESS_LIMIT_SECONDS, punctual

# Enable this for the query to merge session windows within each input partition before the
# shuffle. This avoids the skew of sending all of a bot's events to one task.
MERGE_BEFORE_SHUFFLE_SETTING = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)


def detect_abandoned_carts(
    events_df: DataFrame,
    gap_s: int = SESSION_TIMEOUT_SECONDS,
    lateness_s: int = LATENESS_LIMIT_SECONDS,
) -> DataFrame:
    """Return one row per closed session with an add-to-cart and no purchase, regardless of funnel validity.

    ``events_df`` is a stream of cleaned events in load order and must include ``load_timestamp``.
    In append mode, each session is emitted once, when on-time events can no longer extend it.
    """
    sessions_df = summarise(
        _with_watermark(punctual(events_df, lateness_s), lateness_s),
        ["visitorid", F.session_window("event_datetime", f"{gap_s} seconds")],
        addtocarts="count_if(event_type = 'addtocart')",
        transactions="count_if(event_type = 'transaction')",
    )
    return sessions_df.filter("addtocarts > 0 AND transactions = 0").select(
        "visitorid",
        F.col("session_window.start").alias("session_start"),
        add_seconds("session_window.end", -gap_s).alias("session_end"),
        "addtocarts",
        F.col("session_window.end").alias("trigger_time"),
    )


def _with_watermark(events_df: DataFrame, lateness_s: int) -> DataFrame:
    """Apply a watermark just before the earliest on-time event that a later load could contain.

    An event time later than its load time indicates clock skew. Such events are kept but must not
    advance the watermark, or other visitors' sessions would close early.
    """
    is_future_dated = F.expr("event_datetime > load_timestamp")
    watermarked_df = events_df.filter(~is_future_dated).withWatermark(
        "event_datetime", f"{lateness_s + 1} seconds"
    )
    return watermarked_df.union(events_df.filter(is_future_dated))
