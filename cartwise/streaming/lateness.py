"""Late event handling for streaming sessions.

Lateness is measured against each event's own load time rather than the stream's progress, so
results do not depend on micro-batch boundaries.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.utc import SECONDS_PER_DAY, add_seconds
from cartwise.operators.groups import summarise

LATENESS_LIMIT_SECONDS = 3_600


def punctual(
    events_df: DataFrame, lateness_s: int = LATENESS_LIMIT_SECONDS
) -> DataFrame:
    """Return the cleaned events loaded at most ``lateness_s`` seconds after their event time."""
    return events_df.filter(
        F.col("load_timestamp") <= add_seconds("event_datetime", lateness_s)
    )


def build_final_heartbeat(
    events_df: DataFrame, offset_s: int = SECONDS_PER_DAY
) -> DataFrame:
    """Build a synthetic raw click log row ``offset_s`` seconds after the latest event or load time.

    The watermark only advances with new rows, so this heartbeat closes any sessions still open at
    the end of the input. Its own session stays open and is never emitted.
    """
    heartbeat_ts_expr = (
        f"unix_seconds(max(greatest(event_datetime, load_timestamp))) + {offset_s}"
    )
    return summarise(
        events_df,
        event_ts_ms=f"({heartbeat_ts_expr}) * 1000",
        visitorid="0L",
        event="'view'",
        load_timestamp=f"timestamp_seconds({heartbeat_ts_expr})",
    )
