"""Streaming counts of funnel events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.operators.groups import summarise
from cartwise.operators.spans import STAGE_COUNTS, encode_stage_indicators


def hourly_activity(events_df: DataFrame) -> DataFrame:
    """Count views, add-to-carts and purchases per UTC hour in a batch or streaming DataFrame.

    No watermark is set, so arbitrarily late events still update their hourly window. The state
    grows by only 24 rows a day.
    """
    agg_exprs = {column: F.sum(column) for column in STAGE_COUNTS}
    hourly_df = summarise(
        encode_stage_indicators(events_df),
        [F.window("event_datetime", "1 hour")],
        **agg_exprs
    )
    return hourly_df.selectExpr("window.start AS hour_start", *STAGE_COUNTS)
