"""Approximate aggregations using mergeable sketches, for tables where exact results are too expensive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.utc import monday_of, utc_date
from cartwise.operators.groups import summarise

# 2^14 registers keep a sketch under 17 kB with a standard error of 0.8%.
VISITOR_SKETCH_BITS = 14


def daily_visitor_sketches(
    events: DataFrame, precision_bits: int = VISITOR_SKETCH_BITS
) -> DataFrame:
    """Compute the event count and a HyperLogLog sketch of visitors per date and event type."""
    return summarise(
        events,
        [utc_date("event_datetime").alias("event_date"), "event_type"],
        event_count="count(*)",
        visitors=F.hll_sketch_agg("visitorid", precision_bits),
    )


def visitors_by_period(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into distinct visitor estimates at the ``day``, ``week`` and ``all`` grains."""
    period_sketches = sketches.withColumn("monday", monday_of("event_date")).selectExpr(
        "*",
        "stack(3, 'day', event_date, 'week', monday, 'all', date(NULL)) AS (grain, period)",
    )
    estimates = summarise(
        period_sketches,
        ["grain", "period", "event_type"],
        period_start=F.coalesce("period", F.min("event_date")),
        event_count="sum(event_count)",
        approx_visitors=F.hll_sketch_estimate(F.hll_union_agg("visitors")),
    )
    return estimates.select(
        "grain", "period_start", "event_type", "event_count", "approx_visitors"
    )


def approx_percentile_curve(
    df: DataFrame,
    value_col: str,
    by: Sequence[str] = (),
    step: int = 5,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles in one pass, with relative rank error at most ``1 / accuracy``; p0 and p100 are exact."""
    probabilities = [percentile / 100 for percentile in range(0, 101, step)]
    curves = summarise(
        df,
        by,
        sessions=F.count(value_col),
        least=F.min(value_col),
        greatest=F.max(value_col),
        curve=F.percentile_approx(value_col, probabilities, accuracy),
    )
    return curves.select("*", F.posexplode("curve")).selectExpr(
        *by,
        f"pos * {step} AS percentile",
        "sessions",
        f"CASE pos * {step} WHEN 0 THEN least WHEN 100 THEN greatest ELSE col END AS `{value_col}`",
    )
