"""Jobs that measure shop traffic and estimate the business value of targeting it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.operators import audiences, business, features, revenue, sketches
from cartwise.operators.scores import with_risk
from cartwise.operators.significance import conversion_intervals
from cartwise.operators.uplift import ORDER_VALUE
from cartwise.plans._inputs import (
    read_events,
    read_features,
    read_funnels,
    read_properties,
    read_scores,
)
from cartwise.sources.scratch import checkpoint
from cartwise.sources.store import TableStore
from cartwise.sources.tables import read_table


def traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise valid traffic: session and visitor counts, date range and conversion rate."""
    return business.traffic_summary(
        features.label_sessions(read_funnels(spark, data_dir))
    )


def business_impact_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    relative_lift: float = business.ASSUMED_RELATIVE_LIFT,
    order_value: float = ORDER_VALUE,
    contact_cost: float = business.CONTACT_COST,
) -> DataFrame:
    """Project monthly revenue, cost and ROI of contacting top-scored traffic, per model and budget."""
    scores = read_scores(spark, data_dir)
    traffic = checkpoint(traffic_summary(spark, data_dir))
    TableStore(spark, output_dir).report(traffic=traffic)
    return business.targeting_impact(
        scores,
        traffic,
        relative_lift=relative_lift,
        order_value=order_value,
        contact_cost=contact_cost,
    )


def segment_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift over the overall conversion rate by day type, part of day, visitor type and engagement quartile."""
    dimensions = {
        "Day Type": F.expr("if(is_weekend = 1, 'Weekend', 'Weekday')"),
        "Part of Day": F.col("part_of_day"),
        "User Type": F.col("user_type"),
    }
    quartile_dimensions = {"Engagement": "engagement_score"}
    return business.segment_lift(
        read_features(spark, data_dir), dimensions, quartile_dimensions
    )


def visitor_type_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion rates by visitor type, with 95% confidence intervals to tell real differences from noise."""
    sessions = features.with_history_features(
        features.label_sessions(read_funnels(spark, data_dir))
    )
    return conversion_intervals(sessions, ["user_type"], features.LABEL)


def intervention_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the audience size for each intervention type, to decide which to build first."""
    sessions = features.label_sessions(
        features.sessions_with_early_counts(read_events(spark, data_dir))
    )
    scored_audiences = audiences.audience_sizes(
        with_risk(read_scores(spark, data_dir)), audiences.SCORED_AUDIENCES
    )
    return audiences.audience_sizes(sessions).union(scored_audiences)


def intervention_roi_monitor(
    spark: SparkSession, data_dir: str, min_roi_pct: int = revenue.MIN_ROI_PERCENT
) -> DataFrame:
    """Measure each live offer's weekly ROI against its holdout; alert after two consecutive weeks below the minimum."""
    decisions, orders = (
        read_table(spark, data_dir, name)
        for name in ("intervention_log", "credited_orders")
    )
    return revenue.weekly_offer_roi(decisions, orders, min_roi_pct)


def abandoned_cart_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily value of abandoned cart items, using prices as of the add-to-cart time."""
    events = read_events(spark, data_dir)
    funnels = read_funnels(spark, data_dir)
    items = audiences.abandoned_items(events, funnels, read_properties(spark, data_dir))
    return audiences.abandoned_value_per_day(items)


def approx_distinct_visitors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily visitor sketches per funnel stage, and estimate daily, weekly and total distinct visitors."""
    daily_sketches = sketches.daily_visitor_sketches(read_events(spark, data_dir))
    return sketches.visitors_by_period(
        TableStore(spark, output_dir).replace("visitor_sketches", daily_sketches)
    )
