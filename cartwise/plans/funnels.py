"""Jobs that build the session funnel table and analyse drop-off, seasonality and time to conversion."""

from pyspark.sql import DataFrame, SparkSession

from cartwise.functions.utc import SATURDAY, monday_of, utc_date, utc_hour, utc_weekday
from cartwise.operators import features, funnels, hierarchy, seasonality, significance
from cartwise.operators.events import STAGES
from cartwise.operators.groups import summarise
from cartwise.operators.sessions import SESSION_TIMEOUT_SECONDS
from cartwise.plans._inputs import (
    origin,
    read_events,
    read_funnels,
    read_properties,
    read_sessions_with_funnels,
)
from cartwise.sources.store import TableStore


def build_session_funnels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    gap_s: int = SESSION_TIMEOUT_SECONDS,
) -> DataFrame:
    """Overwrite the funnel table, flagging sessions whose stages are missing or out of order."""
    store = TableStore(spark, output_dir)
    lineage = origin(spark, data_dir, gap_s=gap_s)
    table = funnels.funnel_table(read_events(spark, data_dir), gap_s)
    stored_table = store.replace("session_funnels", table, note=lineage)
    store.report(funnel_rates=funnels.conversion_rates(stored_table))
    return stored_table


def funnel_kpi_lock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the canonical funnel KPIs used to reconcile downstream analyses."""
    return funnels.kpi_lock(read_funnels(spark, data_dir))


def weekly_funnel_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly stage counts and conversion rates to identify which funnel step changed."""
    week_start = monday_of(utc_date("session_start"))
    sessions = read_funnels(spark, data_dir).withColumn("week_start", week_start)
    return funnels.conversion_rates(sessions, by=["week_start"])


def funnel_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many sessions are excluded from the funnel metrics, by reason."""
    return funnels.funnel_validity(read_funnels(spark, data_dir))


def funnel_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid sessions and drop-offs per stage, over the full session and its first five minutes."""
    return funnels.stage_counts(read_funnels(spark, data_dir))


def stratified_funnels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drop-off at each funnel stage by category, visitor type and part of day."""
    sessions, category_activity = hierarchy.build_category_activity(
        read_events(spark, data_dir), read_properties(spark, data_dir)
    )
    flags = {f"has_{stage}": f"int(sum({stage}s) > 0)" for stage in STAGES}
    features_df = features.with_calendar_features(
        features.with_history_features(sessions)
    )
    session_segments = features_df.unpivot(
        list(flags), list(features.CATEGORICAL_FEATURES), "dimension", "segment"
    )
    category_segments = summarise(
        category_activity, ["visitorid", "session_start", "categoryid"], **flags
    ).selectExpr(*flags, "'category' AS dimension", "string(categoryid) AS segment")
    return funnels.segment_funnels(
        session_segments.unionByName(category_segments), ["dimension", "segment"]
    )


def funnel_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drop-off by funnel stage for valid sessions."""
    return funnels.funnel_dropoff(read_funnels(spark, data_dir))


def behaviour_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the duration and activity of converting and non-converting sessions."""
    return funnels.behaviour_by_outcome(read_sessions_with_funnels(spark, data_dir))


def conversion_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long buyers take from first view to cart to purchase."""
    return funnels.conversion_speed(read_funnels(spark, data_dir))


def visitor_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment visitors by their number of valid sessions."""
    return funnels.visitor_frequency(read_funnels(spark, data_dir))


def conversion_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic and conversion by hour of day, flagging the best and worst hours."""
    return seasonality.conversion_by_hour(read_funnels(spark, data_dir))


def conversion_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic and conversion by day of week, and the gap between workdays and weekends."""
    return seasonality.conversion_by_weekday(read_funnels(spark, data_dir))


def conversion_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic and conversion by day of week and hour, for campaign scheduling."""
    return seasonality.conversion_by_weekday_and_hour(read_funnels(spark, data_dir))


def daily_conversion_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily session counts and conversion rates, with a seven-point moving average of the rate."""
    return seasonality.daily_conversion_trend(read_funnels(spark, data_dir))


def hour_conversion_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of independence between session start hour and conversion."""
    valid_sessions = funnels.filter_valid_sessions(read_funnels(spark, data_dir))
    return significance.chi_square_test(
        valid_sessions, utc_hour("session_start"), "has_transaction"
    )


def weekend_mann_whitney(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Mann-Whitney U test comparing conversion in workday and weekend sessions."""
    valid_sessions = funnels.filter_valid_sessions(read_funnels(spark, data_dir))
    is_workday = utc_weekday("session_start") < SATURDAY
    return significance.mann_whitney_test(
        valid_sessions, "has_transaction", is_workday
    ).withColumnsRenamed(
        {"first_size": "workday_sessions", "second_size": "weekend_sessions"}
    )
