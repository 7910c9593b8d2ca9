"""Jobs that build event tables, session tables and extracts from the raw clickstream."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cartwise.concurrency import run_concurrently
from cartwise.functions.arithmetic import total
from cartwise.operators import events, profiling, quality, sessions
from cartwise.operators.funnels import FUNNEL_COLUMNS, filter_valid_sessions
from cartwise.operators.groups import union_by_name, summarise
from cartwise.operators.sessions import SESSION_TIMEOUT_SECONDS, SESSION_COLUMNS
from cartwise.plans._inputs import (
    is_up_to_date,
    origin,
    read_events,
    read_funnels,
    read_sessions,
    read_sessions_with_funnels,
)
from cartwise.sources.scratch import checkpoint
from cartwise.sources.store import TableStore, require_format
from cartwise.sources.tables import read_table, require_columns, run_query

SESSION_TABLES = {"sessions": SESSION_COLUMNS, "session_funnels": FUNNEL_COLUMNS}

LONG_CART_SESSIONS = """
    SELECT session_id, s.session_duration_seconds, s.addtocarts, f.first_addtocart_time,
           f.has_transaction
    FROM sessions AS s JOIN session_funnels AS f USING (session_id)
    WHERE f.valid_funnel = 1
      AND s.addtocarts >= :min_carts
      AND s.session_duration_seconds > :min_seconds
"""
LONG_CART_PARAMETERS = {"min_carts": 1, "min_seconds": 300}


def clean_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the cleaned, typed event table used by downstream jobs, and report retained row counts."""
    store = TableStore(spark, output_dir)
    lineage = origin(spark, data_dir)
    raw_df = read_table(spark, data_dir, "events_raw")
    clean_df = store.replace("events_clean", events.event_table(raw_df), note=lineage)
    store.report(
        event_row_counts=quality.row_counts(
            {"events_raw": raw_df, "events_clean": clean_df}
        ),
        events_by_type=quality.table_overview(
            clean_df, "event_datetime", by=["event_type"]
        ),
    )
    return clean_df.drop("cleaned_at")


def sessionize_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    gap_s: int = SESSION_TIMEOUT_SECONDS,
) -> DataFrame:
    """Assign each cleaned event a session ID and in-session position, and overwrite ``events_sessionized``."""
    sessionized_df = sessions.sessionize(
        read_events(spark, data_dir), gap_s, tie_break="_metadata.row_index"
    )
    return TableStore(spark, output_dir).replace("events_sessionized", sessionized_df)


def build_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    gap_s: int = SESSION_TIMEOUT_SECONDS,
) -> DataFrame:
    """Overwrite the session table with each session's start and end times, duration and event counts."""
    store = TableStore(spark, output_dir)
    lineage = origin(spark, data_dir, gap_s=gap_s)
    sessions_df = store.replace(
        "sessions",
        sessions.session_table(read_events(spark, data_dir), gap_s),
        note=lineage,
    )
    store.report(
        session_overview=sessions.session_overview(sessions_df).drop("unique_visitors")
    )
    return sessions_df


def session_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of session and visitor counts, average duration, time range and conversion rate."""
    return sessions.session_overview(read_sessions(spark, data_dir))


def sessions_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all sessions by start date, to spot outages and traffic spikes."""
    return sessions.sessions_per_day(read_sessions(spark, data_dir))


def session_anomalies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return sessions that suggest bot traffic or missing events, and report anomaly counts."""
    store = TableStore(spark, output_dir)
    anomalies_df = store.replace(
        "session_anomalies", sessions.session_anomalies(read_sessions(spark, data_dir))
    )
    store.report(anomaly_counts=sessions.anomaly_counts(anomalies_df))
    return anomalies_df


def duration_percentile_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact duration percentiles, in minutes, for valid sessions."""
    valid_df = filter_valid_sessions(read_funnels(spark, data_dir))
    durations_df = valid_df.selectExpr(
        "session_duration_seconds / 60 AS duration_minutes"
    )
    return profiling.percentile_curve(durations_df, "duration_minutes")


def duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid sessions above the 99th percentile of duration, which reports exclude as outliers."""
    valid_df = filter_valid_sessions(read_funnels(spark, data_dir))
    durations_df = checkpoint(valid_df.select("session_id", "session_duration_seconds"))
    flagged_df = profiling.with_quantile_threshold(
        durations_df, "session_duration_seconds", 0.99
    )
    return flagged_df.filter("is_outlier").selectExpr(
        *durations_df.columns, "threshold AS threshold_seconds"
    )


def _materialize_session_tables(
    store: TableStore, data_dir: str
) -> dict[str, DataFrame]:
    """Read both session tables, rebuilding them unless the data or output directory has up-to-date copies."""
    spark = store.spark
    for directory in (data_dir, store.folder.location):
        if all(
            is_up_to_date(spark, data_dir, name, directory) for name in SESSION_TABLES
        ):
            return {name: read_table(spark, directory, name) for name in SESSION_TABLES}
    overwrite_table = partial(store.replace, note=origin(spark, data_dir))
    sessions_df = checkpoint(read_sessions_with_funnels(spark, data_dir))
    write_tasks = [
        partial(overwrite_table, name, sessions_df.select(*cols))
        for name, cols in SESSION_TABLES.items()
    ]
    return dict(zip(SESSION_TABLES, run_concurrently(spark, *write_tasks), strict=True))


def parameterised_session_query(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    query: str = LONG_CART_SESSIONS,
    parameters: dict | None = None,
) -> DataFrame:
    """Run a SQL query with named parameters against the ``sessions`` and ``session_funnels`` tables.

    The default query selects long sessions with an add-to-cart event, the target audience for a chat offer.
    """
    tables = _materialize_session_tables(TableStore(spark, output_dir), data_dir)
    return run_query(spark, tables, query, LONG_CART_PARAMETERS | (parameters or {}))


def _compute_control_totals(tables: dict[str, DataFrame]) -> DataFrame:
    session_totals_df = summarise(
        tables["sessions"],
        sessions="count(*)",
        visitors="count(DISTINCT visitorid)",
        events=total("total_events"),
    )
    funnel_totals_df = summarise(
        tables["session_funnels"],
        funnels="count(DISTINCT session_id)",
        valid_sessions=total("valid_funnel"),
        valid_carts=total("valid_funnel * has_addtocart"),
        valid_purchases=total("valid_funnel * has_transaction"),
    )
    return union_by_name(
        df.unpivot([], df.columns, "metric", "value")
        for df in (session_totals_df, funnel_totals_df)
    )


def export_session_extracts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Export the session and funnel tables to files, failing if the control totals do not reconcile."""
    require_format(file_format)
    store = TableStore(spark, output_dir)
    tables = _materialize_session_tables(store, data_dir)
    null_profiles, duplicate_counts = {}, {}
    for name, df in tables.items():
        require_columns(df, SESSION_TABLES[name], name)
        null_profiles[name] = quality.null_profile(df)
        duplicate_counts[name] = quality.count_duplicate_keys(df, ["session_id"])
    store.report(
        session_nulls=quality.union_profiles(null_profiles),
        repeated_sessions=quality.union_profiles(duplicate_counts),
    )

    export_tasks = [
        partial(store.export, name, df, file_format) for name, df in tables.items()
    ]
    extracts = dict(zip(tables, run_concurrently(spark, *export_tasks), strict=True))
    return quality.reconcile(
        _compute_control_totals(tables), _compute_control_totals(extracts)
    )
