"""Event sessionization and session-level summaries.

A session ends when inactivity exceeds the session timeout. Sessions are not split at midnight.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.arithmetic import rounded_percent, rounded_ratio
from cartwise.functions.utc import utc_date
from cartwise.operators.groups import derive, summarise
from cartwise.operators.ranges import RANGE_COL, KeyRanges
from cartwise.operators.spans import (
    SPAN_COLUMNS,
    build_activity_spans,
    merge_spans,
    with_session_seq,
    session_id,
    time_slot,
    explode_session_slots,
)

SESSION_TIMEOUT_SECONDS = 1_800
LONG_SESSION_SECONDS = 14_400

SESSION_COLUMNS = (
    "session_id",
    "visitorid",
    "session_start",
    "session_end",
    "session_duration_seconds",
    "total_events",
    "views",
    "addtocarts",
    "transactions",
    "has_transaction",
)

_EVENT_ORDER = ("event_ts_ms", "event_type", "itemid", "transactionid")


def session_summary(
    events: DataFrame, gap_s: int = SESSION_TIMEOUT_SECONDS
) -> DataFrame:
    """Return one row per session with its start, end, duration, and per-stage count, flag and first timestamp."""
    return merge_spans(build_activity_spans(events, gap_s), gap_s)


def session_table(events: DataFrame, gap_s: int = SESSION_TIMEOUT_SECONDS) -> DataFrame:
    """Select the columns of :func:`session_summary` that are stored in the session table."""
    return session_summary(events, gap_s).select(*SESSION_COLUMNS)


def extend_sessions(
    sessions: DataFrame | None, events: DataFrame, gap_s: int = SESSION_TIMEOUT_SECONDS
) -> DataFrame:
    """Incrementally merge new events into a session table. They may extend, precede or bridge sessions.

    Sessions are renumbered. Previously processed events are not required.
    """
    spans = build_activity_spans(events, gap_s).select(*SPAN_COLUMNS)
    if sessions is not None:
        spans = spans.union(sessions.select(*SPAN_COLUMNS))
    return merge_spans(spans, gap_s).select(*SESSION_COLUMNS)


def join_sessions(
    events: DataFrame, sessions: DataFrame, gap_s: int = SESSION_TIMEOUT_SECONDS
) -> DataFrame:
    """Inner-join event attributes to the sessions in which they occurred.

    ``events`` holds ``visitorid``, ``event_datetime`` and the attributes. A visitor's sessions never
    share a time slot, so an equi-join on the slot replaces a range join. Each attribute/session pair
    is returned once per slot in which it occurs.
    """
    slot_attributes = (
        events.withColumn("slot", time_slot("event_datetime", gap_s))
        .drop("event_datetime")
        .distinct()
    )
    return slot_attributes.join(
        sessions.select("*", explode_session_slots(gap_s)), ["visitorid", "slot"]
    ).drop("slot")


def sessionize(
    events: DataFrame,
    gap_s: int = SESSION_TIMEOUT_SECONDS,
    tie_break: str | None = None,
) -> DataFrame:
    """Add ``session_id``, ``session_seq`` and ``event_order_in_session`` to every event.

    Events are shuffled once, into balanced (visitor, time) ranges. Sessions are numbered within
    each range, then offset for the few visitors whose events cross a range boundary.
    ``tie_break`` optionally names a stable column, such as a stored event id, that distinguishes
    otherwise identical events, so that heavily duplicated events can be spread across tasks.
    """
    ranges = KeyRanges.balanced(events, ["visitorid", *_EVENT_ORDER, tie_break or 0])
    partitioned_events = ranges.place(
        events.filter("visitorid IS NOT NULL")
    ).repartition("visitorid", RANGE_COL)
    sessionized = _sessionise_within_ranges(partitioned_events, gap_s)
    if ranges.count > 1:
        boundary_visitors = F.broadcast(
            ranges.cut_groups("visitorid").select("visitorid").distinct()
        )
        offsets = _compute_range_offsets(
            partitioned_events.join(boundary_visitors, "visitorid"), gap_s
        )
        sessionized = derive(
            sessionized.join(F.broadcast(offsets), ["visitorid", RANGE_COL], "left"),
            session_seq="session_seq + coalesce(earlier_sessions, 0)",
            event_order_in_session="event_order_in_session + if(session_seq = 1, nvl(earlier_events, 0), 0)",
        )
    return sessionized.select(
        *events.columns,
        session_id().alias("session_id"),
        "session_seq",
        "event_order_in_session",
    )


def _sessionise_within_ranges(partitioned_events: DataFrame, gap_s: int) -> DataFrame:
    event_window = Window.partitionBy("visitorid", RANGE_COL).orderBy(*_EVENT_ORDER)
    cumulative_window = event_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ordered_events = derive(
        partitioned_events,
        position=F.row_number().over(event_window).cast("bigint"),
        previous=F.lag("event_datetime").over(event_window),
    )
    is_new_session = F.expr(
        f"if(unix_seconds(event_datetime) - unix_seconds(previous) <= {gap_s}, 0, 1)"
    )
    session_start_position = F.max(is_new_session * F.col("position")).over(
        cumulative_window
    )
    return derive(
        ordered_events,
        session_seq=F.sum(is_new_session).over(cumulative_window),
        event_order_in_session=F.col("position") - session_start_position + 1,
    )


def _compute_range_offsets(partitioned_events: DataFrame, gap_s: int) -> DataFrame:
    """For the first session of each (visitor, range), count prior sessions and its events in earlier ranges."""
    spans = summarise(
        partitioned_events,
        ["visitorid", RANGE_COL, time_slot("event_datetime", gap_s).alias("slot")],
        # Reference every column so Spark reuses the sessionization shuffle instead of rescanning the click log.
        session_start=F.min(
            F.struct("event_datetime", F.xxhash64(*partitioned_events.columns))
        )["event_datetime"],
        session_end="max(event_datetime)",
        events="count(*)",
    )
    session_window = Window.partitionBy("visitorid", "session_seq").orderBy(RANGE_COL)
    earlier_event_count = F.sum("events").over(
        session_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    return summarise(
        with_session_seq(spans, gap_s).withColumn(
            "earlier_events", earlier_event_count
        ),
        ["visitorid", RANGE_COL],
        earlier_sessions="min(session_seq) - 1",
        earlier_events="min_by(earlier_events, session_seq)",
    )


def session_overview(sessions: DataFrame) -> DataFrame:
    """Summarise all sessions in a single row, including those with an invalid funnel."""
    return summarise(
        sessions,
        total_sessions="count(*)",
        unique_visitors="count(DISTINCT visitorid)",
        avg_session_minutes=rounded_ratio(
            "sum(session_duration_seconds)", "60 * count(*)"
        ),
        first_session="min(session_start)",
        last_session="max(session_start)",
        conversion_pct=rounded_percent("sum(has_transaction)", "count(*)"),
    )


def sessions_per_day(sessions: DataFrame) -> DataFrame:
    """Count sessions by UTC start date."""
    return summarise(
        sessions, [utc_date("session_start").alias("session_date")], sessions="count(*)"
    )


def session_anomalies(
    sessions: DataFrame, max_duration_s: int = LONG_SESSION_SECONDS
) -> DataFrame:
    """Return sessions that suggest bot traffic or missing events, with a flag per anomaly type."""
    return sessions.selectExpr(
        "session_id",
        "visitorid",
        "session_duration_seconds",
        "total_events",
        "transactions > 0 AND views = 0 AS purchase_without_view",
        "transactions > 1 AS multiple_purchases",
        f"session_duration_seconds > {max_duration_s} AS very_long",
    ).filter("purchase_without_view OR multiple_purchases OR very_long")


def anomaly_counts(anomalies: DataFrame) -> DataFrame:
    """Count the sessions flagged for each anomaly type by :func:`session_anomalies`."""
    flag_cols = [name for name, dtype in anomalies.dtypes if dtype == "boolean"]
    return summarise(
        anomalies, **{flag_col: F.count_if(flag_col) for flag_col in flag_cols}
    )
