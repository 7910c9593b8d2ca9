"""Activity spans: the partial aggregates from which sessions are built.

A single bot can produce a large share of the log, so partitioning raw events by visitor would cause
skew. Events are first aggregated to one *span* per visitor and time slot. The slot length equals the
session timeout, so a span's events all belong to one session, and a visitor has at most 48 spans a day
at the default timeout, regardless of event volume. Per-visitor windows run over spans only.

Spans have the same columns as sessions, so stored sessions can be merged with new spans.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.operators.events import STAGES
from cartwise.operators.groups import derive, summarise
from cartwise.sources.sizing import repartition_for_tasks

STAGE_COUNTS = ("views", "addtocarts", "transactions")
SPAN_COLUMNS = ("visitorid", "session_start", "session_end", *STAGE_COUNTS)

# Number of salt buckets: a hot (visitor, second) key is spread across at most this many tasks.
_SKEW_BUCKETS = 256

# Aggregations that roll stage counts up into a span.
_SPAN_AGGREGATES = {
    "session_start": "min(event_datetime)",
    "session_end": "max(event_datetime)",
    **{count_col: f"sum({count_col})" for count_col in STAGE_COUNTS},
    **{
        f"first_{stage}_time": f"min(if({stage}s > 0, event_datetime, NULL))"
        for stage in STAGES
    },
    "last_transaction_time": "max(if(transactions > 0, event_datetime, NULL))",
}

# Aggregations that roll spans up into a session.
_SESSION_AGGREGATES = {
    "session_start": "min(session_start)",
    "session_end": "max(session_end)",
    **{count_col: f"sum({count_col})" for count_col in STAGE_COUNTS},
    **{f"first_{stage}_time": f"min(first_{stage}_time)" for stage in STAGES},
    "last_transaction_time": "max(last_transaction_time)",
    "revenue": "sum(revenue)",
    **{
        f"{count_col}_so_far": f"min_by({count_col}_so_far, session_start)"
        for count_col in STAGE_COUNTS
    },
}


def time_slot(timestamp_col: str, gap_s: int, seconds_earlier: int = 0) -> Column:
    """Return the index of the ``gap_s``-second slot containing the timestamp minus ``seconds_earlier``."""
    if gap_s < 1:
        raise ValueError(f"The idle limit must be at least one second, got {gap_s}")
    return F.expr(f"(unix_seconds({timestamp_col}) - {seconds_earlier}) div {gap_s}")


def explode_session_slots(gap_s: int, end_col: str = "session_end") -> Column:
    """Generate one row per ``slot`` from ``session_start`` through ``end_col``."""
    return F.explode(
        F.sequence(time_slot("session_start", gap_s), time_slot(end_col, gap_s))
    ).alias("slot")


def encode_stage_indicators(
    events: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """One-hot encode each event's funnel stage, keeping its visitor, timestamp and ``extra_cols``."""
    indicators = [f"bigint(event_type = '{stage}') AS {stage}s" for stage in STAGES]
    return events.selectExpr("visitorid", "event_datetime", *extra_cols, *indicators)


def count_stages_per_second(
    stage_indicators: DataFrame, num_tasks: int | None = None
) -> DataFrame:
    """Sum stage indicators per visitor and second, collapsing bursts and duplicates into one row.

    Most keys are unique, so map-side aggregation holds nearly a whole input partition in memory.
    If ``num_tasks`` is set, rows are shuffled first, salted by input partition id to spread heavily
    duplicated events. The output may then have one row per salt bucket for a visitor and second.
    """
    aggregates = {count_col: f"sum({count_col})" for count_col in STAGE_COUNTS}
    keys = ["visitorid", "event_datetime"]
    if not num_tasks:
        return summarise(stage_indicators, keys, **aggregates)
    salted = repartition_for_tasks(
        stage_indicators.withColumn("share", F.spark_partition_id() % _SKEW_BUCKETS),
        num_tasks,
        *keys,
        "share",
    )
    return summarise(salted, [*keys, "share"], **aggregates).drop("share")


def build_activity_spans(
    events: DataFrame, gap_s: int, also_by: Sequence[str] = ()
) -> DataFrame:
    """Build one span per visitor and slot, with its start, end, and per-stage count and first timestamp."""
    slot = time_slot("event_datetime", gap_s).alias("slot")
    return summarise(
        encode_stage_indicators(events, also_by),
        ["visitorid", slot, *also_by],
        **_SPAN_AGGREGATES,
    )


def aggregate_spans(spans: DataFrame, by: Sequence[str]) -> DataFrame:
    """Combine each group of spans into one, aggregating only the metrics present in the input."""
    input_cols = set(spans.columns)
    return summarise(
        spans,
        by,
        **{
            name: agg_expr
            for name, agg_expr in _SESSION_AGGREGATES.items()
            if name in input_cols
        },
    )


def spans_with_early_counts(
    counts_per_second: DataFrame,
    gap_s: int,
    window_s: int,
    num_tasks: int | None = None,
) -> DataFrame:
    """Build spans with additional per-stage counts for the first ``window_s`` seconds from their start.

    Takes the output of :func:`count_stages_per_second`. The window can extend into the next slot, so
    rows at the start of a slot are also replicated to the previous slot, with ``at_home`` set to false.
    """
    if not 0 <= window_s <= gap_s:
        raise ValueError(
            f"The window must lie between 0 and the idle limit, got {window_s}"
        )
    event_slot = time_slot("event_datetime", gap_s)
    slots = F.sequence(
        time_slot("event_datetime", gap_s, seconds_earlier=window_s), event_slot
    )
    first_second = F.expr("min(if(at_home, unix_seconds(event_datetime), NULL))")
    slotted_counts = (
        repartition_for_tasks(
            counts_per_second.withColumn("slot", F.explode(slots)),
            num_tasks,
            "visitorid",
            "slot",
        )
        .withColumn("at_home", F.col("slot") == event_slot)
        .withColumn(
            "first_second", first_second.over(Window.partitionBy("visitorid", "slot"))
        )
        .filter("first_second IS NOT NULL")
    )
    in_window = f"unix_seconds(event_datetime) <= first_second + {window_s}"
    return summarise(
        slotted_counts,
        ["visitorid", "slot"],
        **{
            name: f"{agg_expr} FILTER (WHERE at_home)"
            for name, agg_expr in _SPAN_AGGREGATES.items()
        },
        **{
            f"{count_col}_so_far": f"sum({count_col}) FILTER (WHERE {in_window})"
            for count_col in STAGE_COUNTS
        },
    )


def with_session_seq(spans: DataFrame, gap_s: int) -> DataFrame:
    """Add ``session_seq``, starting at 1 for each visitor. Spans may overlap or contain one another."""
    visitor_window = Window.partitionBy("visitorid").orderBy("session_start")
    preceding_window = visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    is_new_session = F.expr(
        f"if(unix_seconds(session_start) - unix_seconds(active_until) <= {gap_s}, 0, 1)"
    )
    return (
        spans.withColumn("active_until", F.max("session_end").over(preceding_window))
        .withColumn("session_seq", F.sum(is_new_session).over(visitor_window))
        .drop("active_until")
    )


def session_id() -> Column:
    """Build the session id from the visitor id and session sequence number, e.g. ``17_2``."""
    return F.expr("concat(visitorid, '_', session_seq)")


def merge_spans(spans: DataFrame, gap_s: int) -> DataFrame:
    """Merge each visitor's spans into sessions where they are at most ``gap_s`` seconds apart."""
    return derive(
        aggregate_spans(with_session_seq(spans, gap_s), ["visitorid", "session_seq"]),
        session_id=session_id(),
        session_duration_seconds="unix_seconds(session_end) - unix_seconds(session_start)",
        total_events="views + addtocarts + transactions",
        **{f"has_{stage}": f"int({stage}s > 0)" for stage in STAGES},
    )
