"""Compute streaming session counts as of decision time, for use in real-time scoring.

A session window only emits when the session ends, and a stateful function keyed by visitor would
send all of a bot's events to one task. Instead, each micro-batch runs the batch operators and
saves the last hour or two of activity in a small state table for the next micro-batch.

Once a load has been processed, input is complete up to its *watermark*: the load time minus the
allowed lateness. A session's counts are final when the watermark passes its decision time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from cartwise.functions.utc import add_seconds
from cartwise.operators.funnels import DECISION_WINDOW_SECONDS
from cartwise.operators.groups import derive
from cartwise.operators.sessions import SESSION_TIMEOUT_SECONDS
from cartwise.operators.spans import (
    merge_spans,
    spans_with_early_counts,
    encode_stage_indicators,
    count_stages_per_second,
)
from cartwise.sources.batches import AppendTable
from cartwise.sources.store import TableStore
from cartwise.streaming.lateness import LATENESS_LIMIT_SECONDS, punctual

_RESULT_SCHEMA = """
    visitorid bigint, session_start timestamp, decision_time timestamp,
    events_so_far bigint, views_so_far bigint, addtocarts_so_far bigint
"""


class DecisionCounter:
    """Appends one row of decision-time counts per session to a table. Expects cleaned events in load order."""

    def __init__(
        self,
        store: TableStore,
        name: str,
        gap_s: int = SESSION_TIMEOUT_SECONDS,
        window_s: int = DECISION_WINDOW_SECONDS,
        lateness_s: int = LATENESS_LIMIT_SECONDS,
    ):
        self._store = store
        self._recent = f"streams/{name}/recent_seconds"
        self._gap_s = gap_s
        self._window_s = window_s
        self._lateness_s = lateness_s
        self._results = AppendTable(store, name, StructType.fromDDL(_RESULT_SCHEMA))

    def sink(self, events_df: DataFrame) -> DataStreamWriter:
        """Return a ``foreachBatch`` writer for cleaned events, which must include ``load_timestamp``."""
        return events_df.writeStream.foreachBatch(self.advance)

    def advance(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Safe to retry after a failure at any point."""
        state_table, prev_state_table = (
            f"{self._recent}/batch_{i}" for i in (batch_id, batch_id - 1)
        )
        if self._store.has(state_table):
            return
        prev_watermark = int(self._store.note(prev_state_table)) if batch_id else 0
        max_load_ts = (
            batch_df.selectExpr("unix_seconds(max(load_timestamp))").first()[0] or 0
        )
        watermark = max(prev_watermark, max_load_ts - self._lateness_s)

        event_ts = F.unix_seconds("event_datetime")
        activity_df = encode_stage_indicators(
            punctual(batch_df, self._lateness_s).filter(event_ts >= prev_watermark)
        )
        if batch_id:
            activity_df = activity_df.union(
                self._store.read(prev_state_table, schema=activity_df.schema)
            )
        is_newly_final = F.unix_seconds("decision_time").between(
            prev_watermark, watermark - 1
        )
        self._results.append(batch_id, self._counts(activity_df).filter(is_newly_final))

        # Retain one extra session gap to detect where pending sessions start. Longer sessions get a
        # truncated start time, but it is too early for them to be emitted again.
        retained_df = activity_df.filter(
            event_ts >= watermark - self._window_s - self._gap_s
        )
        self._store.replace(
            state_table, count_stages_per_second(retained_df), note=str(watermark)
        )

    def results(self) -> DataFrame:
        """Return all rows emitted so far."""
        return self._results.read()

    def _counts(self, activity_df: DataFrame) -> DataFrame:
        spans_df = spans_with_early_counts(
            count_stages_per_second(activity_df), self._gap_s, self._window_s
        )
        return derive(
            merge_spans(spans_df, self._gap_s),
            decision_time=add_seconds("session_start", self._window_s),
            events_so_far="views_so_far + addtocarts_so_far",
        )
