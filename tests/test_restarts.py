"""Tests that streams, incremental tables and the staged pipeline recover from an interruption at any point."""

import os
import statistics
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cartwise.jobs import JOBS
from cartwise.plans import incremental_sql, stages, stages_sql, streams, streams_sql
from cartwise.sources.store import TableStore
from tests import awkward_shop
from tests.awkward_shop import DAY
from tests.helpers import assert_same_rows, at, collect_by_key, make_raw_event, run_sql

RESUMABLE_JOBS = {
    "merge_late_sessions": (incremental_sql.MERGE_LATE_SESSIONS, {}),
    "upsert_item_properties": (incremental_sql.UPSERT_ITEM_PROPERTIES, {"fold": True}),
    "stream_clean_events": (streams_sql.STREAM_CLEAN_EVENTS, {}),
    "stream_hourly_activity": (streams_sql.STREAM_HOURLY_ACTIVITY, {}),
    "stream_cart_abandonment": (streams_sql.STREAM_CART_ABANDONMENT, {"final": False}),
    "stream_decision_counts": (streams_sql.STREAM_DECISION_COUNTS, {"final": False}),
}


def delete_last_commit(output_dir):
    """Simulate a crash between writing a micro-batch and committing it to the checkpoint."""
    commits = list(output_dir.glob("streams/*/checkpoint/commits/[0-9]*"))
    if commits:
        last_commit = max(commits, key=lambda path: int(path.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", RESUMABLE_JOBS)
def test_restarted_job_matches_uninterrupted_run(spark, awkward_dir, tmp_path, name):
    reference_sql, first_run_options = RESUMABLE_JOBS[name]
    tables = awkward_shop.tables()
    output_dir = tmp_path / "out"
    logs = ("events_raw", "item_properties_raw")
    loaded = {
        log: [row for row in tables[log] if row[-1] <= at(9 * DAY + 20_000)]
        for log in logs
    }

    JOBS[name](
        spark,
        awkward_shop.write(tmp_path / "half", loaded),
        str(output_dir),
        **first_run_options,
    )
    delete_last_commit(output_dir)
    for _ in range(2):
        result = JOBS[name](spark, awkward_dir, str(output_dir))
        assert_same_rows(result.toArrow(), run_sql(awkward_dir, reference_sql))


LOG_TABLES = ("events_raw", "item_properties_raw")
ORDERED_STREAMS = ("stream_cart_abandonment", "stream_decision_counts")


def half_of_a_load(rows):
    """Return all rows loaded before the largest load, plus every second row of that load."""
    largest_load_ts = statistics.mode(row[-1] for row in rows)
    return [row for row in rows if row[-1] < largest_load_ts] + [
        row for row in rows if row[-1] == largest_load_ts
    ][::2]


def out_of_order(rows):
    """Return every second row, leaving a mix of complete, partial and missing loads."""
    return rows[::2]


@pytest.mark.parametrize("arrived", [half_of_a_load, out_of_order])
@pytest.mark.parametrize("name", RESUMABLE_JOBS)
def test_late_rows_at_or_before_high_water_mark_are_not_dropped(
    spark, awkward_dir, tmp_path, name, arrived
):
    reference_sql, first_run_options = RESUMABLE_JOBS[name]
    tables = awkward_shop.tables()
    output_dir = str(tmp_path / "out")
    partial_dir = awkward_shop.write(
        tmp_path / "part", {log: arrived(tables[log]) for log in LOG_TABLES}
    )
    JOBS[name](spark, partial_dir, output_dir, **first_run_options)
    if arrived is out_of_order and name in ORDERED_STREAMS:
        with pytest.raises(ValueError, match="replay into a new output folder"):
            JOBS[name](spark, awkward_dir, output_dir)
    else:
        assert_same_rows(
            JOBS[name](spark, awkward_dir, output_dir).toArrow(),
            run_sql(awkward_dir, reference_sql),
        )


def test_small_load_does_not_rewrite_existing_files(spark, shop_dir, tmp_path):
    events = pq.read_table(f"{shop_dir}/events_raw.parquet").sort_by("load_timestamp")
    input_dir = str(tmp_path)

    def merge_and_get_mtimes(rows):
        pq.write_table(rows, tmp_path / "events_raw.parquet")
        result = JOBS["merge_late_sessions"](spark, input_dir, f"{input_dir}/out")
        assert_same_rows(
            result.toArrow(), run_sql(input_dir, incremental_sql.MERGE_LATE_SESSIONS)
        )
        return {
            path: path.stat().st_mtime_ns
            for path in tmp_path.glob("out/current_sessions/*/*")
        }

    assert merge_and_get_mtimes(events[:-20]) == merge_and_get_mtimes(events) != {}


@pytest.mark.parametrize(
    ("name", "dates"),
    [(name, range(4)) for name in ORDERED_STREAMS]
    + [(ORDERED_STREAMS[0], [2, 3, 0, 1])],
)
def test_source_files_are_copied_only_when_out_of_load_order(
    spark, awkward_dir, tmp_path, name, dates
):
    events = pq.read_table(f"{awkward_dir}/events_raw.parquet").sort_by(
        "load_timestamp"
    )
    (source_dir := tmp_path / "events_raw.parquet").mkdir()
    for month, batch in zip(
        dates, events.to_batches(len(events) // 4 + 1), strict=True
    ):
        pq.write_table(pa.table(batch), source_dir / f"{month}.parquet")
        os.utime(source_dir / f"{month}.parquet", (0, at(30 * DAY * month).timestamp()))
    result = JOBS[name](spark, str(tmp_path), str(tmp_path / "out"))
    assert_same_rows(result.toArrow(), run_sql(awkward_dir, RESUMABLE_JOBS[name][0]))
    copied = {path.name for path in tmp_path.glob("out/streams/*/inbox/*")} - {"end"}
    assert bool(copied) == (list(dates) != sorted(dates))


def test_source_directory_is_streamed_in_place(spark, awkward_dir, tmp_path):
    events = pq.read_table(f"{awkward_dir}/events_raw.parquet")
    source_dir = tmp_path / "events_raw.parquet"
    source_dir.mkdir()
    for new_parts in ([0, 1, 2], [3]):
        for part in new_parts:
            pq.write_table(
                events.take(list(range(part, events.num_rows, 4))),
                source_dir / f"{part}.parquet",
            )
        result = streams.stream_clean_events(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    assert_same_rows(
        result.toArrow(), run_sql(awkward_dir, streams_sql.STREAM_CLEAN_EVENTS)
    )
    assert len(list(tmp_path.glob("out/streams/*/checkpoint/commits/[0-9]*"))) == 4
    assert not list(tmp_path.glob("out/streams/*/inbox/*"))


class StreamingJobHarness:
    """Runs a streaming job after each load of ``(visitor, event, second)`` rows."""

    def __init__(self, spark, job, base_dir):
        self._run = partial(job, spark, str(base_dir / "in"), str(base_dir / "out"))
        self._folder, self._log = base_dir / "in", []

    def load(self, second, *events, final=False):
        self._log += [make_raw_event(*event, loaded=second) for event in events]
        awkward_shop.write(self._folder, {"events_raw": self._log})
        return collect_by_key(self._run(final=final), "visitorid")


def test_reminder_is_emitted_only_once_no_on_time_event_can_extend_session(
    spark, tmp_path
):
    harness = StreamingJobHarness(spark, streams.stream_cart_abandonment, tmp_path)
    future_dated_event = (3, "addtocart", 30 * DAY)
    assert (
        harness.load(0, (1, "addtocart", 0), (2, "addtocart", 0), future_dated_event)
        == {}
    )
    assert harness.load(5399, (9, "view", 5399)) == {}
    assert harness.load(5400, (1, "transaction", 1800), (2, "transaction", 1799)) == {}
    reminders = harness.load(9100, (9, "view", 9100))
    assert {visitor: row["trigger_time"] for visitor, row in reminders.items()} == {
        2: at(1800)
    }
    assert harness.load(9100, final=True).keys() == {2, 3}
    with pytest.raises(RuntimeError, match="declared ended"):
        harness.load(9200, (9, "view", 9200))


def test_decision_counts_are_emitted_once_while_session_is_open(spark, tmp_path):
    harness = StreamingJobHarness(spark, streams.stream_decision_counts, tmp_path)
    assert (
        harness.load(400, (1, "view", 100), (1, "addtocart", 300), (1, "view", 301))
        == {}
    )
    assert (
        harness.load(3600, (1, "transaction", 0), (1, "view", 2000), (1, "view", 3600))
        == {}
    )
    decision_counts = harness.load(5000, (1, "view", 5000))
    assert list(decision_counts[1].values()) == [1, at(0), at(300), 2, 1, 1]
    assert harness.load(9000, (1, "view", 6800), (1, "view", 8600)) == decision_counts
    assert harness.load(10_000, (1, "view", 10_000), final=True) == decision_counts


@pytest.mark.parametrize("arrived", [list, out_of_order])
def test_streaming_scores_match_batch_scores_from_saved_model(
    spark, awkward_dir, tmp_path, arrived
):
    partial_dir = awkward_shop.write(
        tmp_path / "part", {"events_raw": arrived(awkward_shop.tables()["events_raw"])}
    )
    streams.stream_session_scoring(spark, partial_dir, str(tmp_path))
    delete_last_commit(tmp_path)
    streamed = collect_by_key(
        streams.stream_session_scoring(spark, awkward_dir, str(tmp_path)), "session_id"
    )
    batch_df = JOBS["score_with_saved_model"](spark, awkward_dir, str(tmp_path))
    assert {key: row["risk_score"] for key, row in streamed.items()} == collect_by_key(
        batch_df, "session_id", "risk_score"
    )
    assert all(
        row["is_high_risk"] == (row["risk_score"] >= 0.9) for row in streamed.values()
    )


def test_pipeline_resumes_after_failure_and_reruns_after_completion(
    spark, awkward_dir, tmp_path, monkeypatch
):
    run = partial(stages.run_all_stages, spark, awkward_dir, str(tmp_path))
    expected = run_sql(awkward_dir, stages_sql.RUN_ALL_STAGES)
    store = TableStore(spark, str(tmp_path))
    stage_names = expected["stage"].to_pylist()

    def get_versions():
        return {
            name: Path(store.location(name)).name
            for name in stage_names
            if store.has(name)
        }

    def fail_during_write(_):
        spark.range(3).write.parquet(str(tmp_path / "ml_features" / "v1"))
        raise InterruptedError

    assert run(stop_after="item_properties_raw").count() == len(get_versions()) == 2
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(stages.features, "session_features", fail_during_write)
        run()
    assert "ml_features" not in get_versions()

    assert_same_rows(run().toArrow(), expected)
    assert get_versions() == {**dict.fromkeys(stage_names, "v1"), "ml_features": "v2"}
    assert_same_rows(run().toArrow(), expected)
    assert get_versions() == {**dict.fromkeys(stage_names, "v2"), "ml_features": "v3"}


def test_pipeline_raises_on_missing_input_column_or_unknown_stage(
    spark, awkward_dir, tmp_path
):
    run = partial(stages.run_all_stages, spark, awkward_dir, str(tmp_path))
    run(stop_after="category_tree_raw")
    store = TableStore(spark, str(tmp_path))
    store.replace("events_raw", store.read("events_raw").drop("event"))
    with pytest.raises(ValueError, match="events_raw lacks required columns: event"):
        run(stop_after="events_clean")
    with pytest.raises(ValueError, match="Unknown stage"):
        run(stop_after="lunch")
