"""Tests that materialised tables are reused only while up to date, and that jobs limit clickstream scans."""

import json
import re
from contextlib import contextmanager
from pathlib import Path

import pytest

from cartwise.jobs import JOBS
from cartwise.operators.ranges import RANGE_COL
from cartwise.plans import funnels_sql, sessions_sql
from cartwise.plans._inputs import read_funnels
from cartwise.session import temporary_setting
from cartwise.sources.tables import read_table
from tests import awkward_shop
from tests.helpers import assert_same_rows, run_sql


@contextmanager
def event_log(spark, folder):
    """Capture Spark listener events. The yielded list is populated only after the block exits."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    events = []
    conf = context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        with temporary_setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
            yield events
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    events += map(json.loads, (folder / "events").read_text().splitlines())


def count_scanned_rows(events, table_name):
    """Return the total output rows across all scans of a table, according to the Spark event log."""
    nodes, accumulator_ids = [
        event["sparkPlanInfo"] for event in events if "sparkPlanInfo" in event
    ], set()
    for node in nodes:
        nodes += node["children"]
        if table_name in node["metadata"].get("Location", ""):
            accumulator_ids |= {
                m["accumulatorId"]
                for m in node["metrics"]
                if m["name"] == "number of output rows"
            }
    tasks = [
        event["Task Info"]
        for event in events
        if event["Event"] == "SparkListenerTaskEnd"
    ]
    return sum(
        int(acc["Update"])
        for task in tasks
        for acc in task["Accumulables"]
        if acc["ID"] in accumulator_ids
    )


def test_stale_tables_are_ignored_after_new_events_arrive(spark, tmp_path):
    raw_events = awkward_shop.tables()["events_raw"]
    input_dir = awkward_shop.write(tmp_path, {"events_raw": raw_events[::2]})
    for name in ("clean_events", "build_session_funnels"):
        JOBS[name](spark, input_dir, input_dir)
    assert all(
        "session_funnels" in path
        for path in read_funnels(spark, input_dir).inputFiles()
    )

    awkward_shop.write(tmp_path, {"events_raw": raw_events})
    kpis = JOBS["funnel_kpi_lock"](spark, input_dir)
    assert_same_rows(kpis.toArrow(), run_sql(input_dir, funnels_sql.FUNNEL_KPI_LOCK))


def test_table_with_different_session_timeout_is_ignored_or_rejected(spark, tmp_path):
    input_dir = awkward_shop.write(
        tmp_path / "shop", {"events_raw": awkward_shop.tables()["events_raw"]}
    )
    for output_dir in (input_dir, str(tmp_path / "alone")):
        JOBS["build_session_funnels"](spark, input_dir, output_dir, gap_s=60)
    kpis = JOBS["funnel_kpi_lock"](spark, input_dir)
    assert_same_rows(kpis.toArrow(), run_sql(input_dir, funnels_sql.FUNNEL_KPI_LOCK))
    with pytest.raises(
        ValueError, match="session_funnels was built with .*'gap_s': 60"
    ):
        JOBS["funnel_kpi_lock"](spark, str(tmp_path / "alone"))


def test_repeated_query_does_not_rewrite_tables(spark, awkward_dir, tmp_path):
    for _ in range(2):
        result = JOBS["parameterised_session_query"](spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        result.toArrow(), run_sql(awkward_dir, sessions_sql.PARAMETERISED_SESSION_QUERY)
    )
    assert [version.name for version in Path(tmp_path).glob("*/v*")] == ["v1", "v1"]


@pytest.mark.parametrize(
    "name",
    [
        "sessionize_events",
        "events_with_item_state",
        "category_conversion",
        "category_subtree_conversion",
    ],
)
def test_raw_events_are_scanned_only_twice_with_hot_key_splitting(
    spark, shop_dir, tmp_path, name
):
    raw_count = read_table(spark, shop_dir, "events_raw").count()
    with event_log(spark, tmp_path) as events:
        JOBS[name](spark, shop_dir).write.format("noop").mode("append").save()
    assert count_scanned_rows(events, "events_raw") == 2 * raw_count
    assert re.search(rf"hashpartitioning\(\w+#\w+, {RANGE_COL}", str(events))


def test_pipeline_aggregates_sessions_in_single_scan(spark, awkward_dir, tmp_path):
    JOBS["run_all_stages"](
        spark, awkward_dir, str(tmp_path), stop_after="events_sessionized"
    )
    clean_count = read_table(spark, str(tmp_path), "events_clean").count()
    with event_log(spark, tmp_path) as events:
        JOBS["run_all_stages"](
            spark, awkward_dir, str(tmp_path), stop_after="ml_features"
        )
    assert count_scanned_rows(events, "events_clean") == clean_count
