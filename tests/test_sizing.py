"""Tests that task size stays bounded as the clickstream grows, even with few shuffle partitions configured."""

import pytest

from cartwise.jobs import JOBS
from cartwise.models.uplift import build_trial_population
from cartwise.plans import business_sql, catalogue_sql, features_sql
from cartwise.plans._inputs import read_events
from cartwise.session import temporary_setting
from cartwise.sources.files import Folder
from cartwise.sources.sizing import TASK_BYTES_SETTING, estimate_task_count
from cartwise.sources.tables import read_table
from cartwise.streaming.feeds import get_active_revisions
from tests.helpers import assert_same_rows, run_sql
from tests.test_stored_inputs import event_log


def run_with_small_tasks(spark, input_dir, event_log_dir, job):
    """Run a job with the target task size set to a tenth of the raw events table.

    Return its rows and the largest per-task shuffle read as a fraction of the event count.
    """
    input_bytes = Folder(spark, f"{input_dir}/events_raw.parquet").size()
    with (
        temporary_setting(spark, "spark.sql.shuffle.partitions", "1"),
        temporary_setting(spark, TASK_BYTES_SETTING, str(input_bytes // 10)),
        event_log(spark, event_log_dir) as events,
    ):
        rows = job(spark, input_dir).toArrow()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "1"
    shuffle_reads = [
        event["Task Metrics"]["Shuffle Read Metrics"]
        for event in events
        if "Task Metrics" in event
    ]
    return (
        rows,
        max(read["Total Records Read"] for read in shuffle_reads)
        / read_events(spark, input_dir).count(),
    )


def test_task_count_scales_with_input_size(spark, tmp_path):
    path = str(tmp_path / "odd name 100%")
    spark.range(10_000, numPartitions=2).write.parquet(path)
    df = spark.read.parquet(path)
    input_bytes = sum(file.stat().st_size for file in tmp_path.glob("*/part-*"))
    assert estimate_task_count(df) is None
    with temporary_setting(spark, TASK_BYTES_SETTING, "100"):
        assert estimate_task_count(df) == -(-input_bytes // 100)
        assert estimate_task_count(spark.range(10)) is None


def test_contact_session_join_has_bounded_task_size(spark, shop_dir, tmp_path):
    def build_population(spark, input_dir):
        return build_trial_population(
            read_table(spark, input_dir, "contact_log"), read_events(spark, input_dir)
        )

    rows, max_read_fraction = run_with_small_tasks(
        spark, shop_dir, tmp_path, build_population
    )
    assert max_read_fraction < 0.25
    assert_same_rows(rows, build_population(spark, shop_dir).toArrow())


def test_category_rollup_has_bounded_task_size(spark, shop_dir, tmp_path):
    rows, max_read_fraction = run_with_small_tasks(
        spark, shop_dir, tmp_path, JOBS["category_subtree_conversion"]
    )
    assert max_read_fraction < 0.4
    assert_same_rows(rows, run_sql(shop_dir, catalogue_sql.CATEGORY_SUBTREE_CONVERSION))


def test_audience_aggregation_has_bounded_task_size(spark, shop_dir, tmp_path):
    rows, max_read_fraction = run_with_small_tasks(
        spark, shop_dir, tmp_path, JOBS["intervention_audiences"]
    )
    assert max_read_fraction < 0.25
    assert_same_rows(rows, run_sql(shop_dir, business_sql.INTERVENTION_AUDIENCES))


def test_modelling_table_build_has_bounded_task_size(spark, shop_dir, tmp_path):
    rows, max_read_fraction = run_with_small_tasks(
        spark, shop_dir, tmp_path, JOBS["build_ml_features"]
    )
    assert max_read_fraction < 0.25
    assert_same_rows(rows, run_sql(shop_dir, features_sql.BUILD_ML_FEATURES))


def test_revision_deduplication_has_bounded_task_size(spark, tmp_path):
    path = str(tmp_path / "revisions")
    revisions = spark.range(40_000, numPartitions=2).selectExpr(
        "id div 2 AS key",
        "id AS value",
        "int(id % 2) AS revision",
        "id = 1 AS withdrawn",
    )
    revisions.write.parquet(path)
    with (
        temporary_setting(spark, "spark.sql.shuffle.partitions", "1"),
        temporary_setting(
            spark, TASK_BYTES_SETTING, str(Folder(spark, path).size() // 10)
        ),
        event_log(spark, tmp_path) as events,
    ):
        rows = get_active_revisions(spark.read.parquet(path), "key").collect()
    shuffle_reads = [
        event["Task Metrics"]["Shuffle Read Metrics"]
        for event in events
        if "Task Metrics" in event
    ]
    assert max(read["Total Records Read"] for read in shuffle_reads) < 10_000
    assert sorted(rows) == [(key, 2 * key + 1) for key in range(1, 20_000)]
