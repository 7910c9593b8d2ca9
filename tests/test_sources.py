"""Tests for table storage, batch upserts and CSV ingestion.

The malformed CSV lines are synthetic test data.
"""

import gzip
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.types import StructType

from cartwise.operators.ranges import RANGE_COL
from cartwise.session import temporary_setting
from cartwise.sources import csv_feeds
from cartwise.sources.batches import UpsertTable
from cartwise.sources.landing import find_feed_files, unpack_landing
from cartwise.sources.loads import compute_batch_boundaries
from cartwise.sources.scratch import get_shared_folder, staging_folder
from cartwise.sources.store import TableStore
from cartwise.sources.tables import read_table, run_query
from tests.helpers import at, collect_by_key

EVENT_HEADER = "timestamp,visitorid,event,itemid,transactionid"


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "out"))


def ids(df):
    return sorted(row[0] for row in df.collect())


def test_replace_keeps_previous_version_readable(spark, store):
    previous_df = store.replace("numbers", spark.range(2))
    store.replace("numbers", spark.range(5, 7))
    assert (ids(previous_df), ids(store.read("numbers"))) == ([0, 1], [5, 6])


def test_uncommitted_version_is_not_visible_to_readers(spark, store):
    store.replace("numbers", spark.range(2))
    with pytest.raises(InterruptedError), store.publishing("numbers") as path:
        spark.range(9).write.parquet(path)
        raise InterruptedError
    assert ids(store.read("numbers")) == [0, 1]
    assert (
        ids(store.replace("numbers", spark.range(1)))
        == ids(store.read("numbers"))
        == [0]
    )


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_export_round_trip_is_lossless(spark, store, file_format):
    texts = ['15" wide, a\\', " padded ", "two\nlines", "青🧺", "x" * 30_000, "", None]
    rows = [(number, text, at(number), 0.1 + 0.2) for number, text in enumerate(texts)]
    df = spark.createDataFrame(
        rows, "id long, text string, time timestamp, share double"
    )
    assert collect_by_key(
        store.export("texts", df, file_format), "id"
    ) == collect_by_key(df, "id")


def test_export_rejects_unsupported_format(spark, store):
    with pytest.raises(ValueError, match="Unsupported format 'xlsx'"):
        store.export("numbers", spark.range(1), "xlsx")


def test_read_table_reports_missing_columns_and_tables(spark, store):
    store.replace("category_tree_raw", spark.range(1).toDF("categoryid"))
    with pytest.raises(
        ValueError, match="lacks required columns: parentid, load_timestamp"
    ):
        read_table(spark, store.folder.location, "category_tree_raw")
    with pytest.raises(FileNotFoundError, match="events_raw"):
        read_table(spark, store.folder.location, "events_raw")


def test_query_parameters_prevent_sql_injection(spark):
    tables = {"numbers": spark.range(3)}
    query = "SELECT id FROM numbers WHERE string(id) = :wanted"
    assert ids(run_query(spark, tables, query, {"wanted": "1"})) == [1]
    assert ids(run_query(spark, tables, query, {"wanted": "1' OR 'a' = 'a"})) == []


def test_staging_cleans_up_only_its_own_folder(spark):
    with staging_folder(spark) as outer:
        with staging_folder(spark) as inner:
            inner.write_marker("note")
        assert Path(outer.location).is_dir()
        assert not Path(inner.location).exists()
    assert Path(inner.location).parent == Path(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize(
    "loads", [[0], [0, 1], [0] * 50 + [1, 2], [0, 1] + [2] * 50, list(range(10))]
)
def test_batches_cover_all_rows_in_order_without_overlapping_timestamps(spark, loads):
    df = spark.createDataFrame(
        [(load, at(load)) for load in loads], "load int, loaded timestamp"
    )
    boundaries = compute_batch_boundaries(df.distinct(), "loaded")
    batches = [
        ids(boundaries.place(df).filter(f"{RANGE_COL} = {batch}"))
        for batch in range(boundaries.count)
    ]
    assert all(batches)
    assert len(batches) == min(3, len(set(loads)))
    assert sum(batches, []) == loads
    assert sum(len(set(batch)) for batch in batches) == len(set(loads))


@pytest.mark.parametrize("fold_share", [0, 100])
@pytest.mark.parametrize("merge_every", [1, 2, 16])
def test_upsert_replaces_all_rows_per_key_and_skips_replayed_batches(
    spark, store, merge_every, fold_share
):
    schema = StructType.fromDDL("visitor int, visit string")
    batches = {
        1: [(1, "a"), (1, "b"), (2, "c")],
        2: [(1, "ab"), (3, "d")],
        3: [(3, "e"), (3, "f")],
    }
    for batch_id in (1, 2, 2, 3, 1):
        table = UpsertTable(
            store, "visits", ["visitor"], schema, merge_every, fold_share
        )
        table.upsert(batch_id, spark.createDataFrame(batches[batch_id], schema))
    expected = [(1, "ab"), (2, "c"), (3, "e"), (3, "f")]
    assert sorted(table.read().collect()) == sorted(table.fold().collect()) == expected
    assert sorted(store.read("visits").collect()) == expected


def test_every_line_is_loaded_or_rejected_with_reason(store, tmp_path):
    expected_rejects = {
        '1,2,vi"ew,,': "stray or unclosed quote",
        '1,2,"view,,': "stray or unclosed quote",
        " ": "wrong number of fields",
        "1,2,view,,,": "wrong number of fields",
        "1,2.0,view,,": "visitorid is no integer",
        "1,2,view,9223372036854775808,": "itemid is no integer",
        '1,2,"",,': "event is missing",
        EVENT_HEADER: "event_ts_ms is no integer",
    }
    path = tmp_path / "events.csv"
    path.write_text(
        "\r\n".join([EVENT_HEADER, '"-1",+2," a""b,\\",,""', "", *expected_rejects])
    )
    result = csv_feeds.load_feed(store, csv_feeds.EVENTS, [str(path)])
    assert result.loaded.drop("load_timestamp").collect() == [
        (-1, 2, ' a"b,\\', None, None)
    ]
    assert result.loaded.first().load_timestamp is not None
    assert collect_by_key(result.rejected, "line", "reject_reason") == expected_rejects


def test_multi_split_read_skips_only_the_header(spark, store, tmp_path):
    lines = [f"{number % 300},{number}" for number in range(-1, 900)]
    (tmp_path / "category_tree_1.csv").write_text("\n".join(lines))
    (tmp_path / "category_tree_2.csv.gz").write_bytes(
        gzip.compress(b"categoryid,parentid\n7,0\n300,300\n")
    )
    (paths,) = find_feed_files(spark, str(tmp_path), [csv_feeds.CATEGORY_TREE]).values()
    with temporary_setting(spark, "spark.sql.files.maxPartitionBytes", "500"):
        result = csv_feeds.load_feed(store, csv_feeds.CATEGORY_TREE, paths)
    assert collect_by_key(result.loaded, "categoryid", "parentid") == {
        number: number for number in range(301)
    }
    assert result.summary().first() == ("category_tree", 2, 301, 601, 0)


def test_large_landing_file_is_partitioned_in_line_order(spark, store):
    lines = spark.range(1, 101).selectExpr(
        "'category_tree' AS feed",
        "'tree.csv' AS file_name",
        "id AS line_no",
        "concat(id % 7, ',', id) AS line_text",
    )
    paths = unpack_landing(lines, store.folder, min_lines=8)["category_tree"]
    assert len(list(Path(paths[0]).glob("part=*"))) > 10
    loaded_df = csv_feeds.load_feed(store, csv_feeds.CATEGORY_TREE, paths).loaded
    assert collect_by_key(loaded_df, "categoryid", "parentid") == {
        line % 7: line for line in range(2, 9)
    }


def test_missing_file_fails_load_before_table_is_replaced(spark, store, tmp_path):
    (tmp_path / "events_1.csv").write_text(EVENT_HEADER)
    with pytest.raises(FileNotFoundError, match="events_2.csv"):
        csv_feeds.load_feed(
            store, csv_feeds.EVENTS, [str(tmp_path / f"events_{n}.csv") for n in (1, 2)]
        )
    assert not store.has("events_raw")
    with pytest.raises(FileNotFoundError, match="item_properties"):
        find_feed_files(spark, str(tmp_path))
