"""Tests for the physical plan properties that jobs need to scale to large tables."""

import re

import pytest

from cartwise.jobs import JOBS
from cartwise.operators.groups import join_group_summary, broadcast_if_small
from cartwise.operators.ranges import RANGE_COL
from cartwise.plans._inputs import read_features, read_funnels
from cartwise.session import temporary_setting
from cartwise.sources.batches import UpsertTable
from cartwise.sources.store import TableStore
from tests.helpers import get_physical_plan


def get_shuffle_keys(plan):
    return re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\)", re.sub(r"#\d+L?", "", plan)
    )


def test_funnel_kpis_prune_columns_and_push_down_filters(spark, shop_dir):
    plan = get_physical_plan(JOBS["funnel_kpi_lock"](spark, shop_dir), "formatted")
    assert (
        "ReadSchema: struct<event_ts_ms:bigint,visitorid:bigint,event:string>" in plan
    )
    assert re.search(r"PushedFilters: .*GreaterThan\(event_ts_ms,0\)", plan)


def test_events_are_preaggregated_before_shuffle_by_visitor(spark, shop_dir):
    visitor_keys, slot_keys = get_shuffle_keys(
        get_physical_plan(read_funnels(spark, shop_dir))
    )
    assert visitor_keys == "visitorid"
    assert slot_keys.startswith("visitorid, ")


def test_feature_plan_has_single_scan_and_no_join(spark, shop_dir):
    plan = get_physical_plan(read_features(spark, shop_dir))
    assert get_shuffle_keys(plan) == [
        "visitorid",
        "visitorid, slot",
        "visitorid, event_datetime",
    ]
    assert plan.count("FileScan") == 1
    assert "Join" not in plan


@pytest.mark.parametrize(
    "name", ["score_deciles", "topk_metrics", "treatment_policy", "uplift_ecdf"]
)
def test_ranking_windows_are_partitioned_by_range(spark, shop_dir, tiny_ranges, name):
    outermost_window = re.search(
        r"windowspecdefinition\((\w+)", get_physical_plan(JOBS[name](spark, shop_dir))
    )
    assert outermost_window[1] == RANGE_COL


@pytest.mark.parametrize(
    ("max_rows", "join"), [(10, "BroadcastHashJoin"), (9, "SortMergeJoin")]
)
def test_summary_is_broadcast_only_within_row_limit(spark, max_rows, join):
    summary_df = broadcast_if_small(
        spark.range(10).selectExpr("id", "-id AS figure"), max_rows
    )
    with temporary_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert join in get_physical_plan(
            join_group_summary(spark.range(100), summary_df, ["id"])
        )


def test_small_batch_lookup_does_not_shuffle_stored_table(spark):
    df = spark.range(1_000).selectExpr("id", "id % 7 AS visits")
    table = UpsertTable(TableStore(spark), "visitors", ["id"], df.schema, merge_every=1)
    table.upsert(1, df)
    with temporary_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert get_shuffle_keys(get_physical_plan(table.rows_for(spark.range(5)))) == []
