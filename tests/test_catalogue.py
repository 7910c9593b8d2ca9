"""Test item attributes and the category hierarchy on small, handwritten datasets."""

from cartwise.operators import catalogue, hierarchy
from tests.helpers import START_MS, collect_by_key, make_clean_events

PROPERTIES_SCHEMA = "event_ts_ms long, itemid long, property string, value string"
EDGES_SCHEMA = "categoryid long, parentid long"


def test_items_use_latest_value_even_if_unparseable(spark):
    changelog = [
        (1, 10, "categoryid", "5"),
        (2, 10, "categoryid", "7.0"),
        (1, 10, "available", " 1 "),
        (1, 11, "categoryid", "12"),
        (2, 11, "categoryid", "n12"),
        (1, 11, "available", None),
        (3, 12, "categoryid", "40"),
        (3, 12, "categoryid", "6"),
        (1, 13, "Categoryid", "9"),
        (1, None, "categoryid", "9"),
        (1, 14, None, "x"),
    ]
    items_df = catalogue.item_table(spark.createDataFrame(changelog, PROPERTIES_SCHEMA))
    attributes = sorted(
        items_df.select("itemid", "categoryid", "is_available").collect()
    )
    assert attributes == [(10, 7, 1), (11, None, 0), (12, 6, 0), (13, None, 0)]


def test_joins_item_state_as_of_event_time(spark):
    changes = [
        (1000, "categoryid", "5"),
        (1000, "price", "9.99"),
        (2000, "available", "yes"),
    ]
    changes += [(3000, "categoryid", "n/a"), (3000, "price", None)]
    changelog_df = spark.createDataFrame(
        [(START_MS + ms, 1, *change) for ms, *change in changes], PROPERTIES_SCHEMA
    )
    events_df = make_clean_events(
        spark, [(ms, "view", ms / 1000, None, 1) for ms in (999, 1000, 2999, 3000)]
    )
    enriched_df = catalogue.with_item_state(
        events_df, catalogue.clean_item_properties(changelog_df)
    )
    assert sorted(
        enriched_df.select("visitorid", "categoryid", "is_available", "price").collect()
    ) == [
        (999, None, None, None),
        (1000, 5, None, "9.99"),
        (2999, 5, 0, "9.99"),
        (3000, None, 0, ""),
    ]


def test_excludes_orphans_cycles_and_categories_beyond_max_depth(spark):
    chain = [(100, None), *[(category, category - 1) for category in range(101, 112)]]
    edges = [
        (1, None),
        (2, 1),
        (0, 2),
        (4, 0),
        (5, 99),
        (8, 5),
        (6, 7),
        (7, 6),
        (9, 9),
        *chain,
    ]
    categories = hierarchy.category_table(
        spark.createDataFrame(edges, EDGES_SCHEMA)
    ).collect()
    assert {
        row.categoryid: (row.root_category_id, row.category_level) for row in categories
    } == {
        1: (1, 0),
        2: (1, 1),
        0: (1, 2),
        4: (4, 0),
        **{100 + level: (100, level) for level in range(11)},
    }


def test_category_0_can_be_parent_when_root_marker_is_disabled(spark):
    tree_df = hierarchy.build_category_hierarchy(
        spark.createDataFrame([(0, None), (4, 0)], EDGES_SCHEMA), root_marker=None
    )
    assert collect_by_key(tree_df, "categoryid", "lineage") == {0: [0], 4: [4, 0]}


def test_session_spanning_multiple_categories_counts_once_per_ancestor(spark):
    tree_df = hierarchy.build_category_hierarchy(
        spark.createDataFrame([(1, None), (2, 1), (3, 1), (4, 1)], EDGES_SCHEMA)
    )
    properties_df = spark.createDataFrame(
        [(0, 20, "categoryid", "2"), (0, 30, "categoryid", "3")], PROPERTIES_SCHEMA
    )
    clicks = [(1, 0, 20), (1, 1700, 30), (1, 1900, 30), (1, 9000, 30)]
    events_df = make_clean_events(
        spark,
        [(visitor, "view", second, None, item) for visitor, second, item in clicks],
    )
    touches_df = hierarchy.build_category_activity(events_df, properties_df).touches
    session_counts = collect_by_key(
        hierarchy.subtree_conversion(touches_df, tree_df), "categoryid", "sessions"
    )
    assert session_counts == {1: 2, 2: 1, 3: 2, 4: 0}
