"""Jobs for the item catalogue and the category hierarchy."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cartwise.operators import catalogue, hierarchy, quality
from cartwise.plans._inputs import read_events, read_properties
from cartwise.sources.scratch import checkpoint
from cartwise.sources.sizing import shuffles_over, estimate_task_count
from cartwise.sources.store import TableStore
from cartwise.sources.tables import read_table


def _read_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "category_tree_raw")


def _run_category_report(
    spark: SparkSession,
    data_dir: str,
    report: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Materialise a report on category interactions and the tree, sizing shuffle partitions to the click log."""
    events = read_events(spark, data_dir)
    activity = hierarchy.build_category_activity(
        events, read_properties(spark, data_dir)
    )
    tree = checkpoint(hierarchy.build_category_hierarchy(_read_edges(spark, data_dir)))
    with shuffles_over(spark, estimate_task_count(events)):
        return checkpoint(report(activity.touches, tree))


def latest_item_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the item property log and return the latest value for each item and property."""
    return catalogue.latest_item_properties(read_properties(spark, data_dir))


def pivot_item_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the property log into one row per item with a map of its current properties."""
    return catalogue.build_property_maps(latest_item_properties(spark, data_dir))


def property_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank properties by record count, and flag those within a cumulative 80% and 95% of the log."""
    return catalogue.property_pareto(read_table(spark, data_dir, "item_properties_raw"))


def build_item_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the table of current item attributes, export it as CSV and report data quality."""
    store = TableStore(spark, output_dir)
    raw_properties = read_table(spark, data_dir, "item_properties_raw")
    items = store.replace("item_features", catalogue.item_table(raw_properties))
    # Each property is a column here, so one row per item means one value per item and property.
    quality.require_unique(items, ["itemid"], "item_features")
    store.report(
        property_cleaning=catalogue.property_cleaning_summary(raw_properties),
        item_completeness=quality.null_profile(items),
    )
    store.export("item_features", items, "csv")
    return items


def catalogue_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and in-stock items per category."""
    items = catalogue.item_table(read_table(spark, data_dir, "item_properties_raw"))
    return catalogue.catalogue_profile(items)


def item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalogue item's view count and price bucket (low, medium or high)."""
    return catalogue.item_popularity(
        read_events(spark, data_dir), read_properties(spark, data_dir)
    )


def events_with_item_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each event with its item's category, availability and price as of the event time."""
    events = read_events(spark, data_dir).select(
        "visitorid", "event_ts_ms", "event_type", "itemid"
    )
    return catalogue.with_item_state(events, read_properties(spark, data_dir))


def build_category_tree(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the category table with each category's root and depth, and report the tree's shape."""
    store = TableStore(spark, output_dir)
    tree = hierarchy.category_table(_read_edges(spark, data_dir))
    stored_tree = store.replace("category_tree_clean", tree)
    store.report(tree_shape=hierarchy.tree_shape(stored_tree))
    return stored_tree


def category_level_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the hierarchy: categories per level, root count, maximum depth and unresolved category count."""
    edges = _read_edges(spark, data_dir)
    return hierarchy.category_level_stats(
        hierarchy.build_category_hierarchy(edges), edges
    )


def category_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare session conversion across categories, using each item's category at event time."""
    return _run_category_report(spark, data_dir, hierarchy.category_conversion)


def category_subtree_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up session conversion by category subtree without double-counting sessions."""
    return _run_category_report(spark, data_dir, hierarchy.subtree_conversion)
