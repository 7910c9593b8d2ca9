"""Jobs that ingest the source CSV files.

The data directory contains either the files themselves or a ``landing_lines`` table with their lines.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.concurrency import run_concurrently
from cartwise.operators.groups import union_by_name, summarise
from cartwise.sources import csv_feeds
from cartwise.sources.csv_feeds import FEEDS, Feed, FeedLoadResult
from cartwise.sources.landing import open_delivery
from cartwise.sources.store import TableStore


def _load_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None, *feeds: Feed
) -> list[FeedLoadResult]:
    store = TableStore(spark, output_dir)
    with open_delivery(spark, data_dir, feeds) as files_by_feed:
        load_tasks = [
            partial(csv_feeds.load_feed, store, feed, files_by_feed[feed.name])
            for feed in feeds
        ]
        return run_concurrently(spark, *load_tasks)


def _load_feed_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None, feed: Feed
) -> DataFrame:
    (result,) = _load_feeds(spark, data_dir, output_dir, feed)
    return result.loaded.select(*feed.columns)


def load_raw_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the three raw tables from the CSV files and return loaded and rejected row counts."""
    return union_by_name(
        result.summary() for result in _load_feeds(spark, data_dir, output_dir, *FEEDS)
    )


def load_events_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the clickstream CSV files as typed rows, quarantining malformed lines."""
    return _load_feed_rows(spark, data_dir, output_dir, csv_feeds.EVENTS)


def load_item_properties_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all item property CSV files, preserving long, quoted and non-ASCII values."""
    return _load_feed_rows(spark, data_dir, output_dir, csv_feeds.ITEM_PROPERTIES)


def load_category_tree_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the category CSV files and deduplicate by category, keeping the first valid line."""
    return _load_feed_rows(spark, data_dir, output_dir, csv_feeds.CATEGORY_TREE)


def rejected_line_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count rejected CSV lines by feed and reason, with a sample line for the data provider."""
    results = _load_feeds(spark, data_dir, output_dir, *FEEDS)
    rejected_df = union_by_name(
        result.rejected.withColumn("feed", F.lit(result.feed.name))
        for result in results
    )
    return summarise(
        rejected_df, ["feed", "reject_reason"], lines="count(*)", example="min(line)"
    )
