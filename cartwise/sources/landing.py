"""Locate a delivery's CSV files, or rebuild them from a landing table with one row per line."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise.functions.arithmetic import int_div
from cartwise.operators.groups import broadcast_if_small, derive, summarise
from cartwise.session import get_shuffle_partitions
from cartwise.sources.csv_feeds import FEEDS, FeedPaths, Feed
from cartwise.sources.files import Folder
from cartwise.sources.scratch import staging_folder
from cartwise.sources.tables import has_table, read_table

MIN_LINES_PER_PART = 10_000

_PARTS_PER_PARTITION = 4
_PART_KEY_COLUMNS = ("feed", "file", "part")


def find_feed_files(
    spark: SparkSession, csv_dir: str, feeds: Sequence[Feed] = FEEDS
) -> FeedPaths:
    """Return each feed's ``<feed>*.csv`` paths, including compressed files. Raise if a feed has none."""
    folder = Folder(spark, csv_dir)
    file_names = [name for name in folder.children() if ".csv" in name]
    feed_paths = {}
    for feed in feeds:
        feed_paths[feed.name] = [
            folder.path(name) for name in file_names if name.startswith(feed.name)
        ]
        if not feed_paths[feed.name]:
            raise FileNotFoundError(
                f"Missing input file: {folder.path(feed.name)}*.csv"
            )
    return feed_paths


def _compute_file_layout(lines_df: DataFrame, min_lines: int) -> DataFrame:
    """Compute each file's ``lines_per_part`` and a sanitised ``file`` name that preserves sort order."""
    feed_window = Window.partitionBy("feed")
    file_number = F.row_number().over(feed_window.orderBy("file_name"))
    num_parts = get_shuffle_partitions(lines_df.sparkSession) * _PARTS_PER_PARTITION
    return derive(
        summarise(lines_df, ["feed", "file_name"], lines="count(*)"),
        file=F.format_string(
            "%09d_%.100s", file_number, F.regexp_replace("file_name", r"[^\w.-]", "_")
        ),
        lines_per_part=F.greatest(
            int_div(F.sum("lines").over(feed_window), num_parts), F.lit(min_lines)
        ),
    )


def unpack_landing(
    lines_df: DataFrame,
    folder: Folder,
    feeds: Sequence[Feed] = FEEDS,
    min_lines: int = MIN_LINES_PER_PART,
) -> FeedPaths:
    """Write the feeds' ``(feed, file_name, line_no, line_text)`` rows as CSV files.

    Each source file becomes a folder of ordered parts, so large files can be written in parallel.
    The original header (line 1) is dropped, and each part starts with its feed's declared header.
    """
    feeds_df = lines_df.filter(F.col("feed").isin(*[feed.name for feed in feeds]))
    parts_df = derive(
        feeds_df.join(
            broadcast_if_small(_compute_file_layout(feeds_df, min_lines)),
            ["feed", "file_name"],
        ),
        part="lpad(greatest(line_no, 0) div lines_per_part, 19, '0')",
    )
    header = F.coalesce(
        *[F.when(F.col("feed") == feed.name, ",".join(feed.columns)) for feed in feeds]
    )
    headers_df = (
        parts_df.select(*_PART_KEY_COLUMNS).distinct().withColumn("line_text", header)
    )
    (
        parts_df.filter("line_no <> 1")
        .unionByName(headers_df, allowMissingColumns=True)
        .repartition(*_PART_KEY_COLUMNS)
        .sortWithinPartitions(*_PART_KEY_COLUMNS, F.asc_nulls_first("line_no"))
        .select(*_PART_KEY_COLUMNS, "line_text")
        .write.partitionBy(*_PART_KEY_COLUMNS)
        .option("maxRecordsPerFile", 0)
        .text(folder.path("csv"))
    )
    feed_dirs = {feed.name: f"csv/feed={feed.name}" for feed in feeds}
    return {
        feed_name: [
            folder.path(f"{feed_dir}/{name}") for name in folder.children(feed_dir)
        ]
        for feed_name, feed_dir in feed_dirs.items()
    }


@contextmanager
def open_delivery(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed] = FEEDS
) -> Iterator[FeedPaths]:
    """Yield feed paths staged from the ``landing_lines`` table if it exists, else from ``data_dir``."""
    if has_table(spark, data_dir, "landing_lines"):
        with staging_folder(spark) as folder:
            yield unpack_landing(
                read_table(spark, data_dir, "landing_lines"), folder, feeds
            )
    else:
        yield find_feed_files(spark, data_dir, feeds)
