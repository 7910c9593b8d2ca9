"""Run a streaming query over stored data until all available input is processed.

Append-only folders are streamed directly, with Spark tracking the processed files. Other input is
copied into the query's inbox folder in batches, and previously delivered rows are matched by value.
"""

import math
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from cartwise.operators.ranges import RANGE_COL
from cartwise.session import get_shuffle_partitions
from cartwise.sources.files import Folder
from cartwise.sources.loads import DEFAULT_BATCHES, compute_batch_boundaries
from cartwise.sources.store import TableStore

Query = Callable[[DataFrame], DataStreamWriter]
"""A function that transforms a streaming DataFrame and configures its sink."""

# Split a backlog into batches of about this many rows per shuffle partition to limit state size.
REPLAY_ROWS_PER_PARTITION = 1_000_000

# A batch of a time-ordered log spans few files. Small row groups let tasks read them in parallel.
_ROW_GROUP_BYTES = 4 * 2**20

# By default, Spark ignores new files that are more than a week older than the latest file.
_MAX_FILE_AGE = "36500d"

_FINAL_BATCH_NAME = "end"


class AppendOnlyFolder(NamedTuple):
    """An append-only folder of Parquet files used as a streaming source."""

    location: str
    files_per_batch: int


class StreamRunner:
    """Runs a named streaming query, resuming from its checkpoint under ``streams/<name>`` in the store."""

    def __init__(self, store: TableStore, name: str, schema: StructType, query: Query):
        self.store = store
        self.name = name
        self._schema = schema
        self._query = query
        self._folder = Folder(store.spark, store.folder.path(f"streams/{name}"))
        self._folder.make("inbox")
        self.deliveries = len(self._folder.children("inbox"))
        self._drafts: dict[str, str] = {}

    @property
    def has_ended(self) -> bool:
        """Whether the end-of-input row has been delivered to the inbox."""
        return self._folder.exists(f"inbox/{_FINAL_BATCH_NAME}")

    def source(self, initial_path: str | None) -> str | None:
        """Return the query's source folder, if any. The first call pins it to ``initial_path`` for all runs."""
        if not self._folder.exists("source"):
            self._folder.write_marker("source", initial_path or "")
        return self._folder.read_marker("source") or None

    def delivered(self) -> DataFrame:
        """Read all rows in the inbox."""
        reader = self.store.spark.read.schema(self._schema)
        return reader.parquet(self._folder.path("inbox"), recursiveFileLookup=True)

    def undelivered(self, df: DataFrame) -> DataFrame:
        """Return the rows not yet in the inbox, using a multiset difference to preserve duplicates."""
        df = df.select(*self._schema.names)
        return df.exceptAll(self.delivered()) if self.deliveries else df

    def enqueue(self, df: DataFrame, time_col: str, counts_df: DataFrame) -> None:
        """Stage rows in a single pass, as batches ordered by ``time_col``, for the next :meth:`run`.

        ``counts_df`` holds the row count (``size``) per distinct timestamp. It only sets batch boundaries.
        """
        num_rows = counts_df.selectExpr("sum(size)").first()[0] or 0
        min_batches = math.ceil(
            num_rows
            / (get_shuffle_partitions(self.store.spark) * REPLAY_ROWS_PER_PARTITION)
        )
        batched_df = compute_batch_boundaries(
            counts_df, time_col, max(min_batches, DEFAULT_BATCHES)
        ).place(df)
        staging_dir = self._draft(
            batched_df.withColumnRenamed(RANGE_COL, "batch"), "batch"
        )
        batch_dirs = [
            name
            for name in self._folder.children(staging_dir)
            if name.startswith("batch=")
        ]
        for batch_dir in sorted(
            batch_dirs, key=lambda name: int(name.removeprefix("batch="))
        ):
            self._drafts[str(self.deliveries + len(self._drafts))] = (
                f"{staging_dir}/{batch_dir}"
            )

    def enqueue_last(self, final_row_df: DataFrame) -> None:
        """Stage a final row that permanently marks the end of the input."""
        if not self.has_ended:
            self._drafts[_FINAL_BATCH_NAME] = self._draft(final_row_df)

    def run(self, source_folder: AppendOnlyFolder | None = None) -> None:
        """Process all available data in the source folder and inbox, then each staged batch in order.

        The file source does not guarantee batch order, so each batch is moved into the inbox as a
        unit, and only when the query is idle.
        """
        reader = self.store.spark.readStream.schema(self._schema)
        reader = reader.options(recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE)
        stream_df = reader.parquet(self._folder.path("inbox"))
        if source_folder:
            rate_limited_reader = reader.option(
                "maxFilesPerTrigger", source_folder.files_per_batch
            )
            stream_df = stream_df.union(
                rate_limited_reader.parquet(source_folder.location)
            )
        query = self._query(stream_df).start(
            checkpointLocation=self._folder.path("checkpoint")
        )
        try:
            query.processAllAvailable()
            for batch_name in list(self._drafts):
                self._folder.move(self._drafts.pop(batch_name), f"inbox/{batch_name}")
                self.deliveries += 1
                # Wait twice: the first call may return early if an inbox listing started before the move.
                query.processAllAvailable()
                query.processAllAvailable()
        finally:
            query.stop()

    def _draft(self, df: DataFrame, *partition_by: str) -> str:
        staging_dir = f"drafts/{uuid.uuid4().hex}"
        writer = df.write.option("parquet.block.size", _ROW_GROUP_BYTES).partitionBy(
            *partition_by
        )
        writer.parquet(self._folder.path(staging_dir))
        return staging_dir
