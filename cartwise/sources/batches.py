"""Incremental tables with idempotent batch writes."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartwise.operators.groups import broadcast_if_small, union_by_name
from cartwise.sources.files import Folder
from cartwise.sources.store import TableStore


class AppendTable:
    """An append-only Parquet table with one directory per batch. Appends do not list existing batches."""

    def __init__(self, store: TableStore, name: str, schema: StructType):
        self._spark, self._schema = store.spark, schema
        self.folder = Folder(store.spark, store.folder.path(name))
        self.folder.make()

    def append(self, batch_id: int, batch_df: DataFrame) -> None:
        """Write a batch unless it already exists."""
        if not self.folder.exists(f"batch_{batch_id}"):
            # Spark readers ignore names that start with an underscore.
            staging_dir = f"_draft_{uuid.uuid4().hex}"
            batch_df.select(*self._schema.names).write.parquet(
                self.folder.path(staging_dir)
            )
            self.folder.move(staging_dir, f"batch_{batch_id}")

    def batch_ids(self) -> list[int]:
        """Return the stored batch IDs in ascending order."""
        batch_dirs = [
            name for name in self.folder.children() if name.startswith("batch_")
        ]
        return sorted(int(name.removeprefix("batch_")) for name in batch_dirs)

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read one batch, or all batches if ``batch_id`` is None."""
        location = self.folder.path("" if batch_id is None else f"batch_{batch_id}")
        return self._spark.read.schema(self._schema).parquet(
            location, recursiveFileLookup=True
        )


class UpsertTable:
    """A merge-on-read table in which each batch replaces all rows with matching keys.

    Each batch writes only its own rows, as a delta alongside the base table. Every ``merge_every``
    batches, the deltas are merged into one. They are compacted into a new version of the base table
    only once they reach ``fold_share`` of its size, so small batches do not rewrite the base files.
    """

    def __init__(
        self,
        store: TableStore,
        name: str,
        key: Sequence[str],
        schema: StructType,
        merge_every: int = 16,
        fold_share: float = 0.25,
    ):
        self.store = store
        self.name = name
        self.key = list(key)
        self._schema = schema
        self._merged = f"{name}_changes/merged"
        self._merge_every = merge_every
        self._fold_share = fold_share

    def last_batch(self) -> int | None:
        """Return the ID of the latest applied batch, or None if no batch has been applied."""
        return max([*self._tables(), *self._changes().batch_ids()], default=None)

    def has_applied(self, batch_id: int) -> bool:
        """Return whether the batch has already been applied. Batch IDs must increase monotonically."""
        last_batch_id = self.last_batch()
        return last_batch_id is not None and batch_id <= last_batch_id

    def upsert(self, batch_id: int, batch_df: DataFrame) -> None:
        """Upsert a batch unless it has already been applied."""
        if not self.has_applied(batch_id):
            self._changes().append(batch_id, batch_df)
        if (
            len(self._changes().batch_ids()) >= self._merge_every
            and not self.fold_if_worthwhile()
        ):
            self.store.replace(
                self._merged, self._changed(lambda df: df), note=str(self.last_batch())
            )

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self._current(lambda df: df)

    def rows_for(self, batch_df: DataFrame) -> DataFrame:
        """Return the current rows for a batch's keys, broadcasting small key sets to avoid a table shuffle."""
        keys_df = broadcast_if_small(batch_df.select(*self.key).distinct())
        return self._current(lambda df: df.join(keys_df, self.key, "left_semi"))

    def fold(self) -> DataFrame:
        """Compact all deltas into the base table and return it."""
        last_batch_id = self.last_batch()
        if last_batch_id is not None and self._tables().get(last_batch_id) != self.name:
            self.store.replace(self.name, self.read(), note=str(last_batch_id))
        return self.read()

    def fold_if_worthwhile(self) -> bool:
        """Compact and return True if the deltas have reached ``fold_share`` of the base table's size."""
        spark = self.store.spark
        table_names = self._tables().values()
        sizes = {
            name: Folder(spark, self.store.location(name)).size()
            for name in table_names
        }
        delta_size = sizes.get(self._merged, 0) + self._changes().folder.size()
        if delta_size < self._fold_share * sizes.get(self.name, 0):
            return False
        self.fold()
        return True

    def _current(self, row_filter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Return each key's rows from its latest delta, falling back to the base table."""
        delta_df = self._changed(row_filter)
        if not self.store.has(self.name):
            return self._changes().read() if delta_df is None else delta_df
        base_df = row_filter(self.store.read(self.name, schema=self._schema))
        return (
            base_df
            if delta_df is None
            else delta_df.unionByName(base_df.join(delta_df, self.key, "left_anti"))
        )

    def _changed(
        self, row_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame | None:
        """Return each key's rows from its latest uncompacted delta, or None if there are no such deltas."""
        deltas = self._changes()
        dfs_by_batch = {
            batch_id: deltas.read(batch_id) for batch_id in deltas.batch_ids()
        }
        for batch_id, name in self._tables().items():
            if name == self._merged:
                dfs_by_batch[batch_id] = self.store.read(name, schema=self._schema)
        if not dfs_by_batch:
            return None
        return (
            row_filter(
                union_by_name(
                    df.withColumn("_batch", F.lit(batch_id))
                    for batch_id, df in dfs_by_batch.items()
                )
            )
            .withColumn("_newest", F.max("_batch").over(Window.partitionBy(*self.key)))
            .filter("_batch = _newest")
            .select(*self._schema.names)
        )

    def _tables(self) -> dict[int, str]:
        """Map last batch ID to table name for the base table and, if newer, the merged deltas."""
        tables = {}
        for name in (self.name, self._merged):
            note = self.store.note(name)
            if note is not None and not note.isdigit():
                raise ValueError(
                    f"{name} was written by a full refresh, so batches cannot extend it"
                )
            if note is not None and int(note) > max(tables, default=-1):
                tables[int(note)] = name
        return tables

    def _changes(self) -> AppendTable:
        """Return the deltas since the last merge or compaction, stored separately to keep listings small."""
        last_merged_batch = max(self._tables(), default="start")
        return AppendTable(
            self.store, f"{self.name}_changes/after_{last_merged_batch}", self._schema
        )
