"""Jobs that update tables incrementally.

When rerun with the same ``output_dir``, they process only newly arrived rows. These are stored as deltas
alongside the base table, and compacted into it once they reach a quarter of its size or when ``fold``
is set. The returned DataFrame is up to date whether or not compaction runs.
"""

from pyspark.sql import DataFrame, SparkSession

from cartwise.operators import catalogue
from cartwise.operators.events import clean_events
from cartwise.operators.sessions import extend_sessions
from cartwise.sources.batches import UpsertTable
from cartwise.sources.loads import DEFAULT_BATCHES, Merge, apply_loads
from cartwise.sources.store import TableStore
from cartwise.sources.tables import read_table


def _apply_loads(
    table: UpsertTable, raw: DataFrame, merge_fn: Merge, batches: int, fold: bool
) -> DataFrame:
    apply_loads(table, raw, merge_fn, batches)
    table.fold_if_worthwhile()
    return table.fold() if fold else table.read()


def _merge_sessions(stored: DataFrame | None, raw: DataFrame) -> DataFrame:
    return extend_sessions(stored, clean_events(raw))


def _merge_properties(stored: DataFrame | None, raw: DataFrame) -> DataFrame:
    updates_df = catalogue.clean_item_properties(raw)
    versions_df = updates_df if stored is None else updates_df.unionByName(stored)
    return catalogue.latest_item_properties(versions_df).select(*updates_df.columns)


def merge_late_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    fold: bool = False,
) -> DataFrame:
    """Upsert sessions, handling late-arriving events that extend, precede or merge existing sessions."""
    store = TableStore(spark, output_dir)
    raw_df = read_table(spark, data_dir, "events_raw")
    table = UpsertTable(
        store, "current_sessions", ["visitorid"], _merge_sessions(None, raw_df).schema
    )
    return _apply_loads(table, raw_df, _merge_sessions, batches, fold)


def upsert_item_properties(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    fold: bool = False,
) -> DataFrame:
    """Upsert the latest item property values. Late-arriving records never overwrite newer values."""
    store = TableStore(spark, output_dir)
    raw_df = read_table(spark, data_dir, "item_properties_raw")
    schema = _merge_properties(None, raw_df).schema
    table = UpsertTable(
        store, "current_item_properties", catalogue.PROPERTY_KEY, schema
    )
    return _apply_loads(table, raw_df, _merge_properties, batches, fold)
