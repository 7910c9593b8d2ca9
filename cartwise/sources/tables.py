"""Read input tables and query them by name.

A table in a data folder is either a ``<name>.parquet`` file or folder, or a versioned ``TableStore``
output. This lets one job's output folder serve as the next job's data folder.
"""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cartwise.sources.files import Folder
from cartwise.sources.store import TableStore

RAW_TABLE_COLUMNS = {
    "events_raw": (
        "event_ts_ms",
        "visitorid",
        "event",
        "itemid",
        "transactionid",
        "load_timestamp",
    ),
    "item_properties_raw": (
        "event_ts_ms",
        "itemid",
        "property",
        "value",
        "load_timestamp",
    ),
    "category_tree_raw": ("categoryid", "parentid", "load_timestamp"),
}


def require_columns(
    df: DataFrame, required_cols: Iterable[str], table_name: str
) -> DataFrame:
    """Return ``df`` unchanged, or raise ``ValueError`` listing any missing required columns."""
    actual_cols = set(df.columns)
    missing_cols = [column for column in required_cols if column not in actual_cols]
    if missing_cols:
        raise ValueError(
            f"{table_name} lacks required columns: {', '.join(missing_cols)}"
        )
    return df


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in ``data_dir``."""
    store = TableStore(spark, data_dir)
    return store.folder.exists(f"{name}.parquet") or store.has(name)


def get_table_location(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet data. Raise if the table does not exist."""
    store = TableStore(spark, data_dir)
    parquet_path = f"{name}.parquet"
    return (
        store.folder.path(parquet_path)
        if store.folder.exists(parquet_path)
        else store.location(name)
    )


def compute_table_fingerprint(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a fingerprint that changes when a table grows or is replaced, using only file metadata."""
    folder = Folder(spark, get_table_location(spark, data_dir, name))
    return f"{folder.location.rpartition('/')[2]}, {folder.size()} bytes, changed at {folder.changed_at()}"


def read_table_note(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Return the note stored with a versioned table, or None for a plain Parquet table."""
    store = TableStore(spark, data_dir)
    return None if store.folder.exists(f"{name}.parquet") else store.note(name)


def read_table(
    spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a table, optionally selecting a subset of columns.

    The schema is inferred from the files, so a missing column raises an error instead of reading as null.
    """
    df = spark.read.parquet(get_table_location(spark, data_dir, name))
    require_columns(df, columns or RAW_TABLE_COLUMNS.get(name, ()), name)
    return df.select(*columns) if columns else df


def run_query(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    query: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Register tables as temporary views and run Spark SQL with ``:name`` parameters over them.

    Spark binds the parameters as literals, which prevents SQL injection.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=dict(parameters or {}))
