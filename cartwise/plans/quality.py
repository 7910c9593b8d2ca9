"""Jobs that run data quality checks on the raw tables before downstream processing."""

from pyspark.sql import DataFrame, SparkSession

from cartwise.operators import events, quality
from cartwise.operators.catalogue import PROPERTY_KEY
from cartwise.plans._inputs import read_events, read_properties
from cartwise.sources.tables import RAW_TABLE_COLUMNS, read_table

NATURAL_KEYS = {
    "events_raw": ("event_ts_ms", "visitorid", "event", "itemid", "transactionid"),
    "item_properties_raw": PROPERTY_KEY,
    "category_tree_raw": ("categoryid",),
}


def _read_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in RAW_TABLE_COLUMNS}


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the raw tables for required columns, and report null counts and completeness per column."""
    tables = _read_raw_tables(spark, data_dir)
    return quality.union_profiles(
        {name: quality.null_profile(df) for name, df in tables.items()}
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows in each raw table by natural key."""
    tables = _read_raw_tables(spark, data_dir)
    return quality.union_profiles(
        {
            name: quality.count_duplicate_keys(df, NATURAL_KEYS[name])
            for name, df in tables.items()
        }
    )


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows in the raw tables and in the cleaned event and item property tables."""
    cleaned_tables = {
        "events_clean": read_events(spark, data_dir),
        "item_properties_clean": read_properties(spark, data_dir),
    }
    return quality.row_counts(_read_raw_tables(spark, data_dir) | cleaned_tables)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit event cleaning by counting retained rows per event type and dropped rows per reason."""
    return events.cleaning_audit(read_table(spark, data_dir, "events_raw"))


def event_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank raw event names by frequency to identify misspelt names that cleaning drops."""
    return quality.value_counts(read_table(spark, data_dir, "events_raw"), "event")
