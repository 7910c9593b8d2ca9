"""Generic data quality checks and table profiles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.arithmetic import percent, total
from cartwise.operators.groups import union_by_name, summarise
from cartwise.operators.ordered import with_rank
from cartwise.sources.scratch import checkpoint


def union_profiles(profiles: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-table profiles with the same schema, adding a leading ``table_name`` column."""
    return union_by_name(
        df.select(F.lit(name).alias("table_name"), "*") for name, df in profiles.items()
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows in each table."""
    count = F.count("*")
    return union_profiles(
        {name: summarise(df, row_count=count) for name, df in tables.items()}
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Compute null counts and completeness for every column in a single scan."""
    null_counts = F.map_from_arrays(
        F.lit(df.columns), F.array(*[F.count_if(df[c].isNull()) for c in df.columns])
    )
    column_stats = summarise(df, row_count="count(*)", nulls=null_counts).selectExpr(
        "row_count", "explode(nulls) AS (column_name, null_count)"
    )
    return column_stats.select(
        "column_name",
        "row_count",
        "null_count",
        percent("null_count", "row_count").alias("null_pct"),
        percent("row_count - null_count", "row_count").alias("completeness_pct"),
    )


def count_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count duplicate rows by key, excluding each key's first occurrence. Nulls compare as equal."""
    key_counts = summarise(df, keys, copies="count(*)")
    return (
        summarise(key_counts, row_count=total("copies"), distinct_keys="count(*)")
        .withColumn("duplicate_rows", F.expr("row_count - distinct_keys"))
        .withColumn("duplicate_pct", percent("duplicate_rows", "row_count"))
    )


def require_unique(df: DataFrame, keys: Sequence[str], table_name: str) -> None:
    """Raise ``ValueError`` if any key is duplicated."""
    duplicate_count = count_duplicate_keys(df, keys).first().duplicate_rows
    if duplicate_count:
        raise ValueError(
            f"{table_name} has {duplicate_count} rows that repeat their {', '.join(keys)}"
        )


def table_overview(
    df: DataFrame,
    time_col: str,
    distinct_cols: Sequence[str] = (),
    label_col: str | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the row count, time range and exact distinct counts.

    Given a binary ``label_col``, also compute the count and rate of positives.
    """
    aggs = {
        "row_count": F.count("*"),
        "first_time": F.min(time_col),
        "last_time": F.max(time_col),
    }
    aggs |= {f"distinct_{column}": F.count_distinct(column) for column in distinct_cols}
    if label_col:
        aggs |= {"positives": total(label_col), "positive_rate": F.avg(label_col)}
    return summarise(df, by, **aggs)


def value_counts(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Count each distinct value of a column, including null, and rank by descending frequency.

    Returns ``records``, ``rank`` (smaller value first on ties), the value's percentage of rows
    (``pct``) and the running percentage in rank order (``cumulative_pct``).
    """
    counts = checkpoint(summarise(df, [*by, column], records="count(*)"))
    return with_rank(
        counts, ["-records", F.col(column)], by, {"records": "records"}
    ).select(
        *by,
        column,
        "records",
        "rank",
        percent("records", "records_total").alias("pct"),
        percent("records_so_far", "records_total").alias("cumulative_pct"),
    )


def reconcile(table_metrics: DataFrame, extract_metrics: DataFrame) -> DataFrame:
    """Join the table's and extract's ``(metric, value)`` rows, raising ``ValueError`` on any mismatch."""
    comparison = checkpoint(
        table_metrics.withColumnRenamed("value", "table_value")
        .join(
            extract_metrics.withColumnRenamed("value", "extract_value"),
            "metric",
            "full",
        )
        .withColumn("matches", F.expr("table_value <=> extract_value"))
    )
    mismatch = comparison.filter("NOT matches").first()
    if mismatch:
        raise ValueError(
            f"The extract has {mismatch.extract_value} for {mismatch.metric}, "
            f"but the table has {mismatch.table_value}"
        )
    return comparison
