"""DataFrame transformation, aggregation and join helpers shared across reports."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.functions.expressions import Expression, as_column, named
from cartwise.sources.scratch import checkpoint

MAX_BROADCAST_ROWS = 100_000


def derive(rows: DataFrame, /, **columns: Expression) -> DataFrame:
    """Add or replace columns, using each keyword as the column name."""
    return rows.withColumns({name: as_column(expr) for name, expr in columns.items()})


def summarise(
    rows: DataFrame, by: Sequence[str | Column] = (), /, **aggs: Expression
) -> DataFrame:
    """Aggregate per group, using each keyword as the column name. Returns exactly one row if ``by`` is empty."""
    return rows.groupBy(*by).agg(*named(aggs))


def join_group_summary(
    rows: DataFrame, summary: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add the columns of a one-row-per-group summary to every row of that group.

    Equivalent to a window over the whole group, but avoids shuffling each group into a single task.
    A global summary is attached as a scalar subquery. A grouped summary uses a null-safe equi-join,
    and adaptive query execution splits any skewed partitions.
    """
    if not by:
        global_summary = summary.select(F.struct(*summary.columns)).scalar()
        return rows.select("*", F.inline(F.array(global_summary)))
    join_keys = {column: f"_group_{column}" for column in by}
    condition = " AND ".join(
        f"`{column}` <=> `{key}`" for column, key in join_keys.items()
    )
    return rows.join(
        summary.withColumnsRenamed(join_keys), F.expr(condition), "left"
    ).drop(*join_keys.values())


def broadcast_if_small(
    summary: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialise a summary and add a broadcast hint if it has at most ``max_rows`` rows.

    Without the hint, Spark would shuffle the large side of the join before it knows the summary's size.
    """
    checkpointed_df = checkpoint(summary)
    return (
        F.broadcast(checkpointed_df)
        if checkpointed_df.count() <= max_rows
        else checkpointed_df
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def conversion_by(
    rows: DataFrame, by: Sequence[str | Column], outcome_col: str
) -> DataFrame:
    """Compute ``sessions``, ``conversions`` and ``conv_rate`` per group from a 0/1 outcome column."""
    return summarise(
        rows,
        by,
        sessions="count(*)",
        conversions=F.sum(outcome_col),
        conv_rate=F.avg(outcome_col),
    )
