"""Skew-tolerant ranks, running totals and as-of joins.

Each operator partitions its window by the key ranges from :mod:`cartwise.operators.ranges`. Rows
are shuffled once, and the results are exact regardless of the range boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.arithmetic import as_fraction
from cartwise.functions.expressions import Expression, as_column, named
from cartwise.operators.groups import join_group_summary, summarise
from cartwise.operators.ranges import RANGE_COL, KeyRanges
from cartwise.sources.scratch import checkpoint


def top_k_size(percent: float, size_col: str = "group_size") -> Column:
    """Return the row count of a group's top ``percent``, rounded down with a minimum of 1."""
    numerator, denominator = as_fraction(percent / 100).as_integer_ratio()
    return F.expr(f"greatest({size_col} * {numerator} div {denominator}, 1)")


def with_rank(
    df: DataFrame,
    order_by: Sequence[Expression],
    by: Sequence[str] = (),
    sums: Mapping[str, Expression] | None = None,
    top_percent: float | None = None,
) -> DataFrame:
    """Add each row's 1-based ``rank`` within its group, and the ``group_size``.

    ``order_by`` must be unique within a group. It sorts ascending; negate a number to sort descending.
    Each entry in ``sums`` must be non-null and adds ``<name>_so_far`` (including the current row)
    and ``<name>_total``. With ``top_percent``, only each group's top rows are returned, and later
    ranges are pruned before the shuffle.

    The input is scanned several times; checkpoint it first if it is costly to compute.
    """
    sum_exprs = {
        name: F.sum(as_column(value))
        for name, value in {"_rows": 1, **(sums or {})}.items()
    }
    ranges = KeyRanges.balanced(df, [*by, *order_by])
    ranged_df = ranges.place(df)

    range_window = Window.partitionBy(RANGE_COL, *by).orderBy(*map(as_column, order_by))
    running_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    columns = {}
    for name, total in sum_exprs.items():
        columns |= {
            f"{name}_so_far": total.over(running_window),
            f"{name}_total": total.over(full_window),
        }

    if ranges.count > 1:
        ranged_df = join_group_summary(
            ranged_df,
            F.broadcast(_compute_range_offsets(ranged_df, sum_exprs, by)),
            [RANGE_COL, *by],
        )
        for name in sum_exprs:
            columns[f"{name}_so_far"] += F.expr(f"coalesce({name}_before, 0)")
            columns[f"{name}_total"] = F.coalesce(
                f"{name}_in_group", columns[f"{name}_total"]
            )
        if top_percent is not None:
            ranged_df = ranged_df.filter(
                F.zeroifnull("_rows_before") < top_k_size(top_percent, "_rows_in_group")
            )

    columns["rank"], columns["group_size"] = columns.pop("_rows_so_far"), columns.pop(
        "_rows_total"
    )
    ranked_df = ranged_df.select(*df.columns, *named(columns))
    return (
        ranked_df
        if top_percent is None
        else ranked_df.filter(F.col("rank") <= top_k_size(top_percent))
    )


def _compute_range_offsets(
    ranged_df: DataFrame, sum_exprs: Mapping[str, Column], by: Sequence[str]
) -> DataFrame:
    """For each range of a split group, compute the totals of the preceding ranges and of the whole group.

    Each range boundary produces at most two rows, regardless of the number of groups.
    """
    group_window = Window.partitionBy(*by).orderBy(RANGE_COL)
    prior_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = {"_pieces": F.count("*").over(full_window)}
    for name in sum_exprs:
        offsets |= {
            f"{name}_before": F.sum(name).over(prior_window),
            f"{name}_in_group": F.sum(name).over(full_window),
        }
    range_totals = summarise(ranged_df, [RANGE_COL, *by], **sum_exprs)
    return (
        range_totals.select(RANGE_COL, *by, *named(offsets))
        .filter("_pieces > 1")
        .drop("_pieces")
    )


def trailing_mean(
    df: DataFrame,
    value_col: str,
    window_size: int,
    position_col: str,
    by: Sequence[str] = (),
    block_rows: int = 5_000,
) -> DataFrame:
    """Add ``trailing_mean``, the moving average over ``window_size`` rows; null until the window is full.

    ``position_col`` must number each group's rows from 1 without gaps. Groups are processed in
    overlapping blocks, each of which includes a copy of the preceding rows it needs.
    """
    block_rows = max(block_rows, window_size)
    block_id = f"`{position_col}` div {block_rows}"
    last_block_id = f"(`{position_col}` + {window_size - 1}) div {block_rows}"
    window = (
        Window.partitionBy("_block", *by)
        .orderBy(position_col)
        .rowsBetween(1 - window_size, 0)
    )
    return (
        df.withColumn(
            "_block", F.expr(f"explode(sequence({block_id}, {last_block_id}))")
        )
        .withColumn(
            "trailing_mean",
            F.when(F.col(position_col) >= window_size, F.avg(value_col).over(window)),
        )
        .filter(f"_block = {block_id}")
        .drop("_block")
    )


def join_as_of(
    df: DataFrame, changes: DataFrame, key_col: str, time_col: str
) -> DataFrame:
    """Join each row to the latest values for its key at or before its timestamp.

    ``changes`` must have one row per key and time; a null in its other columns means "unchanged".
    ``time_col`` must be numeric, such as epoch milliseconds. No input row is dropped or duplicated.
    """
    value_cols = [
        column for column in changes.columns if column not in (key_col, time_col)
    ]
    changes = checkpoint(changes.dropna(subset=[key_col, time_col])).withColumn(
        "_tie", F.lit(-1)
    )
    # Use the input partition id as a tiebreaker: it sorts a row after changes with the same
    # timestamp, and lets a range boundary split a run of identical rows.
    lookups = df.withColumn("_tie", F.spark_partition_id())
    timeline = lookups.unionByName(changes, allowMissingColumns=True)
    ranges = KeyRanges.balanced(timeline, [key_col, time_col, "_tie"])
    timeline = ranges.place(timeline)
    if ranges.count > 1:
        start_values = _get_range_start_values(
            changes, ranges, key_col, time_col, value_cols
        )
        timeline = timeline.unionByName(start_values, allowMissingColumns=True)

    window = Window.partitionBy(key_col, RANGE_COL).orderBy(time_col, "_tie")
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    forward_filled = {
        name: F.last(name, ignorenulls=True).over(window) for name in value_cols
    }
    return (
        timeline.withColumns(forward_filled)
        .filter("_tie >= 0")
        .select(*df.columns, *value_cols)
    )


def _get_range_start_values(
    changes: DataFrame,
    ranges: KeyRanges,
    key_col: str,
    time_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Return one row per boundary, without a timestamp, holding the values as of the start of its range."""
    latest = {
        name: f"max_by(`{name}`, `{time_col}`) FILTER (WHERE `{name}` IS NOT NULL)"
        for name in value_cols
    }
    end_values = summarise(
        ranges.rows_of_cut_groups(changes, key_col), [key_col, RANGE_COL], **latest
    )
    range_starts = ranges.cut_groups(key_col).withColumn("_opens", F.lit(True))
    prior_window = (
        Window.partitionBy(key_col)
        .orderBy(RANGE_COL)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        range_starts.unionByName(end_values, allowMissingColumns=True)
        .withColumns(
            {
                name: F.last(name, ignorenulls=True).over(prior_window)
                for name in value_cols
            }
        )
        .filter("_opens")
        .drop("_opens")
    )
