"""Exact distributions and quantiles.

Spark's ``percentile`` collects all distinct values of a group in one task. This module instead counts
the values, computes cumulative counts across key ranges, and derives the quantiles from those counts.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.functions.arithmetic import as_fraction, int_div
from cartwise.functions.expressions import Expression, as_column
from cartwise.operators.groups import join_group_summary, summarise
from cartwise.operators.ordered import with_rank
from cartwise.sources.scratch import checkpoint


def frequencies(
    df: DataFrame,
    value: Expression,
    by: Sequence[str] = (),
    sums: Mapping[str, Expression] | None = None,
    weight: Expression = 1,
) -> DataFrame:
    """Return one row per group and distinct non-null ``value``, with its count ``n`` and any ``sums``.

    ``weight`` is the frequency weight: the number of observations each input row represents.
    """
    value = as_column(value)
    sum_exprs = {
        name: F.sum(as_column(expr))
        for name, expr in {"n": weight, **(sums or {})}.items()
    }
    return summarise(
        df.filter(value.isNotNull()), [*by, value.alias("value")], **sum_exprs
    )


def cumulative_counts(
    df: DataFrame,
    value: Expression,
    by: Sequence[str] = (),
    sums: Mapping[str, Expression] | None = None,
    weight: Expression = 1,
) -> DataFrame:
    """Compute :func:`frequencies` with running totals in ascending value order. The input is scanned once.

    ``n_so_far`` counts the rows at or below a value and ``n_total`` the rows in its group. Each entry in
    ``sums`` gets the same two columns, while ``rank`` and ``group_size`` count distinct values.
    """
    counts = checkpoint(frequencies(df, value, by, sums, weight))
    return with_rank(
        counts, ["value"], by, {name: name for name in ("n", *(sums or ()))}
    )


def quantile(share: float | Fraction) -> Column:
    """Aggregate :func:`cumulative_counts` output to one quantile, using linear interpolation.

    The position ``share * (n - 1)`` is computed with integer arithmetic, so a quantile that falls on
    an observed value equals it exactly.
    """
    numerator, denominator = as_fraction(share).as_integer_ratio()
    position = f"(n_total - 1) * {numerator} div {denominator}"
    remainder = f"(n_total - 1) * {numerator} % {denominator}"
    lower = f"double(min(value) FILTER (WHERE n_so_far > {position}))"
    upper = f"double(min(value) FILTER (WHERE n_so_far > {position} + int({remainder} > 0)))"
    return F.expr(f"{lower} + max({remainder}) / {denominator} * ({upper} - {lower})")


def bin_values(counts: DataFrame, num_bins: int, by: Sequence[str] = ()) -> DataFrame:
    """Add each value's quantile ``bin`` and its edges ``lo`` and ``hi`` to :func:`cumulative_counts` output.

    Bins are 1-based and right-closed, and the first includes the minimum. Edges are deduplicated,
    so there may be fewer than ``num_bins`` bins.
    """
    edges = F.array_distinct(
        F.array(*[quantile(Fraction(i, num_bins)) for i in range(num_bins + 1)])
    )
    return (
        join_group_summary(counts, summarise(counts, by, edges=edges), by)
        .withColumn(
            "bin", F.expr("greatest(1, size(filter(edges, edge -> edge < value)))")
        )
        .selectExpr(
            "*", "edges[bin - 1] AS lo", "edges[least(bin, size(edges) - 1)] AS hi"
        )
        .drop("edges")
    )


def bin_by_rank(
    rows_below: Expression, group_size: Expression, num_bins: int
) -> Column:
    """Return the 1-based quantile bin of a value with ``rows_below`` smaller rows.

    Unlike in :func:`bin_values`, edges are not deduplicated.
    """
    max_position = F.greatest(as_column(group_size) - 1, F.lit(1))
    bin_number = int_div(
        as_column(rows_below) * num_bins + max_position - 1, max_position
    )
    return F.greatest(bin_number, F.lit(1)).cast("int")
