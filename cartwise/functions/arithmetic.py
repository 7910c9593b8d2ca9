"""Ratios, exact rounding and binning. Division by zero always returns null instead of raising an error."""

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwise.functions.expressions import Expression, as_column


def as_fraction(share: float | Fraction) -> Fraction:
    """Convert a proportion to a fraction (e.g. 0.3 to 3/10) so that computed positions are exact."""
    if not 0 <= share <= 1:
        raise ValueError(f"A share must lie between 0 and 1, got {share}")
    return Fraction(share).limit_denominator(100_000)


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def to_wide_integer(count: Expression) -> Column:
    """Cast a count to ``decimal(38,0)`` to avoid overflow and rounding when multiplying counts."""
    return as_column(count).cast("decimal(38,0)")


def to_fixed_point(rate: Expression) -> Column:
    """Cast a rate to 18 decimal places so that sums are exact and independent of partitioning."""
    return as_column(rate).cast("decimal(22,18)")


def int_div(dividend: Expression, divisor: Expression) -> Column:
    """Divide and truncate towards zero, without converting to floating point."""
    return F.call_function("div", as_column(dividend), as_column(divisor))


def ratio(numerator: Expression, denominator: Expression) -> Column:
    """Return ``numerator / denominator``."""
    return F.try_divide(as_column(numerator), as_column(denominator))


def percent(numerator: Expression, denominator: Expression) -> Column:
    """Return ``100 * numerator / denominator``, unrounded."""
    return ratio(as_column(numerator) * 100.0, denominator)


def rounded_ratio(
    numerator: Expression, denominator: Expression, places: int = 2
) -> Column:
    """Return the ratio of two counts, rounded half up using exact arithmetic.

    Rounding a floating-point quotient would give the wrong result for ties such as 1.005.
    """
    scale = 10**places
    divisor = to_wide_integer(denominator)
    return F.when(
        divisor > 0,
        int_div(to_wide_integer(numerator) * (2 * scale) + divisor, divisor * 2)
        / scale,
    )


def rounded_percent(
    numerator: Expression, denominator: Expression, places: int = 2
) -> Column:
    """Return the ratio of two counts as a percentage, rounded half up using exact arithmetic."""
    return rounded_ratio(to_wide_integer(numerator) * 100, denominator, places)


def total(value: Expression) -> Column:
    """Sum the values, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(as_column(value)), F.lit(0))


def band(value: Expression, upper_bounds: Mapping[str, float]) -> Column:
    """Return the label of the first bin whose inclusive upper bound is at least the value."""
    value = as_column(value)
    return F.coalesce(
        *[F.when(value <= bound, label) for label, bound in upper_bounds.items()]
    )
