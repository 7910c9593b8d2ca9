"""Tail probabilities for converting test statistics to p-values.

Spark SQL has no special functions, so these call Apache Commons Math, which ships with Spark.
They are intended for aggregated rows. A null statistic returns a null probability.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwise.functions.expressions import Expression, as_column

SIGNIFICANCE_LEVEL = 0.05
ZERO_TOLERANCE = 1e-12

# Above this many degrees of freedom, the normal approximation to Student's t is more accurate
# than the incomplete beta function evaluated in double precision.
_NORMAL_LIMIT_DEGREES = 1e9


def _call_special_function(method: str, *args: Expression) -> Column:
    class_name, method_name = method.split(".")
    double_args = [as_column(arg).cast("double") for arg in args]
    result = F.java_method(
        F.lit(f"org.apache.commons.math3.special.{class_name}"),
        F.lit(method_name),
        *double_args,
    )
    return F.when(sum(double_args).isNotNull(), result.cast("double"))


def zero_if_negligible(value: Column) -> Column:
    """Replace near-zero values with 0 to suppress floating-point noise."""
    return F.when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(value)


def is_significant(p_value: Expression, alpha: float = SIGNIFICANCE_LEVEL) -> Column:
    """Return whether the p-value is below ``alpha``, or false if it is null."""
    return F.coalesce(as_column(p_value) < alpha, F.lit(False))


def normal_upper_tail(z: Expression) -> Column:
    """Return ``P(Z > z)`` for the standard normal distribution."""
    return zero_if_negligible(
        _call_special_function("Erf.erfc", as_column(z) / math.sqrt(2)) / 2
    )


def normal_both_tails(z: Expression) -> Column:
    """Return ``P(|Z| > |z|)`` for the standard normal distribution."""
    return zero_if_negligible(
        _call_special_function("Erf.erfc", F.abs(as_column(z)) / math.sqrt(2))
    )


def student_both_tails(t: Expression, degrees: Expression) -> Column:
    """Return ``P(|T| > |t|)`` for Student's t-distribution."""
    t, degrees = as_column(t), as_column(degrees)
    p_value = _call_special_function(
        "Beta.regularizedBeta", degrees / (degrees + t * t), degrees / 2, 0.5
    )
    return F.when(degrees > _NORMAL_LIMIT_DEGREES, normal_both_tails(t)).when(
        degrees > 0, zero_if_negligible(p_value)
    )


def chi_square_upper_tail(statistic: Expression, degrees: Expression) -> Column:
    """Return ``P(X > statistic)`` for the chi-square distribution, or 1 for zero degrees of freedom."""
    degrees = as_column(degrees)
    p_value = _call_special_function(
        "Gamma.regularizedGammaQ", degrees / 2, as_column(statistic) / 2
    )
    return F.when(degrees == 0, 1.0).otherwise(zero_if_negligible(p_value))


def kolmogorov_upper_tail(scaled_statistic: Expression) -> Column:
    """Return the asymptotic p-value of a scaled two-sample Kolmogorov-Smirnov statistic.

    Uses two equivalent series, one for x < 1 and one for x >= 1. Each converges to double precision
    within four terms on its range.
    """
    x = as_column(scaled_statistic)
    terms = F.sequence(F.lit(1), F.lit(4))
    zero = F.lit(0.0)
    small_x_sum = F.aggregate(
        terms, zero, lambda acc, k: acc + F.exp(((2 * k - 1) * math.pi / x) ** 2 / -8)
    )
    large_x_sum = F.aggregate(
        terms, zero, lambda acc, k: acc - (-1.0) ** k * F.exp(-2 * (k * x) ** 2)
    )
    return (
        F.when(x <= 0, 1.0)
        .when(x < 1, 1 - math.sqrt(2 * math.pi) / x * small_x_sum)
        .otherwise(zero_if_negligible(2 * large_x_sum))
    )
