"""Hypothesis tests and confidence intervals, computed from pre-aggregated counts."""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.arithmetic import indicator, ratio, total
from cartwise.functions.expressions import Expression, as_column
from cartwise.functions.tails import (
    SIGNIFICANCE_LEVEL,
    chi_square_upper_tail,
    kolmogorov_upper_tail,
    normal_both_tails,
)
from cartwise.operators.groups import conversion_by, derive, summarise
from cartwise.operators.quantiles import cumulative_counts


def chi_square_test(
    df: DataFrame, first_col: str | Column, second_col: str | Column
) -> DataFrame:
    """Run Pearson's chi-square test of independence on two low-cardinality columns, e.g. hour and outcome.

    Yates' continuity correction is applied to 2x2 tables. Empty cells are never materialised: each
    contributes its expected count to the statistic, and their total is derived from the non-empty cells.
    """
    category_cols = [as_column(first_col).alias("a"), as_column(second_col).alias("b")]
    cells = summarise(df, category_cols, observed="count(*)").dropna()
    margins = {"a_rows": ["a"], "b_rows": ["b"], "n": []}
    cells = cells.withColumns(
        {
            name: F.sum("observed").over(Window.partitionBy(*keys))
            for name, keys in margins.items()
        }
    ).withColumn("expected", F.expr("double(a_rows) * b_rows / n"))
    empty_cell_contribution = "double(max(cast(n AS decimal(19)) * n) - sum(cast(a_rows AS decimal(19)) * b_rows)) / max(n)"
    stats = summarise(
        cells,
        sessions=total("observed"),
        degrees_of_freedom="int(greatest(count(DISTINCT a) - 1, 0) * (count(DISTINCT b) - 1))",
        plain=f"sum(pow(observed - expected, 2) / expected) + {empty_cell_contribution}",
        gap="max(abs(observed - expected))",
    )
    # In a 2x2 table, |observed - expected| is the same for all four cells.
    statistic = """CASE WHEN degrees_of_freedom > 1 THEN plain
                        WHEN degrees_of_freedom = 1 AND gap > 0.5 THEN plain * pow(1 - 0.5 / gap, 2)
                        ELSE 0 END AS chi_square"""
    return stats.selectExpr("sessions", "degrees_of_freedom", statistic).withColumn(
        "p_value", chi_square_upper_tail("chi_square", "degrees_of_freedom")
    )


def two_sample_distribution(
    df: DataFrame,
    value_col: str | Column,
    in_first_sample: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute per-value, cumulative and total counts for the first (``pos``) and second (``neg``) samples."""
    counts = cumulative_counts(
        df, value_col, by, sums={"pos": indicator(in_first_sample)}
    )
    return counts.selectExpr(
        "*",
        *[
            f"n{suffix} - pos{suffix} AS neg{suffix}"
            for suffix in ("", "_so_far", "_total")
        ],
    )


def u_statistic() -> Column:
    """Aggregate :func:`two_sample_distribution` to the first sample's Mann-Whitney U; ties count as 0.5."""
    return F.expr("double(sum(cast(pos AS decimal(19)) * (2 * neg_so_far - neg))) / 2")


def largest_gap() -> Column:
    """Aggregate :func:`two_sample_distribution` to the KS statistic, the maximum distance between the CDFs."""
    return F.expr(
        "max(abs(try_divide(pos_so_far, pos_total) - try_divide(neg_so_far, neg_total)))"
    )


def ks_p_value(
    statistic: Expression, first_size: Expression, second_size: Expression
) -> Column:
    """Return the asymptotic p-value of a two-sample Kolmogorov-Smirnov statistic."""
    n1 = as_column(first_size).cast("double")
    n2 = as_column(second_size)
    return kolmogorov_upper_tail(as_column(statistic) * F.sqrt(ratio(n1 * n2, n1 + n2)))


def ks_test(
    df: DataFrame, value_col: str, in_first_sample: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Run the two-sample Kolmogorov-Smirnov test. The result is null if either sample is empty."""
    return summarise(
        two_sample_distribution(df, value_col, in_first_sample, by),
        by,
        first_size=total("pos"),
        second_size=total("neg"),
        ks_statistic=largest_gap(),
    ).withColumn("p_value", ks_p_value("ks_statistic", "first_size", "second_size"))


def mann_whitney_test(
    df: DataFrame, value_col: str, in_first_sample: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the first sample's Mann-Whitney U and its two-sided p-value.

    The p-value uses the normal approximation with tie and continuity corrections.
    """
    stats = summarise(
        two_sample_distribution(df, value_col, in_first_sample, by),
        by,
        first_size=total("pos"),
        second_size=total("neg"),
        pairs="double(sum(pos)) * sum(neg)",
        won=u_statistic(),
        rank_spread="sum(try_divide(n / n_total * (n_total - n) * (n_total + n), n_total - 1))",
    )
    z = F.expr(
        "try_divide(greatest(abs(won - pairs / 2) - 0.5, 0), sqrt(pairs * rank_spread / 12))"
    )
    return stats.select(
        *by,
        "first_size",
        "second_size",
        F.expr("if(pairs > 0, won, NULL) AS u_statistic"),
        normal_both_tails(z).alias("p_value"),
    )


def wilson_interval(
    successes: Expression, trials: Expression, alpha: float = SIGNIFICANCE_LEVEL
) -> tuple[Column, Column]:
    """Return the Wilson score interval for a proportion. Both bounds are null if there are no trials."""
    z = NormalDist().inv_cdf(1 - alpha / 2)
    successes = as_column(successes)
    trials = as_column(trials)
    centre = successes + z * z / 2
    denominator = trials + z * z
    margin = z * F.sqrt(successes * ratio(trials - successes, trials) + z * z / 4)
    low = F.when(successes == 0, 0.0).otherwise((centre - margin) / denominator)
    high = F.when(successes == trials, 1.0).otherwise((centre + margin) / denominator)
    return F.when(trials > 0, low), F.when(trials > 0, high)


def conversion_intervals(
    df: DataFrame,
    by: Sequence[str],
    outcome_col: str,
    alpha: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Compute each group's conversion rate with its Wilson interval bounds, ``low`` and ``high``."""
    low, high = wilson_interval("conversions", "sessions", alpha)
    return derive(conversion_by(df, by, outcome_col), low=low, high=high)
