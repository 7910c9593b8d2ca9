"""Histograms and kernel density estimates over the full dataset, with optional IQR outlier filtering.

Rows are first aggregated into counts per distinct value. If ``fence_reach`` is set, values outside the
IQR fences are excluded. Groups left with fewer than two distinct values are skipped unless ``span`` is given.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.tails import zero_if_negligible
from cartwise.operators.groups import (
    join_group_summary,
    broadcast_if_small,
    derive,
    summarise,
)
from cartwise.operators.quantiles import cumulative_counts, frequencies, quantile
from cartwise.sources.scratch import checkpoint

# Outliers lie more than this many interquartile ranges (IQRs) below Q1 or above Q3.
IQR_MULTIPLIER = 1.5

# A value within this tolerance of a fence or bin edge is treated as equal to it.
EDGE_TOLERANCE = 1e-9

# Beyond this many bandwidths a Gaussian kernel underflows to exactly 0 in double precision.
_KERNEL_CUTOFF = 39


def with_iqr_fences(
    counts: DataFrame, by: Sequence[str], multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Add fences ``multiplier`` IQRs beyond the quartiles, and flag the values within them as ``kept``."""
    q1, q3 = quantile(0.25), quantile(0.75)
    margin = multiplier * (q3 - q1)
    fences = summarise(counts, by, lower_fence=q1 - margin, upper_fence=q3 + margin)
    is_inlier = f"value BETWEEN lower_fence - {EDGE_TOLERANCE} AND upper_fence + {EDGE_TOLERANCE}"
    return derive(join_group_summary(counts, fences, by), kept=is_inlier)


def outlier_summary(
    df: DataFrame, column: str, by: Sequence[str], multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return each group's IQR fences and the number of outliers below and above them."""
    return summarise(
        with_iqr_fences(cumulative_counts(df, column, by), by, multiplier),
        [*by, "lower_fence", "upper_fence"],
        sessions="sum(n)",
        low_outliers="sum(if(NOT kept AND value < lower_fence, n, 0))",
        high_outliers="sum(if(NOT kept AND value > upper_fence, n, 0))",
        outlier_pct="100 * sum(if(kept, 0, n)) / sum(n)",
    )


def _flag_inliers(
    df: DataFrame, column: str, by: Sequence[str], fence_reach: float | None
) -> DataFrame:
    """Return each distinct ``value`` with its count ``n`` and the inlier flag ``kept``."""
    numeric_value = F.col(column).cast("double")
    if fence_reach is None:
        flagged_df = derive(frequencies(df, numeric_value, by), kept="true")
    else:
        flagged_df = with_iqr_fences(
            cumulative_counts(df, numeric_value, by), by, fence_reach
        )
    return checkpoint(flagged_df.select(*by, "value", "n", "kept"))


def _compute_extents(
    counts: DataFrame, by: Sequence[str], span: tuple[float, float] | None = None
) -> DataFrame:
    """Compute the range, count and mean of each group's inliers, dropping groups with a zero-width range."""
    span_min, span_max = span or (None, None)
    return summarise(
        counts,
        by,
        least=F.least(F.expr("min(value) FILTER (WHERE kept)"), F.lit(span_min)),
        greatest=F.greatest(F.expr("max(value) FILTER (WHERE kept)"), F.lit(span_max)),
        size="sum(n) FILTER (WHERE kept)",
        mean="sum(n * value) FILTER (WHERE kept) / sum(n) FILTER (WHERE kept)",
        outliers="sum(if(kept, 0, n))",
    ).filter("least < greatest")


def _join_inliers_to_extents(
    counts: DataFrame, extents: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join inliers to their group's extent, dropping groups that have none."""
    return join_group_summary(counts, broadcast_if_small(extents), by).filter(
        "kept AND size IS NOT NULL"
    )


def histogram(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    bins: int = 50,
    fence_reach: float | None = None,
    span: tuple[float, float] | None = None,
) -> DataFrame:
    """Compute counts and density for equal-width bins, including empty ones, plus the ``outliers`` count.

    Each bin includes its lower edge, and the last also includes its upper edge. Bins run from a group's
    minimum to its maximum, extended to cover ``span`` if given, in which case constant groups are included.
    """
    counts = _flag_inliers(df, column, by, fence_reach)
    bin_widths = derive(
        _compute_extents(counts, by, span), width=f"(greatest - least) / {bins}"
    )
    extents = checkpoint(bin_widths.filter("width > 0"))
    bin_index = F.expr(
        f"int(least(floor((value - least + {EDGE_TOLERANCE}) / width) + 1, {bins})) AS bin"
    )
    bin_counts = summarise(
        _join_inliers_to_extents(counts, extents, by), [*by, bin_index], filled="sum(n)"
    )
    all_bins = derive(extents, bin=f"explode(sequence(1, {bins}))")
    return join_group_summary(all_bins, bin_counts, [*by, "bin"]).selectExpr(
        *by,
        "bin",
        "least + (bin - 1) * width AS lo",
        f"if(bin = {bins}, greatest, least + bin * width) AS hi",
        "coalesce(filled, 0) AS sessions",
        "coalesce(filled, 0) / (size * width) AS density",
        "outliers",
    )


def kernel_density(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    points: int = 1_000,
    fence_reach: float | None = None,
) -> DataFrame:
    """Compute a Gaussian KDE with Scott's bandwidth on a grid twice as wide as the data range.

    Each value contributes only to grid points within the kernel cutoff, which narrows as the data grows.
    """
    counts = _flag_inliers(df, column, by, fence_reach)
    grids = checkpoint(
        summarise(
            _join_inliers_to_extents(counts, _compute_extents(counts, by), by),
            [*by, "least", "greatest", "size"],
            bandwidth="sqrt(sum(n * pow(value - mean, 2)) / (size - 1)) * pow(size, -0.2D)",
            origin="least - (greatest - least) / 2",
            spacing=f"2 * (greatest - least) / {points - 1}",
        )
    )
    kernel_bounds = derive(
        _join_inliers_to_extents(counts, grids, by),
        first=f"int(greatest(0, floor((value - {_KERNEL_CUTOFF} * bandwidth - origin) / spacing)))",
        last=f"int(least({points - 1}, ceil((value + {_KERNEL_CUTOFF} * bandwidth - origin) / spacing)))",
    )
    x = "origin + point * spacing"
    kernel_sums = summarise(
        derive(kernel_bounds, point="explode(sequence(first, last))"),
        [*by, "point"],
        height=f"sum(n * exp(-pow(({x} - value) / bandwidth, 2) / 2))",
    )
    all_points = derive(grids, point=f"explode(sequence(0, {points - 1}))")
    density = F.expr("coalesce(height, 0) / (size * bandwidth)") / math.sqrt(
        2 * math.pi
    )
    return join_group_summary(all_points, kernel_sums, [*by, "point"]).select(
        *by,
        "point",
        zero_if_negligible(F.expr(x)).alias("x"),
        "bandwidth",
        zero_if_negligible(density).alias("density"),
    )
