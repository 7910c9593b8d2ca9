"""Production model monitoring and alerts based on logged scores and outcomes."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.arithmetic import as_fraction, to_wide_integer, percent
from cartwise.functions.utc import monday_of, utc_date
from cartwise.operators.evaluation import calibration_bin, score_counts
from cartwise.operators.features import LABEL
from cartwise.operators.groups import (
    join_group_summary,
    broadcast_if_small,
    derive,
    summarise,
)
from cartwise.operators.quantiles import cumulative_counts
from cartwise.operators.scores import MODEL_KEY, SCORE_COL
from cartwise.operators.significance import ks_p_value, u_statistic
from cartwise.sources.scratch import checkpoint

LOGGED_INPUTS = ("events_so_far", "views_so_far", "addtocarts_so_far")


@dataclass(frozen=True)
class AlertLimits:
    """Thresholds beyond which an alert is raised."""

    min_auc: float = 0.75
    max_calibration_error: float = 0.15
    min_drift_p: float = 0.01
    max_auc_decline_pct: float = 5
    max_calibration_growth_pct: float = 50
    min_share_of_usual_conversion: float = 0.9
    min_coverage: float = 0.9
    max_missing_rate: float = 0.1


DEFAULT_LIMITS = AlertLimits()


def weekly_monitor(
    scores: DataFrame,
    by: Sequence[str] = MODEL_KEY,
    limits: AlertLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Compute weekly ROC AUC, calibration error and score drift from the first week, each with an alert."""
    week_keys = [*by, "week_start"]
    weekly_scores = scores.withColumn(
        "week_start", monday_of(utc_date("session_start"))
    )
    counts = _with_baseline_cdf(checkpoint(score_counts(weekly_scores, week_keys)), by)
    # A week's empirical CDF is flat between its scores, so the KS distance peaks at or just below a score.
    ks_distance = "greatest(n_so_far / n_total - first_upto, first_below - (n_so_far - n) / n_total)"
    bin_stats = summarise(
        counts,
        [*week_keys, calibration_bin()],
        pos="sum(pos)",
        neg="sum(neg)",
        won=u_statistic(),
        miscalibration="abs(sum(value * n) - sum(pos))",
        gap=f"max({ks_distance})",
        first_size="max(first_size)",
    )
    weekly_metrics = summarise(
        bin_stats,
        week_keys,
        sessions="sum(pos + neg)",
        roc_auc="try_divide(sum(won), double(sum(pos)) * sum(neg))",
        calibration_error="sum(miscalibration) / sum(pos + neg)",
        drift_ks="max(gap)",
        first_size="max(first_size)",
    )
    return (
        weekly_metrics.withColumn(
            "drift_p", ks_p_value("drift_ks", "sessions", "first_size")
        )
        .drop("first_size")
        .withColumns(
            {
                "auc_alert": F.coalesce(
                    F.col("roc_auc") < limits.min_auc, F.lit(False)
                ),
                "calibration_alert": F.col("calibration_error")
                > limits.max_calibration_error,
                "drift_alert": F.col("drift_p") < limits.min_drift_p,
            }
        )
    )


def _with_baseline_cdf(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the first week's empirical CDF just below and at each score, and its sample size.

    The baseline CDF is joined on score, so it is not replicated for every week.
    """
    with_first_week = join_group_summary(
        counts,
        broadcast_if_small(summarise(counts, by, first_week="min(week_start)")),
        by,
    )
    baseline = cumulative_counts(
        with_first_week, "value", by, weight=F.expr("if(week_start = first_week, n, 0)")
    )
    baseline_cdf = baseline.selectExpr(
        *by,
        "value",
        "(n_so_far - n) / n_total AS first_below",
        "n_so_far / n_total AS first_upto",
        "n_total AS first_size",
    )
    return join_group_summary(counts, baseline_cdf, [*by, "value"])


def trend_alerts(
    metrics: DataFrame,
    by: Sequence[str] = MODEL_KEY,
    limits: AlertLimits = DEFAULT_LIMITS,
    lag_weeks: int = 2,
) -> DataFrame:
    """Compare each week of :func:`weekly_monitor` output with the week ``lag_weeks`` earlier, if present.

    This detects a model that is degrading quickly while still within the absolute thresholds.
    """
    date_window = Window.partitionBy(*by).orderBy(F.unix_date("week_start"))
    lag_window = date_window.rangeBetween(-7 * lag_weeks, -7 * lag_weeks)

    def pct_change(metric: str) -> Column:
        return percent(metric, F.max(metric).over(lag_window)) - 100

    changes = derive(
        metrics.select(*by, "week_start", "roc_auc", "calibration_error"),
        auc_change_pct=pct_change("roc_auc"),
        calibration_change_pct=pct_change("calibration_error"),
    )
    return derive(
        changes,
        auc_alert=F.col("auc_change_pct") < -limits.max_auc_decline_pct,
        calibration_alert=F.col("calibration_change_pct")
        > limits.max_calibration_growth_pct,
    ).fillna(False, ["auc_alert", "calibration_alert"])


def daily_monitor(
    score_log: DataFrame,
    input_cols: Sequence[str] = LOGGED_INPUTS,
    limits: AlertLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Monitor daily conversion, scoring coverage and missing inputs over scored and unscored rows."""
    missing_rates = [F.avg(F.isnull(column).cast("int")) for column in input_cols]
    daily_metrics = summarise(
        score_log,
        [utc_date("session_start").alias("session_date")],
        sessions="count(*)",
        conversions=F.sum(LABEL),
        conv_rate=F.avg(LABEL),
        coverage=f"count_if({SCORE_COL} BETWEEN 0 AND 1) / count(*)",
        missing_rate=F.array_max(F.array(*missing_rates)),
    )
    # Cross-multiply the rates so that rounding cannot trigger an alert exactly at the threshold.
    numerator, denominator = as_fraction(
        limits.min_share_of_usual_conversion
    ).as_integer_ratio()
    global_window = Window.partitionBy()
    scaled_rate = (
        to_wide_integer("conversions")
        * F.sum("sessions").over(global_window)
        * denominator
    )
    scaled_threshold = (
        to_wide_integer("sessions")
        * F.sum("conversions").over(global_window)
        * numerator
    )
    return daily_metrics.withColumns(
        {
            "conversion_alert": scaled_rate < scaled_threshold,
            "coverage_alert": F.col("coverage") < limits.min_coverage,
            "missing_alert": F.col("missing_rate") > limits.max_missing_rate,
        }
    ).drop("conversions")
