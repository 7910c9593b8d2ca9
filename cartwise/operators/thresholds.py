"""Decision threshold selection, classification metrics and error analysis."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.arithmetic import indicator, percent, ratio
from cartwise.functions.expressions import Expression, as_column, named
from cartwise.operators.features import LABEL
from cartwise.operators.groups import join_group_summary, derive, summarise
from cartwise.operators.profiling import unpivot_features
from cartwise.operators.scores import MODEL_KEY, SCORE_COL

DEFAULT_THRESHOLD = 0.5

# The sweep evaluates 100 evenly spaced thresholds from 0.01 to 0.99, indexed from step 0.
_LAST_STEP = 99


def _threshold_at(step: Expression) -> Column:
    return (99 + 98 * as_column(step)) / 9900


def _highest_step_reached() -> Column:
    """Return the highest step whose threshold is at or below the score, or -1 if there is none.

    Rounds to the nearest step, then subtracts one if the score is below that step's exact threshold.
    """
    nearest_step = F.expr(f"int(rint(({SCORE_COL} * 9900 - 99) / 98))")
    return (
        nearest_step - indicator(F.col(SCORE_COL) < _threshold_at(nearest_step))
    ).alias("last_passed")


def _confusion_counts(predicted_positive: str, weight: str = "1") -> dict[str, str]:
    """Return aggregate expressions for the four confusion matrix counts."""
    return {
        "tp": f"sum(if({predicted_positive} AND {LABEL} = 1, {weight}, 0))",
        "fp": f"sum(if({predicted_positive} AND {LABEL} = 0, {weight}, 0))",
        "tn": f"sum(if(NOT {predicted_positive} AND {LABEL} = 0, {weight}, 0))",
        "fn": f"sum(if(NOT {predicted_positive} AND {LABEL} = 1, {weight}, 0))",
    }


def _ratio_or_zero(numerator: Expression, denominator: Expression) -> Column:
    return F.coalesce(ratio(numerator, denominator), F.lit(0.0))


def _precision_recall_f1(tp: str, fp: str, fn: str) -> dict[str, Column]:
    """Return precision, recall and F1 for one class, each defaulting to 0 where undefined."""
    return {
        "precision": _ratio_or_zero(tp, f"{tp} + {fp}"),
        "recall": _ratio_or_zero(tp, f"{tp} + {fn}"),
        "f1": _ratio_or_zero(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
    }


def threshold_sweep(
    scores: DataFrame,
    by: Sequence[str] = MODEL_KEY,
    min_precision: float = 0.9,
    min_recall: float = 0.8,
) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 at 100 thresholds; ``score >= threshold`` is positive.

    Flags mark the lowest threshold with the best F1, the lowest that meets ``min_precision`` and
    the highest that meets ``min_recall``. A single pass counts rows by the highest threshold they
    reach, and the sweep runs on that small aggregate.
    """
    step_counts = summarise(
        scores, [*by, LABEL, _highest_step_reached()], sessions="count(*)"
    )
    sweep = summarise(
        step_counts.withColumn("step", F.expr(f"explode(sequence(0, {_LAST_STEP}))")),
        [*by, "step"],
        threshold=_threshold_at("step"),
        **_confusion_counts("last_passed >= step", weight="sessions"),
    )
    objectives = {
        "is_best_f1": "min_by(step, struct(-f1, step))",
        "is_high_precision": f"min(if(precision >= {min_precision}D, step, NULL))",
        "is_high_recall": f"max(if(recall >= {min_recall}D, step, NULL))",
    }
    sweep_window = Window.partitionBy(*by)
    return sweep.withColumns(_precision_recall_f1("tp", "fp", "fn")).withColumns(
        {
            name: F.col("step").eqNullSafe(F.expr(step_expr).over(sweep_window))
            for name, step_expr in objectives.items()
        }
    )


def optimal_thresholds(sweep: DataFrame, by: Sequence[str] = MODEL_KEY) -> DataFrame:
    """Return the threshold :func:`threshold_sweep` selected for each objective, or null if none meets it."""
    return summarise(
        sweep,
        by,
        best_f1="max(f1)",
        best_f1_threshold="max(threshold) FILTER (WHERE is_best_f1)",
        high_precision_threshold="max(threshold) FILTER (WHERE is_high_precision)",
        high_recall_threshold="max(threshold) FILTER (WHERE is_high_recall)",
    )


def confusion_matrix(scores: DataFrame, by: Sequence[str] = MODEL_KEY) -> DataFrame:
    """Compute the confusion matrix and derived rates at the ``default`` and ``best_f1`` thresholds."""
    default_counts = summarise(
        scores,
        by,
        setting=F.lit("default"),
        threshold=DEFAULT_THRESHOLD,
        **_confusion_counts(f"{SCORE_COL} >= {DEFAULT_THRESHOLD}"),
    )
    best_f1_counts = (
        threshold_sweep(scores, by)
        .filter("is_best_f1")
        .withColumn("setting", F.lit("best_f1"))
    )
    return derive(
        default_counts.union(best_f1_counts.select(*default_counts.columns)),
        sensitivity=ratio("tp", "tp + fn"),
        specificity=ratio("tn", "tn + fp"),
        ppv=ratio("tp", "tp + fp"),
        npv=ratio("tn", "tn + fn"),
        fpr=ratio("fp", "fp + tn"),
        fnr=ratio("fn", "fn + tp"),
    )


def classification_report(
    scores: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    by: Sequence[str] = MODEL_KEY,
) -> DataFrame:
    """Compute per-class precision, recall and F1, with macro and weighted averages.

    Unlike in :func:`threshold_sweep`, only scores strictly above the threshold are positive.
    """
    # Every report row is a weighted average of the two classes.
    report_rows = summarise(
        scores, by, **_confusion_counts(f"{SCORE_COL} > {threshold}D")
    ).selectExpr(
        "*",
        """stack(4,
            'no_conversion', 1L, 0L, tn + fp,
            'converted', 0L, 1L, tp + fn,
            'macro_avg', 1L, 1L, tn + fp + tp + fn,
            'weighted_avg', tn + fp, tp + fn, tn + fp + tp + fn
        ) AS (label, weight_0, weight_1, support)""",
    )
    weight_0 = F.col("weight_0")
    weight_1 = F.col("weight_1")
    metrics_0 = _precision_recall_f1("tn", "fn", "fp")
    metrics_1 = _precision_recall_f1("tp", "fp", "fn")
    weighted_metrics = {
        metric: _ratio_or_zero(
            weight_0 * metrics_0[metric] + weight_1 * metrics_1[metric],
            weight_0 + weight_1,
        )
        for metric in metrics_1
    }
    accuracy = ratio("tp + tn", "tp + fp + tn + fn").alias("accuracy")
    return report_rows.select(
        *by, "label", *named(weighted_metrics), "support", accuracy
    )


def error_analysis(
    scores: DataFrame, features: Sequence[str], by: Sequence[str] = MODEL_KEY
) -> DataFrame:
    """Compare feature means between false positives and true negatives at the best-F1 threshold.

    Features are pre-aggregated by the highest threshold reached, which avoids a session-level join.
    """
    error_cols = ["threshold", "false_positive_pct", "false_negative_pct"]
    best_f1_errors = derive(
        threshold_sweep(scores, by).filter("is_best_f1"),
        false_positive_pct=percent("fp", "tp + fp + tn + fn"),
        false_negative_pct=percent("fn", "tp + fp + tn + fn"),
    )
    group_cols = [*by, LABEL, "last_passed"]
    feature_values = unpivot_features(
        scores.select("*", _highest_step_reached()), features, keep=group_cols
    )
    feature_sums = summarise(
        feature_values, [*group_cols, "feature"], mass="sum(value)", n="count(value)"
    )

    def negative_class_mean(condition: str) -> Column:
        filter_clause = f"FILTER (WHERE {LABEL} = 0 AND {condition})"
        return ratio(f"sum(mass) {filter_clause}", f"sum(n) {filter_clause}")

    feature_means = summarise(
        join_group_summary(
            feature_sums, best_f1_errors.select(*by, "step", *error_cols), by
        ),
        [*by, "feature", *error_cols],
        fp_mean=negative_class_mean("last_passed >= step"),
        tn_mean=negative_class_mean("last_passed < step"),
    )
    return feature_means.withColumn(
        "diff_pct", F.expr("fp_mean - tn_mean") * _ratio_or_zero(100, "tn_mean")
    )
