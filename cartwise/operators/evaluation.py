"""Ranking and calibration metrics for model scores, computed exactly over the full dataset."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.functions.arithmetic import to_wide_integer, ratio
from cartwise.operators.features import LABEL
from cartwise.operators.groups import join_group_summary, broadcast_if_small, summarise
from cartwise.operators.quantiles import bin_by_rank
from cartwise.operators.scores import MODEL_KEY, SCORE_COL
from cartwise.operators.significance import (
    ks_p_value,
    largest_gap,
    u_statistic,
    two_sample_distribution,
)
from cartwise.sources.scratch import checkpoint

PROBABILITY_FLOOR = 1e-15
CALIBRATION_BINS = 10


def score_counts(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count each class per distinct score, with cumulative ``tp`` and ``fp`` at or above that score."""
    return two_sample_distribution(scores, SCORE_COL, F.col(LABEL) == 1, by).selectExpr(
        "*", "pos_total - pos_so_far + pos AS tp", "neg_total - neg_so_far + neg AS fp"
    )


def calibration_bin(bins: int = CALIBRATION_BINS) -> Column:
    """Return the quantile bin of a :func:`score_counts` row, aliased as ``bin``."""
    return bin_by_rank("n_so_far - n", "n_total", bins).alias("bin")


def model_metrics(scores: DataFrame, by: Sequence[str] = MODEL_KEY) -> DataFrame:
    """Compute ROC-AUC, average precision, Brier score, log loss and the Kolmogorov-Smirnov test.

    Average precision is the step-wise sum over distinct scores, not the trapezoidal area of Spark's
    ``areaUnderPR``. Metrics that require both classes are null if either is absent.
    """
    precision_sum = "sum(pos * (tp / (tp + fp)))"
    loss_if_positive = f"-ln(greatest(value, {PROBABILITY_FLOOR}))"
    loss_if_negative = f"-ln(greatest(1 - value, {PROBABILITY_FLOOR}))"
    metrics = summarise(
        score_counts(scores, by),
        by,
        sessions="sum(n)",
        positives="sum(pos)",
        roc_auc=ratio(u_statistic(), "double(sum(pos)) * sum(neg)"),
        avg_precision=f"if(sum(neg) > 0, try_divide({precision_sum}, sum(pos)), NULL)",
        brier_score="sum(pos * pow(1 - value, 2) + neg * pow(value, 2)) / sum(n)",
        log_loss=f"sum(pos * {loss_if_positive} + neg * {loss_if_negative}) / sum(n)",
        ks_statistic=largest_gap(),
    )
    return metrics.withColumn(
        "ks_p_value", ks_p_value("ks_statistic", "positives", "sessions - positives")
    )


def compare_models(scores: DataFrame) -> DataFrame:
    """Return metrics per model, flagging the highest ROC-AUC as ``is_best``. Ties go to the first by name."""
    metrics = checkpoint(model_metrics(scores))
    candidates = metrics.filter("roc_auc IS NOT NULL")
    best_model = summarise(
        candidates, best="min_by(model_name, struct(-roc_auc, model_name))"
    )
    return (
        join_group_summary(metrics, best_model)
        .withColumn("is_best", F.expr("model_name <=> best"))
        .drop("best")
    )


def roc_pr_curves(scores: DataFrame, by: Sequence[str] = MODEL_KEY) -> DataFrame:
    """Return one ROC/PR point per distinct score, flagging the highest threshold that maximises Youden's J."""
    scaled_youden_j = to_wide_integer("tp") * F.col("neg_total") - to_wide_integer(
        "fp"
    ) * F.col("pos_total")
    counts = checkpoint(score_counts(scores, by))
    best_thresholds = summarise(
        counts.filter("pos_total > 0 AND neg_total > 0"),
        by,
        best=F.max_by("value", F.struct(scaled_youden_j, "value")),
    )
    return join_group_summary(
        counts, broadcast_if_small(best_thresholds), by
    ).selectExpr(
        *by,
        "group_size - rank + 1 AS point",
        "value AS threshold",
        "tp",
        "fp",
        "try_divide(tp, pos_total) AS tpr",
        "try_divide(fp, neg_total) AS fpr",
        "tp / (tp + fp) AS precision",
        "value <=> best AS is_youden",
    )


def calibration_curve(
    scores: DataFrame, bins: int = CALIBRATION_BINS, by: Sequence[str] = MODEL_KEY
) -> DataFrame:
    """Compute the mean score and observed conversion rate for each non-empty quantile bin."""
    return summarise(
        score_counts(scores, by),
        [*by, calibration_bin(bins)],
        sessions="sum(n)",
        mean_score="sum(value * n) / sum(n)",
        observed_rate="sum(pos) / sum(n)",
    )
