"""Walk-forward cross-validation: each period is scored by a model trained only on earlier data."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.concurrency import run_concurrently
from cartwise.functions.utc import SECONDS_PER_DAY
from cartwise.models.learners import Learner, predict
from cartwise.models.training import TrainingSet
from cartwise.operators.evaluation import model_metrics
from cartwise.operators.features import LABEL
from cartwise.operators.groups import derive, union_by_name, summarise
from cartwise.operators.scores import SCORE_COL
from cartwise.operators.splits import HOLDOUT_DAYS
from cartwise.sources.scratch import checkpoint

FOLDS = 5


class BacktestResult(NamedTuple):
    """Per-session test scores, and per-fold row counts and metrics."""

    scores: DataFrame
    folds: DataFrame


def run_backtest(
    features: DataFrame, learner: Learner, folds: int = FOLDS, days: int = HOLDOUT_DAYS
) -> BacktestResult:
    """Evaluate on each of the last ``folds`` periods of ``days`` days, training on all earlier data.

    Folds are fitted concurrently. A fold with an empty train or test set is marked ``skipped`` and not scored.
    """
    start_micros = F.unix_micros("session_start")
    period_micros = days * SECONDS_PER_DAY * 1_000_000
    latest_micros = features.agg(F.max(start_micros)).first()[0] or 0
    fold_index = sum(
        (start_micros >= latest_micros - (i + 1) * period_micros).cast("int")
        for i in range(folds)
    )
    df = features.withColumn("fold", fold_index)
    split_counts_sql = ", ".join(
        f"({fold} AS fold, count_if(fold < {fold}) AS train_rows, count_if(fold = {fold}) AS test_rows)"
        for fold in range(1, folds + 1)
    )
    fold_sizes_df = summarise(df, sides=f"array({split_counts_sql})").select(
        F.inline("sides")
    )
    fold_sizes_df = checkpoint(
        derive(fold_sizes_df, skipped="train_rows = 0 OR test_rows = 0")
    )

    def score_fold(fold: int) -> DataFrame:
        model = learner.fit(
            TrainingSet.of(df.filter(F.col("fold") < fold).drop("fold"))
        )
        return predict(model, df.filter(F.col("fold") == fold), SCORE_COL)

    fold_tasks = [
        partial(score_fold, row.fold)
        for row in fold_sizes_df.filter("NOT skipped").take(folds)
    ]
    empty_df = df.limit(0).withColumn(SCORE_COL, F.lit(0.0))
    scores_df = union_by_name(
        [empty_df, *run_concurrently(features.sparkSession, *fold_tasks)]
    )
    scores_df = checkpoint(scores_df.select("session_id", "fold", LABEL, SCORE_COL))
    metrics_df = model_metrics(scores_df, ["fold"]).select(
        "fold", "roc_auc", "avg_precision"
    )
    return BacktestResult(
        scores_df, checkpoint(fold_sizes_df.join(metrics_df, "fold", "left"))
    )


def summarise_auc_stability(folds_df: DataFrame) -> DataFrame:
    """Compute ROC-AUC summary statistics across folds, ignoring folds where it is null."""
    return summarise(
        folds_df,
        rated_folds="count(roc_auc)",
        mean_roc_auc="avg(roc_auc)",
        stddev_roc_auc="stddev_samp(roc_auc)",
        min_roc_auc="min(roc_auc)",
        max_roc_auc="max(roc_auc)",
    )
