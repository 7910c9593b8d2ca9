"""Jobs that evaluate and apply each model's conversion scores."""

from pyspark.sql import DataFrame, SparkSession

from cartwise.concurrency import run_concurrently
from cartwise.operators import (
    densities,
    evaluation,
    monitoring,
    profiling,
    scores,
    sketches,
    targeting,
    thresholds,
)
from cartwise.operators.features import LABEL, with_calendar_features
from cartwise.operators.scores import MODEL_KEY, SCORE_COL
from cartwise.plans._inputs import read_scores, read_scores_with_inputs
from cartwise.sources.store import TableStore
from cartwise.sources.tables import read_table

GAIN_CHECKPOINT_PERCENTS = (10, 20, 30)


def evaluate_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate each model, identify the best, and export the metrics as JSON and the top-k table as CSV."""
    store = TableStore(spark, output_dir)
    scored = read_scores(spark, data_dir)
    metrics, _ = run_concurrently(
        spark,
        lambda: store.export(
            "model_metrics", evaluation.compare_models(scored), "json"
        ),
        lambda: store.export("topk_metrics", targeting.topk_metrics(scored), "csv"),
    )
    return metrics


def segment_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC AUC and Brier score by part of day."""
    group_cols = [*MODEL_KEY, "part_of_day"]
    metrics = evaluation.model_metrics(
        with_calendar_features(read_scores(spark, data_dir)), group_cols
    )
    return metrics.select(
        *group_cols, "sessions", "positives", "roc_auc", "brier_score"
    )


def roc_pr_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC and precision-recall curves and the threshold that best separates the classes."""
    return evaluation.roc_pr_curves(read_scores(spark, data_dir))


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with observed conversion rates in ten score bins."""
    return evaluation.calibration_curve(read_scores(spark, data_dir))


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each model's scores overall and separately for buyers and non-buyers."""
    return scores.score_distribution(read_scores(spark, data_dir))


def score_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's scores in 50 bins from 0 to 1, overall and for buyers and non-buyers."""
    populations = scores.with_populations(read_scores(spark, data_dir))
    return densities.histogram(
        populations, SCORE_COL, [*MODEL_KEY, "population"], span=(0, 1)
    ).drop("outliers")


def score_ecdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the empirical CDFs of buyer and non-buyer scores, to show where they differ most."""
    return profiling.ecdf(read_scores(spark, data_dir), SCORE_COL, [*MODEL_KEY, LABEL])


def approx_score_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's score percentiles in a single pass."""
    percentiles = sketches.approx_percentile_curve(
        read_scores(spark, data_dir), SCORE_COL, MODEL_KEY
    )
    return percentiles.withColumnRenamed(SCORE_COL, "approx_score")


def score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each scored session to a score decile within its model."""
    scored = read_scores(spark, data_dir).select("session_id", "model_name", SCORE_COL)
    return scores.with_score_deciles(scores.with_risk(scored))


def risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment sessions by non-conversion risk, and compare predicted with actual conversion."""
    return scores.risk_segments(read_scores(spark, data_dir))


def high_risk_audience(
    spark: SparkSession, data_dir: str, min_risk: float = scores.HIGH_RISK
) -> DataFrame:
    """Select the sessions least likely to convert as the audience for an intervention."""
    return scores.high_risk_audience(read_scores(spark, data_dir), min_risk).select(
        "session_id",
        "visitorid",
        "model_name",
        "risk_score",
        "audience_size",
        "audience_conv_rate",
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 at 100 thresholds, flagging those that meet the metric targets."""
    return thresholds.threshold_sweep(read_scores(spark, data_dir)).drop("tn")


def optimal_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's thresholds for the best F1, for 90% precision and for 80% recall."""
    return thresholds.optimal_thresholds(threshold_sweep(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix at the default threshold and at the best-F1 threshold."""
    return thresholds.confusion_matrix(read_scores(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall and F1 for each class, with their averages and accuracy."""
    return thresholds.classification_report(read_scores(spark, data_dir))


def error_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare session features between false positives and true negatives."""
    feature_cols = [*monitoring.LOGGED_INPUTS, "event_density", "engagement_score"]
    return thresholds.error_analysis(
        read_scores_with_inputs(spark, data_dir), feature_cols
    )


def cumulative_gains(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute cumulative gain (share of buyers captured) and lift over random targeting by score rank."""
    gains = targeting.with_block_lift(targeting.gains(read_scores(spark, data_dir)))
    cutoffs = targeting.select_topk_cutoffs(
        gains, GAIN_CHECKPOINT_PERCENTS, "score_rank"
    )
    TableStore(spark, output_dir).report(
        gains=cutoffs.select(*MODEL_KEY, "target_pct", "gain", "lift")
    )
    return gains.drop("group_size")


def lift_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each model's lift curve to about twenty points for plotting."""
    return targeting.lift_blocks(targeting.gains(read_scores(spark, data_dir)))


def topk_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure precision, recall and lift when only the top 1%, 2%, 5% or 10% can be targeted."""
    return targeting.topk_metrics(read_scores(spark, data_dir))


def topk_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare buyers and non-buyers within each model's top 5% of sessions."""
    avg_cols = {
        "avg_conversion_prob": SCORE_COL,
        "avg_event_density": "event_density",
        "avg_engagement_score": "engagement_score",
        "bounce_rate": "is_bounce",
    }
    return targeting.topk_composition(
        read_scores_with_inputs(spark, data_dir), avg_cols
    )


def weekly_model_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor each model weekly for poor ranking, poor calibration and score drift."""
    return monitoring.weekly_monitor(read_scores(spark, data_dir))


def model_trend_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise alerts when a model's ranking or calibration is much worse than two weeks earlier."""
    return monitoring.trend_alerts(weekly_model_monitor(spark, data_dir))


def daily_scoring_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise daily alerts for conversion drops, missing inputs and low scoring coverage."""
    return monitoring.daily_monitor(read_table(spark, data_dir, "score_log"))
