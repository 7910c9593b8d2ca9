"""Jobs that train conversion models on historical sessions and evaluate them on the last 14 days."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.models import backtest, calibration, conversion, explain
from cartwise.models.conversion import get_candidate_learners
from cartwise.models.learners import Forest
from cartwise.operators.evaluation import calibration_curve, model_metrics
from cartwise.operators.features import KEYS, LABEL
from cartwise.operators.scores import SCORE_COL
from cartwise.operators.splits import split_holdout, split_last_days
from cartwise.plans._inputs import read_stored_features
from cartwise.sources.store import TableStore


def train_conversion_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the three candidate models, select the best, and publish its holdout predictions."""
    store = TableStore(spark, output_dir)
    best_predictions_df = conversion.best_model_predictions(
        store, read_stored_features(spark, data_dir)
    )
    predictions_df = store.replace("test_predictions", best_predictions_df)
    store.export("test_predictions", predictions_df, "csv")
    return predictions_df


def train_logistic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the baseline, a regularised and class-balanced logistic regression, and score the holdout."""
    store = TableStore(spark, output_dir)
    features_df = read_stored_features(spark, data_dir)
    result = conversion.train_and_evaluate(
        store, features_df, get_candidate_learners("logistic")
    )
    return result.scores.select("session_id", LABEL, SCORE_COL)


def train_boosted_trees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit two class-weighted boosted tree models with early stopping, and score the holdout."""
    store = TableStore(spark, output_dir)
    features_df = read_stored_features(spark, data_dir)
    result = conversion.train_and_evaluate(
        store,
        features_df,
        get_candidate_learners("boosted_categorical", "boosted_subsampled"),
    )
    return result.scores.select("model_name", "session_id", LABEL, SCORE_COL)


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = "logistic",
) -> DataFrame:
    """Batch-score all valid sessions with a saved model.

    The model is trained first if it does not exist in the output directory.
    """
    store = TableStore(spark, output_dir)
    features_df = read_stored_features(spark, data_dir)
    scored_df = conversion.score_sessions(
        conversion.load_or_train(store, model_name, features_df), features_df
    )
    return store.replace(
        "session_scores", scored_df.select(*KEYS, LABEL, SCORE_COL, "risk_score")
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by importance for a boosted tree model and a random forest."""
    learners = {**get_candidate_learners("boosted_categorical"), "forest": Forest()}
    models = conversion.fit_models(
        split_holdout(read_stored_features(spark, data_dir)).train, learners
    )
    return explain.feature_importance(spark, models)


def feature_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the boosted tree model's additive feature attributions for each holdout session."""
    train_df, test_df = split_holdout(read_stored_features(spark, data_dir))
    (model,) = conversion.fit_models(
        train_df, get_candidate_learners("boosted_subsampled")
    ).values()
    return explain.feature_attributions(
        model, test_df, keep=["session_id", LABEL]
    ).select(
        "session_id",
        "feature",
        LABEL,
        "contribution",
        "base_value",
        "margin",
        "mean_abs_contribution",
    )


def logistic_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the logistic model's additive feature attributions for each holdout session."""
    train_df, test_df = split_holdout(read_stored_features(spark, data_dir))
    (model,) = conversion.fit_models(
        train_df, get_candidate_learners("logistic")
    ).values()
    attributions_df = explain.linear_attributions(
        model, test_df, keep=["session_id", LABEL]
    )
    key_cols = ["session_id", "feature"]
    return attributions_df.select(*key_cols, *attributions_df.drop(*key_cols).columns)


def calibrate_conversion_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = "logistic",
) -> DataFrame:
    """Calibrate a class-weighted model's scores to purchase probabilities, fitting on the training period only."""
    store = TableStore(spark, output_dir)
    split_df = split_last_days(read_stored_features(spark, data_dir))
    train_df = split_df.filter("split = 'train'").drop("split")
    model = calibration.calibrate(
        conversion.fit_models(train_df, get_candidate_learners(model_name))[model_name],
        train_df,
    )
    with store.publishing(f"models/{model_name}_calibrated") as model_path:
        model.save(model_path)

    probability_cols = [calibration.RAW, calibration.CALIBRATED]
    scored_df = calibration.with_calibrated_scores(model, split_df)
    stored_df = store.replace(
        "calibrated_scores",
        scored_df.select("session_id", "split", LABEL, *probability_cols),
    )
    test_scores_df = stored_df.filter("split = 'test'").unpivot(
        LABEL, probability_cols, "model_name", SCORE_COL
    )
    store.report(
        calibration_metrics=model_metrics(test_scores_df),
        calibration_curve=calibration_curve(test_scores_df),
    )
    return stored_df


def backtest_conversion_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = "logistic",
    folds: int = backtest.FOLDS,
) -> DataFrame:
    """Run a walk-forward backtest on the latest 14-day folds (five by default), training only on earlier data."""
    result = backtest.run_backtest(
        read_stored_features(spark, data_dir),
        get_candidate_learners(model_name)[model_name],
        folds,
    )
    store = TableStore(spark, output_dir)
    store.report(
        backtest_folds=result.folds,
        backtest_stability=backtest.summarise_auc_stability(result.folds),
    )
    return result.scores.join(F.broadcast(result.folds), "fold").selectExpr(
        "session_id", "fold", LABEL, "train_rows", SCORE_COL, "roc_auc AS fold_roc_auc"
    )
