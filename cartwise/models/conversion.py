"""Train, persist and apply session conversion models."""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.concurrency import run_concurrently
from cartwise.models.learners import BoostedTrees, Learner, Logistic, predict
from cartwise.models.training import TrainingSet
from cartwise.operators.evaluation import compare_models
from cartwise.operators.features import FEATURES, KEYS, LABEL
from cartwise.operators.groups import union_by_name
from cartwise.operators.scores import SCORE_COL, with_risk, with_score_deciles
from cartwise.operators.splits import split_holdout
from cartwise.sources.scratch import checkpoint
from cartwise.sources.store import TableStore

CANDIDATE_LEARNERS = {
    "logistic": Logistic(),
    "boosted_categorical": BoostedTrees(max_trees=600, unordered_categories=True),
    "boosted_subsampled": BoostedTrees(max_trees=1_200, subsample=0.8),
}


def get_candidate_learners(*names: str) -> dict[str, Learner]:
    """Look up candidate learners by name."""
    unknown = [name for name in names if name not in CANDIDATE_LEARNERS]
    if unknown:
        raise ValueError(
            f"Unknown model {', '.join(unknown)}; the candidates are {', '.join(CANDIDATE_LEARNERS)}"
        )
    return {name: CANDIDATE_LEARNERS[name] for name in names}


def fit_models(
    train_df: DataFrame,
    learners: Mapping[str, Learner],
    store: TableStore | None = None,
    features: Sequence[str] = FEATURES,
) -> dict[str, PipelineModel]:
    """Fit the learners concurrently on the same data, saving each model by name if ``store`` is given."""
    training_set = TrainingSet.of(train_df, features)

    def fit_model(name: str) -> PipelineModel:
        model = learners[name].fit(training_set)
        if store is not None:
            with store.publishing(f"models/{name}") as location:
                model.save(location)
        return model

    models = run_concurrently(
        train_df.sparkSession, *[partial(fit_model, name) for name in learners]
    )
    return dict(zip(learners, models, strict=True))


def load_model(store: TableStore, name: str) -> PipelineModel:
    """Load the latest model saved under ``name``."""
    return PipelineModel.load(store.location(f"models/{name}"))


def load_or_train(store: TableStore, name: str, features: DataFrame) -> PipelineModel:
    """Load a saved model, first fitting the named candidate on the training split if none exists."""
    if not store.has(f"models/{name}"):
        fit_models(split_holdout(features).train, get_candidate_learners(name), store)
    return load_model(store, name)


def score_sessions(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add ``conversion_prob`` and ``risk_score`` to a batch or streaming DataFrame of features."""
    return with_risk(predict(model, features, SCORE_COL))


def score_with_models(
    models: Mapping[str, PipelineModel], features: DataFrame
) -> DataFrame:
    """Return one scored row per model and session, in the schema the evaluation operators expect."""
    return union_by_name(
        predict(model, features, SCORE_COL).select(
            *KEYS, LABEL, F.lit(name).alias("model_name"), SCORE_COL
        )
        for name, model in models.items()
    )


class ModelComparison(NamedTuple):
    """Holdout scores and evaluation metrics for each model."""

    scores: DataFrame
    metrics: DataFrame


def train_and_evaluate(
    store: TableStore, features: DataFrame, learners: Mapping[str, Learner]
) -> ModelComparison:
    """Fit models on the training split and save them, then score the holdout and report their metrics."""
    train_df, test_df = split_holdout(features)
    scores_df = checkpoint(
        score_with_models(fit_models(train_df, learners, store), test_df)
    )
    metrics_df = compare_models(scores_df)
    store.report(model_comparison=metrics_df)
    return ModelComparison(scores_df, metrics_df)


def best_model_predictions(
    store: TableStore,
    features: DataFrame,
    learners: Mapping[str, Learner] = CANDIDATE_LEARNERS,
) -> DataFrame:
    """Train the learners and return holdout scores and deciles for the model with the highest ROC-AUC.

    Ties are broken alphabetically by model name, including when a single-class holdout prevents ranking.
    """
    scores_df, metrics_df = train_and_evaluate(store, features, learners)
    best_model_name = (
        metrics_df.orderBy(F.desc("is_best"), "model_name").first().model_name
    )
    best_scores_df = with_risk(scores_df.filter(F.col("model_name") == best_model_name))
    return with_score_deciles(best_scores_df).drop("score_rank")
