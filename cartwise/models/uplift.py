"""Uplift modelling on randomised offer trials, with one outcome model per arm."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.concurrency import run_concurrently
from cartwise.models.learners import BoostedTrees, Learner, predict
from cartwise.models.training import TrainingSet
from cartwise.operators.experiments import filter_cart_intent
from cartwise.operators.features import (
    FEATURES,
    validate_features,
    session_features,
    sessions_with_early_counts,
)
from cartwise.operators.groups import derive
from cartwise.operators.ordered import join_as_of
from cartwise.sources.scratch import checkpoint
from cartwise.sources.sizing import shuffles_over, estimate_task_count

# Uplift is the difference between two predictions, which doubles the variance, so use larger leaves.
ARM_LEARNER = BoostedTrees(
    max_trees=400, weigh_positives=False, leaf_size=3, first_trial=15
)

TRIAL_COLUMNS = ("contact_id", "treatment", "outcome", "split")


def build_trial_population(contacts: DataFrame, events: DataFrame) -> DataFrame:
    """Return distinct contacts with a known outcome that followed an abandoned cart, with session features.

    Each contact is as-of joined to the visitor's latest session. It is kept if that session is valid,
    had an add-to-cart by decision time and had no purchase. The result is eagerly checkpointed.
    """
    labelled_contacts = contacts.dropna(subset=["visitorid", "outcome"]).selectExpr(
        "contact_id",
        "treatment",
        "outcome",
        "visitorid",
        "unix_micros(contacted_at) AS time",
    )
    visitor_ids = labelled_contacts.select("visitorid").distinct()
    with shuffles_over(events.sparkSession, estimate_task_count(events)):
        sessions = checkpoint(
            sessions_with_early_counts(events).join(
                visitor_ids, "visitorid", "left_semi"
            )
        )
        starts = sessions.selectExpr(
            "visitorid", "unix_micros(session_start) AS time", "session_id"
        )
        matched = (
            join_as_of(labelled_contacts, starts, "visitorid", "time")
            .drop("visitorid", "time")
            .distinct()
        )
        abandoned = filter_cart_intent(session_features(sessions), abandoners_only=True)
        return checkpoint(matched.join(abandoned, "session_id"))


class UpliftModel(NamedTuple):
    """A T-learner with one outcome model per arm. The model is None for an arm with no training rows."""

    control: PipelineModel | None
    treated: PipelineModel | None

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        features: Sequence[str] = FEATURES,
        learner: Learner = ARM_LEARNER,
    ) -> "UpliftModel":
        """Fit ``outcome`` models for the control (``treatment`` 0) and treated (1) arms concurrently."""
        validate_features(features, also_denied=TRIAL_COLUMNS)

        def fit_arm(treatment: int) -> PipelineModel | None:
            arm = train.filter(F.col("treatment") == treatment)
            return (
                None
                if arm.isEmpty()
                else learner.fit(TrainingSet.of(arm, features, "outcome"))
            )

        return cls(
            *run_concurrently(
                train.sparkSession, partial(fit_arm, 0), partial(fit_arm, 1)
            )
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``pred_control``, ``pred_treated`` and ``uplift_score``. A missing model predicts 0."""
        for output_col, model in {
            "pred_control": self.control,
            "pred_treated": self.treated,
        }.items():
            df = (
                df.withColumn(output_col, F.lit(0.0))
                if model is None
                else predict(model, df, output_col)
            )
        return derive(df, uplift_score="pred_treated - pred_control")
