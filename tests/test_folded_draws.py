"""Tests for row-sampling learners on a synthetic table of one million sessions with many duplicate feature rows."""

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pytest import approx

from cartwise.models import draws, explain
from cartwise.models.learners import BoostedTrees, Forest, predict
from cartwise.models.training import TrainingSet
from cartwise.session import temporary_setting
from tests.helpers import collect_by_key
from tests.test_stored_inputs import event_log

INPUTS = ["clicks", "channel", "noise", "flat"]


@pytest.fixture(scope="module")
def data(spark):
    df = spark.range(1_000_000, numPartitions=4).selectExpr(
        "timestamp_seconds(id) AS session_start",
        "id % 7 AS clicks",
        "array('ads', 'mail', 'search')[int(id % 3)] AS channel",
        "id % 2 AS noise",
        "7 AS flat",
        "int(pmod(xxhash64(id), 100) < 3 + 35 * int(clicks > 3) + 20 * int(channel = 'ads')) AS target",
    )
    return TrainingSet.of(df, INPUTS)


@pytest.fixture(scope="module")
def kinds(spark):
    channel_expr = "array('ads', 'mail', 'search')[int(id % 3)] AS channel"
    return spark.range(21, numPartitions=1).selectExpr(
        "id", "id % 7 clicks", channel_expr, "0 noise", "7 flat"
    )


def fit_and_count_shuffle_records(learner, data, log_dir):
    with event_log(data.rows.sparkSession, log_dir) as events:
        model = learner.fit(data)
    write_metrics = [
        event["Task Metrics"]["Shuffle Write Metrics"]
        for event in events
        if "Task Metrics" in event
    ]
    return model, sum(task["Shuffle Records Written"] for task in write_metrics)


def predict_scores(model, df):
    return collect_by_key(predict(model, df, "p"), "id", "p")


@pytest.fixture(scope="module")
def boosted(data, tmp_path_factory):
    learner = BoostedTrees(max_trees=3, depth=2, subsample=0.8)
    return fit_and_count_shuffle_records(learner, data, tmp_path_factory.mktemp("log"))


def test_subsampled_boosting_trains_on_deduplicated_rows_and_round_trips(
    boosted, data, kinds, tmp_path
):
    model, shuffle_records = boosted
    assert shuffle_records < data.size / 100
    unsampled_model = BoostedTrees(max_trees=3, depth=2).fit(data)
    model.save(str(tmp_path / "model"))
    assert predict_scores(
        PipelineModel.load(str(tmp_path / "model")), kinds
    ) == predict_scores(model, kinds)
    assert predict_scores(model, kinds) == approx(
        predict_scores(unsampled_model, kinds), abs=0.01
    )
    assert predict_scores(model, kinds) != approx(
        predict_scores(unsampled_model, kinds), abs=1e-6
    )


def test_boosting_without_subsampling_matches_spark_scores_and_losses(data, kinds):
    stages = data.encoding.stages()
    recorded_losses = []
    examples = data.examples(stages, (1.0, 3.0), True, data.is_latest(0.15))
    estimator = GBTClassifier(weightCol="weight", maxIter=3, maxDepth=1, stepSize=0.3)

    def select_tree_count(losses):
        recorded_losses[:] = losses
        return 3 if len(losses) == 4 else None

    actual = PipelineModel(
        [*stages, draws.fit_boosted_trees(estimator, examples, select_tree_count)]
    )
    expected = PipelineModel([*stages, estimator.fit(examples)])
    assert predict_scores(actual, kinds) == approx(
        predict_scores(expected, kinds), abs=1e-9
    )
    tuning_model = estimator.fit(examples.where("NOT validation"))
    assert recorded_losses[:3] == approx(
        tuning_model.evaluateEachIteration(examples.where("validation")), abs=1e-9
    )


@pytest.mark.parametrize(
    ("share", "mean", "variance"), [(0.8, 80, 16), (None, 100, 100)]
)
def test_duplicate_rows_are_sampled_independently_and_deterministically(
    spark, share, mean, variance
):
    df = spark.range(10_000, numPartitions=2).selectExpr(
        "100L AS copies", "200D AS weight"
    )

    def sample_counts(tree_index):
        return np.array(
            df.select(draws.sample_weight(42, tree_index, share) / 2).collect()
        ).ravel()

    counts = sample_counts(0)
    assert (counts.mean(), counts.var()) == (
        approx(mean, rel=0.01),
        approx(variance, rel=0.05),
    )
    assert (counts != sample_counts(1)).any() and (
        counts[:5_000] != counts[5_000:]
    ).any()
    with temporary_setting(
        spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "999"
    ):
        assert (counts == sample_counts(0)).all()


def test_second_learner_does_not_rescan_training_data(spark, boosted, data, tmp_path):
    with event_log(spark, tmp_path) as events:
        BoostedTrees(max_trees=1, depth=1, unordered_categories=True).fit(data)
    input_metrics = [
        event["Task Metrics"]["Input Metrics"]
        for event in events
        if "Task Metrics" in event
    ]
    assert sum(task["Records Read"] for task in input_metrics) < data.size / 100


def test_forest_trains_on_deduplicated_rows_and_recovers_signal(
    spark, data, kinds, tmp_path
):
    model, shuffle_records = fit_and_count_shuffle_records(
        Forest(trees=12, depth=3), data, tmp_path
    )
    assert shuffle_records < data.size / 100
    assert len(model.stages[-1].trees) == 12
    importances = collect_by_key(
        explain.feature_importance(spark, {"forest": model}), "feature", "importance"
    )
    assert sum(importances.values()) == approx(1)
    assert (
        importances["flat"]
        == 0
        <= importances["noise"]
        < 0.05
        < importances["channel"]
        < importances["clicks"]
    )
    model.save(str(tmp_path / "model"))
    assert predict_scores(
        PipelineModel.load(str(tmp_path / "model")), kinds
    ) == predict_scores(model, kinds)


def test_attributions_weight_branches_by_sampled_rows_and_sum_to_margin(
    boosted, data, kinds
):
    model, shuffle_records = boosted
    assert shuffle_records < data.size / 100
    attributions = explain.feature_attributions(model, kinds, ["id"]).toPandas()
    margins = attributions.groupby("id").contribution.sum() + attributions.base_value[0]
    log_odds = {
        key: math.log(p / (1 - p)) for key, p in predict_scores(model, kinds).items()
    }
    assert margins.to_dict() == approx(log_odds)
    weight = f"if(label = 1, {data.negatives / data.positives}D, 1)"
    mean_margin_df = predict(model, data.rows, "p").selectExpr(
        f"sum({weight} * ln(p / (1 - p))) / sum({weight})"
    )
    assert attributions.base_value[0] == approx(mean_margin_df.first()[0], abs=0.005)
