"""Tests for the learners against brute-force implementations, using synthetic sessions with a known signal."""

import math
from dataclasses import replace
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pytest import approx

from cartwise.models import calibration, conversion, explain
from cartwise.models.encoding import Encoding
from cartwise.models.learners import BoostedTrees, Forest, Logistic, predict
from cartwise.models.shapley import expected_margin
from cartwise.models.training import TrainingSet
from cartwise.models.uplift import ARM_LEARNER, UpliftModel
from cartwise.operators.groups import derive, summarise
from cartwise.sources.scratch import checkpoint
from cartwise.sources.store import TableStore
from tests.helpers import at, collect_by_key, fit_newton_logistic

INPUTS = ["clicks", "doubled", "channel", "noise", "flat"]


@pytest.fixture(scope="module")
def table():
    rng, num_rows = np.random.default_rng(3), 3_000
    pdf = pd.DataFrame(
        {
            "id": range(num_rows),
            "session_start": [at(900 * i) for i in range(num_rows)],
            "clicks": rng.integers(0, 6, num_rows),
            "channel": rng.choice(["ads", "mail", "search"], num_rows),
            "noise": rng.integers(0, 3, num_rows),
            "flat": 7,
            "treatment": rng.integers(0, 2, num_rows),
        }
    )
    conversion_prob = 0.03 + 0.35 * (pdf.clicks > 3) + 0.35 * (pdf.channel == "mail")
    treatment_effect = np.where(pdf.clicks > 2, 0.3, -0.2)
    return pdf.assign(
        doubled=2.0 * pdf.clicks,
        target=(rng.random(num_rows) < conversion_prob).astype(int),
        outcome=(rng.random(num_rows) < 0.3 + pdf.treatment * treatment_effect).astype(
            int
        ),
    )


@pytest.fixture(scope="module")
def sessions(spark, table):
    return checkpoint(spark.createDataFrame(pa.Table.from_pandas(table)))


@pytest.fixture(scope="module")
def store(spark):
    return TableStore(spark)


@pytest.fixture(scope="module")
def models(sessions, store):
    learners = {
        "logistic": Logistic(),
        "ordinal": BoostedTrees(max_trees=4, depth=4, subsample=0.8),
        "stump": BoostedTrees(max_trees=1, depth=2, unordered_categories=True),
        "forest": Forest(trees=20, depth=3),
    }
    return conversion.fit_models(sessions, learners, store, INPUTS)


def predict_scores(model, df):
    return [row.p for row in predict(model, df, "p").orderBy("id").collect()]


def test_encoding_is_fitted_on_training_rows_only(spark):
    schema = "id int, channel string, clicks int, flat int"
    train_df = spark.createDataFrame([(1, "mail", 4, 7), (2, "ads", None, 7)], schema)
    full_df = train_df.union(
        spark.createDataFrame([(3, "app", 10, 9), (4, None, 2, 7)], schema)
    )
    encoding = Encoding.fit(train_df, ["channel", "clicks", "flat"]).standardised(
        train_df
    )
    encoded = sorted(encoding.apply(full_df).collect())
    assert encoded == [(1, 1, 1, 0), (2, -1, -1, 0), (3, 3, 4, 2), (4, 3, 0, 0)]


def test_encoding_rejects_high_cardinality_string_feature(spark):
    with pytest.raises(ValueError, match="too many to encode"):
        Encoding.fit(spark.range(2_000).selectExpr("string(id) AS page"), ["page"])


def test_logistic_regression_converges_with_redundant_features(models, sessions, table):
    features = (
        table[INPUTS]
        .assign(channel=table.channel.astype("category").cat.codes)
        .astype(float)
    )
    standardised = (
        (features - features.mean()) / features.std(ddof=0).replace(0, 1)
    ).to_numpy()
    expected = fit_newton_logistic(standardised, table.target.to_numpy())(standardised)
    assert predict_scores(models["logistic"], sessions) == approx(expected, abs=1e-5)


def test_logistic_regression_converges_with_nearly_collinear_features(sessions, table):
    sample_pdf = table.head(200)
    sample_df = sessions.where("id < 200")
    features = np.c_[sample_pdf.clicks, sample_pdf.clicks + sample_pdf.noise / 10_000]
    standardised = (features - features.mean(axis=0)) / features.std(axis=0)
    expected = fit_newton_logistic(standardised, sample_pdf.target.to_numpy())(
        standardised
    )
    sample_df = derive(sample_df, twin="clicks + noise / 10000")
    model = Logistic(max_iterations=30).fit(
        TrainingSet.of(sample_df, ["clicks", "twin"])
    )
    assert predict_scores(model, sample_df) == approx(expected, abs=1e-5)


def test_unordered_categories_isolate_middle_category_in_one_split(models, sessions):
    scores_df = (
        predict(models["stump"], sessions.where("clicks = 0"), "p")
        .select("channel", "p")
        .distinct()
    )
    score_by_channel = collect_by_key(scores_df, "channel", "p")
    assert (
        score_by_channel["ads"] == score_by_channel["search"] < score_by_channel["mail"]
    )


@pytest.mark.parametrize("name", ["logistic", "ordinal", "stump"])
def test_reloaded_model_scores_unseen_and_null_values_identically(
    models, store, sessions, name
):
    edge_case_df = derive(
        sessions,
        channel="if(id < 99, 'unseen', nullif(channel, 'ads'))",
        noise="nullif(noise, 0)",
    )
    original_scores = predict_scores(models[name], edge_case_df)
    assert (
        predict_scores(conversion.load_model(store, name), edge_case_df)
        == original_scores
    )
    assert 0 < min(original_scores) < max(original_scores) < 1


def test_scoring_reports_missing_feature(models, sessions):
    with pytest.raises(ValueError, match="lacks required columns: clicks"):
        conversion.score_sessions(models["logistic"], sessions.drop("clicks"))


def test_training_does_not_depend_on_row_order(models, sessions):
    shuffled = TrainingSet.of(
        sessions.orderBy("noise", F.desc("id")).repartition(5), INPUTS
    )
    retrained = BoostedTrees(max_trees=4, depth=4, subsample=0.8).fit(shuffled)
    assert predict_scores(retrained, sessions) == approx(
        predict_scores(models["ordinal"], sessions), abs=1e-12
    )


@pytest.mark.parametrize("seconds_apart", [900, 1, 0])
def test_validation_split_uses_latest_rows_for_any_time_span(sessions, seconds_apart):
    data = TrainingSet.of(
        derive(sessions, session_start=f"timestamp_seconds(id * {seconds_apart})"),
        INPUTS,
    )
    group_cols = [data.is_latest(0.15).alias("validation")]
    split_stats_df = summarise(
        data.rows, group_cols, rows="count(*)", first="min(moment)", last="max(moment)"
    )
    train, validation = split_stats_df.orderBy("validation").collect()
    assert train.last < validation.first
    assert (train.rows + validation.rows, validation.rows) == (
        3_000,
        approx(450, abs=2),
    )


def test_boosting_stops_early_on_noise(sessions):
    data = TrainingSet.of(derive(sessions, target="treatment"), INPUTS)
    assert BoostedTrees(max_trees=600, patience=2).fit(data).stages[-1].getNumTrees < 10


def test_boosting_does_not_stop_prematurely_on_single_day_data(sessions):
    single_day_df = derive(sessions, session_start="timestamp_seconds(id)")
    assert (
        BoostedTrees(max_trees=15, depth=1)
        .fit(TrainingSet.of(single_day_df, INPUTS))
        .stages[-1]
        .getNumTrees
        == 15
    )


@pytest.mark.parametrize(
    ("losses", "count"),
    [
        ([9, 8, 8, 8.1, 7], None),
        ([9, 8, 8, 8.1, 7, 7.2, 7.1, 7, 1], 5),
        ([9, 8, 7.999, 7.998, 7.997], 5),
        ([9, 8, 7, 6, 5, 4, 3, 2, 1, 1.1], 9),
    ],
)
def test_early_stopping_tolerates_short_loss_plateaus(losses, count):
    assert BoostedTrees(max_trees=10, patience=3).best_count(losses) == count


def test_subsampling_treats_duplicate_rows_independently(sessions):
    model = BoostedTrees(max_trees=1, subsample=0.5).fit(
        TrainingSet.of(sessions, ["flat"])
    )
    assert predict_scores(model, sessions.limit(1)) == approx([0.5], abs=0.05)


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_training_predicts_that_class(spark, sessions, label):
    fitted = conversion.fit_models(
        sessions.where(f"target = {label}"), conversion.CANDIDATE_LEARNERS, None, INPUTS
    )
    for model in fitted.values():
        assert set(predict_scores(model, sessions)) == {label}
    assert {
        row.importance for row in explain.feature_importance(spark, fitted).collect()
    } == {0}
    tree_attributions = explain.feature_attributions(
        fitted["boosted_subsampled"], sessions.where("id < 3"), ["id"]
    )
    linear_attributions = explain.linear_attributions(
        fitted["logistic"], sessions.where("id < 3"), ["id"]
    )
    clipped_logit = (1 - 2 * label) * math.log(1e-15)
    for rows in (tree_attributions.collect(), linear_attributions.collect()):
        assert {(row.contribution, row.margin, row.base_value) for row in rows} == {
            (0, clipped_logit, clipped_logit)
        }
    calibrated_df = calibration.with_calibrated_scores(
        calibration.calibrate(fitted["logistic"], sessions), sessions
    )
    assert calibrated_df.select("raw_prob", "calibrated_prob").distinct().collect() == [
        (label, label)
    ]


def test_constant_features_predict_equal_class_probabilities(sessions):
    assert predict_scores(
        Logistic().fit(TrainingSet.of(sessions, ["flat"])), sessions
    ) == approx([0.5] * 3_000)


def test_feature_importance_recovers_known_signal(spark, models):
    tree_models = {name: models[name] for name in ("ordinal", "forest")}
    ranking = explain.feature_importance(spark, tree_models, top=3).toPandas()
    for _, model_ranking in ranking.groupby("model_name"):
        assert model_ranking.importance.sum() == approx(1)
        assert sorted(model_ranking.importance_rank) == [1, 2, 3, 4, 5]
        importances = model_ranking.set_index("feature").importance
        assert (
            importances["flat"]
            == 0
            <= importances["noise"]
            < 0.05
            < importances["channel"]
        )


def test_attributions_match_brute_force_shapley_values(spark, models, sessions):
    model = models["ordinal"]
    sample_df = sessions.where("id < 12")
    leaves = explain.extract_gbt_leaves(spark, model.stages[-1])

    def margin(features, coalition):
        def branch_weight(feature, condition):
            is_satisfied = condition.above < features[feature] <= condition.at_most
            return is_satisfied if feature in coalition else condition.share

        return sum(
            leaf.value * math.prod(branch_weight(*c) for c in leaf.conditions.items())
            for leaf in leaves
        )

    def shapley_value(features, feature):
        others = set(range(len(INPUTS))) - {feature}
        return sum(
            (margin(features, {*coalition, feature}) - margin(features, coalition))
            / math.comb(len(others), size)
            for size in range(len(INPUTS))
            for coalition in combinations(others, size)
        ) / len(INPUTS)

    scored = {row.id: row for row in model.transform(sample_df).collect()}
    attributions = explain.feature_attributions(model, sample_df, ["id"]).collect()
    assert len(attributions) == 12 * len(INPUTS)
    for attribution in attributions:
        features, (negative_prob, positive_prob) = (
            scored[attribution.id].features,
            scored[attribution.id].probability,
        )
        assert attribution.contribution == approx(
            shapley_value(features, INPUTS.index(attribution.feature)), abs=1e-9
        )
        assert attribution.margin == approx(margin(features, range(len(INPUTS))))
        assert attribution.margin == approx(math.log(positive_prob / negative_prob))
        assert attribution.base_value == approx(margin(features, ()))


def test_base_value_is_weighted_mean_margin_of_training_rows(spark, sessions):
    data = TrainingSet.of(sessions, INPUTS)
    model = BoostedTrees(max_trees=2, depth=3).fit(data)
    predictions = model.transform(data.rows).collect()
    weights = [
        data.negatives / data.positives if row.label else 1 for row in predictions
    ]
    mean_margin = np.average(
        [2 * row.rawPrediction[1] for row in predictions], weights=weights
    )
    assert expected_margin(
        explain.extract_gbt_leaves(spark, model.stages[-1])
    ) == approx(mean_margin)


@pytest.mark.parametrize("name", ["logistic", "stump", "forest"])
def test_attributions_reject_unsupported_models(models, sessions, name):
    with pytest.raises(ValueError, match="Attributions need"):
        explain.feature_attributions(models[name], sessions, ["id"])


def test_uplift_recovers_known_treatment_effect(sessions):
    scored_df = UpliftModel.fit(sessions.where("id % 3 > 0"), INPUTS).score(
        sessions.where("id % 3 = 0")
    )
    mean_uplift_df = summarise(
        scored_df, [F.expr("clicks > 2 AS keen")], uplift="avg(uplift_score)"
    )
    assert collect_by_key(mean_uplift_df, "keen", "uplift") == approx(
        {True: 0.3, False: -0.2}, abs=0.1
    )


def test_arm_model_training_includes_latest_rows(sessions):
    arm_df = derive(
        sessions,
        treatment=1,
        flat="int(id >= 2700)",
        outcome="if(id >= 2700, 1, outcome)",
    )
    model = UpliftModel.fit(arm_df, ["flat"], replace(ARM_LEARNER, max_trees=2))
    probs = collect_by_key(
        model.score(arm_df).select("flat", "pred_treated").distinct(),
        "flat",
        "pred_treated",
    )
    assert probs[0] < 0.4 and probs[1] > 0.8


def test_empty_arm_predicts_zero_and_single_class_arm_predicts_its_class(sessions):
    model = UpliftModel.fit(sessions.where("treatment = 1 AND outcome = 1"), INPUTS)
    assert model.score(sessions).select(
        "pred_control", "pred_treated"
    ).distinct().collect() == [(0, 1)]


def test_uplift_model_rejects_treatment_as_feature(sessions):
    with pytest.raises(ValueError, match="cannot be features: treatment"):
        UpliftModel.fit(sessions, ["clicks", "treatment"])
