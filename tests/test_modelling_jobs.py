"""Tests for the training jobs on realistic tables, evaluated on holdout sessions."""

import math

import numpy as np
import pytest
from pytest import approx

from cartwise.models import calibration, conversion
from cartwise.operators.features import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES
from cartwise.operators.groups import derive
from cartwise.operators.splits import split_holdout
from cartwise.plans import features_sql, modelling, uplift_sql
from cartwise.plans._inputs import read_stored_features
from cartwise.plans.profiling import feature_collinearity
from cartwise.plans.uplift import train_uplift_models
from cartwise.sources.store import TableStore
from tests.helpers import assert_same_rows, collect_by_key, fit_newton_logistic, run_sql


@pytest.fixture(scope="module")
def encoded(shop_dir):
    """Return the standardised features, train/test split and label for each valid session."""
    labels, features = (
        run_sql(shop_dir, query).to_pandas().set_index("session_id").sort_index()
        for query in (features_sql.BUILD_ML_FEATURES, features_sql.ENCODE_FEATURES)
    )
    return features.assign(target=labels.target)


def roc_auc(scores, labels):
    num_positives = labels.sum()
    u_statistic = (
        scores.rank()[labels == 1].sum() - num_positives * (num_positives + 1) / 2
    )
    return u_statistic / (num_positives * (len(labels) - num_positives))


def assert_informative_scores(scores, encoded):
    """Assert that each holdout session has one probability, determined only by its features.

    The ROC AUC must be no more than 0.05 below that of the cart flag alone.
    """
    test = encoded[encoded.split == "test"]
    assert sorted(scores.session_id) == list(test.index)
    test = test.assign(score=scores.set_index("session_id").conversion_prob)
    assert test.score.between(0, 1).all()
    assert (test.groupby(list(FEATURES)).score.nunique() == 1).all()
    assert (
        roc_auc(test.score, test.target)
        >= roc_auc(test.cart_within_window, test.target) - 0.05
    )


def test_vif_matches_regression_on_all_rows(spark, shop_dir, encoded):
    pairs = (
        feature_collinearity(spark, shop_dir)
        .toPandas()
        .set_index(["feature_a", "feature_b"])
    )
    centred = encoded[list(NUMERIC_FEATURES)].transform(
        lambda column: column - column.mean()
    )
    assert pairs.correlation.to_dict() == approx(
        centred.corr().unstack().to_dict(), nan_ok=True
    )
    for name in NUMERIC_FEATURES:
        response = centred[name]
        predictors = centred.drop(columns=name)
        tolerance = (
            response - predictors @ np.linalg.lstsq(predictors, response)[0]
        ).var() / response.var()
        expected = 1 / tolerance if tolerance >= 1e-8 else math.nan
        assert pairs.vif_a[name, name] == approx(expected, nan_ok=True)


def test_logistic_baseline_matches_newton_solver(spark, shop_dir, encoded):
    train, test = (encoded[encoded.split == split] for split in ("train", "test"))
    reference_model = fit_newton_logistic(
        train[list(FEATURES)].to_numpy(), train.target.to_numpy()
    )
    scores = collect_by_key(
        modelling.train_logistic(spark, shop_dir), "session_id", "conversion_prob"
    )
    expected = dict(
        zip(test.index, reference_model(test[list(FEATURES)].to_numpy()), strict=True)
    )
    assert scores == approx(expected, abs=1e-5)


def test_both_boosted_models_produce_informative_holdout_scores(
    spark, shop_dir, encoded
):
    scores = modelling.train_boosted_trees(spark, shop_dir).toPandas()
    assert set(scores.model_name) == {"boosted_categorical", "boosted_subsampled"}
    for _, model_scores in scores.groupby("model_name"):
        assert_informative_scores(model_scores, encoded)


def test_best_model_is_published_and_scores_identically_after_reload(
    spark, shop_dir, encoded, tmp_path
):
    output_dir = str(tmp_path)
    store = TableStore(spark, str(tmp_path))
    predictions = modelling.train_conversion_models(
        spark, shop_dir, output_dir
    ).toPandas()
    assert_informative_scores(predictions, encoded)
    aucs = collect_by_key(
        store.read("reports/model_comparison", "json"), "model_name", "roc_auc"
    )
    (best_model_name,) = set(predictions.model_name)
    assert aucs.keys() == conversion.CANDIDATE_LEARNERS.keys()
    assert (
        aucs[best_model_name]
        == max(aucs.values())
        == approx(roc_auc(predictions.conversion_prob, predictions.target))
    )
    assert store.read("exports/test_predictions_csv", "csv").count() == len(predictions)

    deciles = [
        f"D{max(1, -(-10 * rank // (len(predictions) - 1)))}"
        for rank in range(len(predictions))
    ]
    assert (
        list(predictions.sort_values(["conversion_prob", "session_id"]).score_decile)
        == deciles
    )

    rescored_df = modelling.score_with_saved_model(
        spark, shop_dir, output_dir, best_model_name
    )
    scores = collect_by_key(rescored_df, "session_id", "conversion_prob")
    assert sorted(scores) == list(encoded.index)
    assert [scores[session_id] for session_id in predictions.session_id] == list(
        predictions.conversion_prob
    )


def test_holdout_rows_do_not_leak_into_training(spark, awkward_dir):
    features_df = read_stored_features(spark, awkward_dir)
    train_df, test_df = split_holdout(features_df)
    perturbed_df = train_df.union(
        derive(test_df, target="1 - target", user_type="'alien'", hour="hour + 99")
    )

    def train_and_score(df):
        model = conversion.load_or_train(TableStore(spark), "boosted_categorical", df)
        return collect_by_key(
            conversion.score_sessions(model, features_df),
            "session_id",
            "conversion_prob",
        )

    assert train_and_score(perturbed_df) == train_and_score(features_df)


def test_importance_ranks_all_features_of_both_models(spark, awkward_dir):
    ranking = modelling.feature_importance(spark, awkward_dir).toPandas()
    assert set(ranking.model_name) == {"boosted_categorical", "forest"}
    for _, model_ranking in ranking.groupby("model_name"):
        sorted_ranking = model_ranking.sort_values(
            ["importance", "feature"], ascending=[False, True]
        )
        assert sorted(model_ranking.feature) == sorted(FEATURES)
        assert list(sorted_ranking.importance_rank) == list(range(1, 25))
        assert list(sorted_ranking.is_top) == [True] * 20 + [False] * 4
        assert model_ranking.importance.sum() == approx(1)


def test_attributions_sum_to_margin_for_every_holdout_session(spark, shop_dir, encoded):
    attributions = modelling.feature_attributions(spark, shop_dir).toPandas()
    assert len(attributions) == 24 * (encoded.split == "test").sum()
    assert attributions.base_value.nunique() == 1
    session_totals = attributions.groupby("session_id").contribution.transform("sum")
    assert np.allclose(
        attributions.base_value + session_totals, attributions.margin, rtol=0, atol=1e-9
    )
    mean_abs_contributions = (
        attributions.contribution.abs().groupby(attributions.feature).transform("mean")
    )
    assert np.allclose(mean_abs_contributions, attributions.mean_abs_contribution)


def test_logistic_attributions_match_newton_solver(spark, shop_dir, encoded):
    train, test = (encoded[encoded.split == split] for split in ("train", "test"))
    reference_model = fit_newton_logistic(
        train[list(FEATURES)].to_numpy(), train.target.to_numpy()
    )
    intercept, *unit_vector_logits = -np.log(
        1 / reference_model(np.eye(25, 24, -1)) - 1
    )
    attributions = modelling.logistic_attributions(spark, shop_dir).toPandas()
    wide = attributions.pivot(index="session_id", columns="feature").loc[test.index]
    feature_values = test[list(FEATURES)].to_numpy()
    coefficients = np.array(unit_vector_logits) - intercept
    expected = {
        "feature_value": feature_values,
        "coefficient": coefficients,
        "contribution": feature_values * coefficients,
        "base_value": intercept,
        "mean_abs_contribution": np.abs(feature_values * coefficients).mean(axis=0),
    }
    assert len(attributions) == feature_values.size
    for column, expected_values in expected.items():
        assert np.allclose(
            wide[column][list(FEATURES)], expected_values, rtol=0, atol=1e-4
        ), column
    assert np.allclose(
        wide.base_value.hour + wide.contribution.sum(axis=1),
        wide.margin.hour,
        rtol=0,
        atol=1e-9,
    )


def test_calibration_preserves_ranking_and_improves_brier_score(
    spark, shop_dir, encoded, tmp_path
):
    scores = modelling.calibrate_conversion_scores(
        spark, shop_dir, str(tmp_path)
    ).toPandas()
    train, test = (scores[scores.split == split] for split in ("train", "test"))
    assert sorted(scores.session_id) == list(encoded.index)
    assert scores.sort_values("raw_prob").calibrated_prob.is_monotonic_increasing
    assert train.calibrated_prob.mean() == approx(train.target.mean(), rel=1e-3)
    assert roc_auc(test.calibrated_prob, test.target) == approx(
        roc_auc(test.raw_prob, test.target)
    )

    store = TableStore(spark, str(tmp_path))
    brier = {
        name: ((test[name] - test.target) ** 2).mean()
        for name in ("raw_prob", "calibrated_prob")
    }
    assert brier["calibrated_prob"] < brier["raw_prob"] / 2
    assert collect_by_key(
        store.read("reports/calibration_metrics", "json"), "model_name", "brier_score"
    ) == approx(brier)
    curve = store.read("reports/calibration_curve", "json").toPandas()
    assert curve.groupby("model_name").sessions.sum().to_dict() == dict.fromkeys(
        brier, len(test)
    )
    loaded_model = conversion.load_model(store, "logistic_calibrated")
    rescored_df = calibration.with_calibrated_scores(
        loaded_model, read_stored_features(spark, shop_dir)
    )
    assert collect_by_key(rescored_df, "session_id", "calibrated_prob") == dict(
        zip(scores.session_id, scores.calibrated_prob)
    )


def test_backtest_folds_match_newton_solver_fitted_on_earlier_sessions(
    spark, shop_dir, tmp_path
):
    sessions = (
        run_sql(shop_dir, features_sql.BUILD_ML_FEATURES)
        .to_pandas()
        .set_index("session_id")
    )
    scores = (
        modelling.backtest_conversion_model(spark, shop_dir, str(tmp_path))
        .toPandas()
        .set_index("session_id")
    )
    days_before_end = (
        sessions.session_start.max() - sessions.session_start
    ) / np.timedelta64(1, "D")
    assert len(scores) == (days_before_end <= 70).sum()
    for fold, test in scores.groupby("fold"):
        train = sessions[days_before_end > 14 * (6 - fold)]
        codes = {
            name: np.searchsorted(np.unique(train[name]), sessions[name])
            for name in CATEGORICAL_FEATURES
        }
        features = sessions[list(FEATURES)].assign(**codes)
        features = (features - features.loc[train.index].mean()) / features.loc[
            train.index
        ].std(ddof=0)
        reference_model = fit_newton_logistic(
            features.loc[train.index].to_numpy(), train.target.to_numpy()
        )
        assert list(test.conversion_prob) == approx(
            reference_model(features.loc[test.index].to_numpy()), abs=1e-4
        )
        assert set(test.train_rows) == {len(train)}
        assert test.fold_roc_auc.unique() == approx(
            [roc_auc(test.conversion_prob, test.target)]
        )
    stability = (
        TableStore(spark, str(tmp_path))
        .read("reports/backtest_stability", "json")
        .first()
    )
    aucs = scores.groupby("fold").fold_roc_auc.first()
    assert (stability.mean_roc_auc, stability.stddev_roc_auc) == approx(
        (aucs.mean(), aucs.std())
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_folds_with_empty_split_are_skipped_and_reported(
    spark, request, tables, tmp_path
):
    scores_df = modelling.backtest_conversion_model(
        spark, request.getfixturevalue(tables), str(tmp_path)
    )
    skipped = collect_by_key(
        TableStore(spark, str(tmp_path)).read("reports/backtest_folds", "json"),
        "fold",
        "skipped",
    )
    assert sorted(skipped) == [1, 2, 3, 4, 5] and skipped[1]
    assert {row.fold for row in scores_df.collect()} == {
        fold for fold in skipped if not skipped[fold]
    }


def test_contacts_are_joined_to_preceding_session(spark, awkward_dir, tiny_ranges):
    expected = run_sql(awkward_dir, uplift_sql.TRIAL_CONTACTS)
    assert expected.num_rows > 0
    scored = train_uplift_models(spark, awkward_dir).toArrow()
    assert_same_rows(scored.select(expected.column_names), expected)


def test_predicted_uplift_ranks_holdout_contacts_by_observed_effect(
    spark, large_shop_dir, tmp_path
):
    scored = train_uplift_models(spark, large_shop_dir, str(tmp_path)).toPandas()
    test = scored[scored.split == "test"].sort_values(["uplift_score", "contact_id"])
    bottom_half_uplift, top_half_uplift = (
        half.groupby("treatment").outcome.mean().diff()[1]
        for half in (test.head(len(test) // 2), test.tail(len(test) // 2))
    )
    assert top_half_uplift > bottom_half_uplift
    store = TableStore(spark, str(tmp_path))
    assert store.read("exports/uplift_scores_csv", "csv").count() == len(scored)
    assert collect_by_key(
        store.read("reports/uplift_segments", "json"), "segment", "sessions"
    )["All"] == len(test)
    assert store.read("reports/qini", "json").first().uplift_rank == len(test) // 10
    profits = 85 * test.uplift_score - 2.5
    policy = store.read("reports/policy", "json").first()
    assert (policy.treated, policy.expected_profit) == (
        (profits > 0).sum(),
        approx(profits[profits > 0].sum()),
    )
