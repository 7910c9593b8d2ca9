"""Tests for statistics and model metrics against hand-computed values, pandas and the Spark ML evaluator."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F
from pytest import approx

from cartwise.operators import (
    business,
    correlation,
    densities,
    evaluation,
    experiments,
    profiling,
    significance,
    thresholds,
)
from tests.helpers import collect_by_key


@pytest.fixture(scope="module")
def sample():
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        {"clicks": rng.geometric(0.35, 400), "noise": rng.normal(size=400), "flat": 3}
    )
    pdf["bought"] = (rng.random(400) < pdf.clicks / 12).astype(int)
    return pdf.assign(
        doubled=2 * pdf.clicks, mixed=pdf.clicks + pdf.noise + rng.normal(size=400)
    )


@pytest.fixture(scope="module")
def frame(spark, sample):
    return spark.createDataFrame(pa.Table.from_pandas(sample))


@pytest.fixture(scope="module")
def six_scores(spark):
    rows = [(0.9, 1), (0.8, 0), (0.8, 1), (0.5, 0), (0.3, 1), (0.1, 0)]
    return spark.createDataFrame(rows, "conversion_prob double, target int")


def test_describe_matches_pandas(frame, sample):
    summary = collect_by_key(
        profiling.describe(frame, ["clicks", "noise", "flat"]), "feature"
    )
    for name, row in summary.items():
        column = sample[name]
        assert list(row.values())[1:] == approx(
            [*column.describe(), column.skew(), column.kurt()]
        )


def test_quantile_bins_match_pandas(frame, sample):
    expected = sample.groupby(
        pd.qcut(sample.clicks, 10, duplicates="drop"), observed=True
    ).bought
    bins = (
        profiling.conversion_by_bins(frame, "clicks", "bought").orderBy("bin").collect()
    )
    assert [row.sessions for row in bins] == list(expected.size())
    assert [row.conv_rate for row in bins] == approx(list(expected.mean()))


def test_histogram_matches_numpy(frame, sample):
    density, edges = np.histogram(sample.noise, 20, density=True)
    bins = densities.histogram(frame, "noise", bins=20).orderBy("bin").collect()
    assert [row.density for row in bins] == approx(density)
    assert [row.hi for row in bins] == approx(edges[1:])


def test_kernel_density_matches_mean_of_gaussian_kernels(frame, sample):
    bandwidth = sample.noise.std() * 400**-0.2
    for row in densities.kernel_density(frame, "noise", points=30).collect():
        kernels = np.exp(-(((row.x - sample.noise) / bandwidth) ** 2) / 2)
        assert row.density == approx(
            kernels.mean() / bandwidth / math.sqrt(2 * math.pi), abs=1e-12
        )


def test_vif_is_null_only_for_collinear_or_constant_features(frame, sample):
    pairs = correlation.collinearity(
        frame, ["clicks", "doubled", "noise", "mixed", "flat"]
    ).collect()
    vifs = {row.feature_a: row.vif_a for row in pairs}
    expected_vifs = np.diag(np.linalg.inv(sample[["clicks", "noise", "mixed"]].corr()))
    assert [vifs["noise"], vifs["mixed"]] == approx(expected_vifs[1:])
    assert [vifs["clicks"], vifs["doubled"], vifs["flat"]] == [None] * 3


@pytest.mark.parametrize(
    ("table", "degrees", "statistic"),
    [
        ([[10, 20], [30, 40]], 1, 0.446429),
        ([[10, 0], [5, 5], [0, 10]], 2, 20.0),
        ([[4, 6]], 0, 0.0),
    ],
)
def test_chi_square_applies_yates_correction_only_to_2x2_tables(
    spark, table, degrees, statistic
):
    rows = [
        (a, b)
        for a, counts in enumerate(table)
        for b, count in enumerate(counts)
        for _ in range(count)
    ]
    result = significance.chi_square_test(
        spark.createDataFrame(rows, "x int, y int"), "x", "y"
    ).first()
    assert (result.degrees_of_freedom, result.chi_square) == (
        degrees,
        approx(statistic, abs=1e-6),
    )


def test_mann_whitney_and_ks_match_brute_force(frame, sample, tiny_ranges):
    positives, negatives = (
        sample.clicks[sample.bought == label].to_numpy() for label in (1, 0)
    )
    expected_u = (positives[:, None] > negatives).sum() + (
        positives[:, None] == negatives
    ).sum() / 2
    num_pairs = len(positives) * len(negatives)
    z = (abs(expected_u - num_pairs / 2) - 0.5) / math.sqrt(
        num_pairs / 400 * sample.clicks.rank().var()
    )
    result = significance.mann_whitney_test(
        frame, "clicks", F.expr("bought = 1")
    ).first()
    assert (result.u_statistic, result.p_value) == approx(
        (expected_u, math.erfc(z / math.sqrt(2)))
    )

    expected_ks = max(
        abs((positives <= x).mean() - (negatives <= x).mean()) for x in sample.clicks
    )
    assert significance.ks_test(
        frame, "clicks", F.expr("bought = 1")
    ).first().ks_statistic == approx(expected_ks)


def test_model_metrics_handle_tied_scores(six_scores):
    metrics = evaluation.model_metrics(six_scores, by=[]).first()
    actual = (
        metrics.roc_auc,
        metrics.avg_precision,
        metrics.ks_statistic,
        metrics.brier_score,
    )
    assert actual == approx((13 / 18, 34 / 45, 1 / 3, 0.24))


def test_roc_auc_matches_spark_evaluator(frame, tiny_ranges):
    scores = frame.selectExpr("clicks / 100 AS conversion_prob", "bought AS target")
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="conversion_prob", labelCol="target"
    )
    assert evaluation.model_metrics(scores, by=[]).first().roc_auc == approx(
        evaluator.evaluate(scores)
    )


def test_default_threshold_is_inclusive_in_confusion_matrix_and_exclusive_in_report(
    six_scores,
):
    assert (
        collect_by_key(
            thresholds.confusion_matrix(six_scores, by=[]), "setting", "ppv"
        )["default"]
        == 2 / 4
    )
    report = thresholds.classification_report(six_scores, by=[])
    assert collect_by_key(report, "label", "precision")["converted"] == 2 / 3


def test_threshold_sweep_handles_boundary_scores(spark):
    grid = [(99 + 98 * step) / 9900 for step in range(100)]
    scores = [
        score for t in grid for score in (math.nextafter(t, 0), t, math.nextafter(t, 1))
    ] + [0.0, 1.0]
    positives = spark.createDataFrame(
        [(score, 1) for score in scores], "conversion_prob double, target int"
    )
    true_positives = collect_by_key(
        thresholds.threshold_sweep(positives, by=[]), "threshold", "tp"
    )
    assert true_positives == {t: sum(score >= t for score in scores) for t in grid}


def test_ab_test_readout_matches_hand_computed_values(spark):
    exposures = spark.range(2_000).selectExpr(
        "id AS exposure_id",
        "'banner' AS experiment",
        "id AS visitorid",
        "timestamp_seconds(id) AS exposed_at",
        "'phone' AS device",
        "if(id < 1000, 'Control', 'Treatment') AS variant_name",
        "int(id < 100 OR id >= 1870) AS outcome",
    )
    row = experiments.ab_test_readout(
        experiments.experiment_units(exposures.union(exposures))
    ).first()
    actual = (row.z_score, row.p_value, row.control_low, row.control_high)
    assert actual == approx((2.102741, 0.017744, 0.082909, 0.120152), abs=1e-6)


def test_targeting_impact_computes_roi_for_top_scored_sessions(spark):
    scores = spark.range(1_000).selectExpr(
        "string(id) AS session_id",
        "1 - id / 1000 AS conversion_prob",
        "int(id % 5 = 0) AS target",
    )
    traffic = spark.createDataFrame([(300_000.0,)], "monthly_sessions double")
    row = business.targeting_impact(scores, traffic, percents=[2], by=[]).first()
    assert (row.targeted, row.extra_conversions, row.net_gain, row.roi_pct) == approx(
        (6_000, 60, 2_100, 70)
    )
