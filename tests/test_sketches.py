"""Tests that approximate aggregates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pytest import approx

from cartwise.operators import sketches
from cartwise.plans.business import approx_distinct_visitors
from cartwise.plans.business_sql import EXACT_DISTINCT_VISITORS
from cartwise.plans.evaluation import approx_score_percentiles
from tests.helpers import records, run_sql


@pytest.fixture(params=["shop_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_visitors_are_within_tolerance_for_every_period(spark, folder):
    def index_by_period(rows):
        return {
            (row["grain"], row["period_start"], row["event_type"]): row for row in rows
        }

    estimates = index_by_period(records(approx_distinct_visitors(spark, folder)))
    exact_counts = index_by_period(run_sql(folder, EXACT_DISTINCT_VISITORS).to_pylist())
    assert estimates.keys() == exact_counts.keys()
    for period, row in exact_counts.items():
        assert estimates[period]["event_count"] == row["event_count"]
        assert estimates[period]["approx_visitors"] == approx(
            row["visitors"], rel=0.05, abs=2
        )


def test_merged_daily_sketches_count_returning_visitors_once(spark):
    events = spark.range(600_000).selectExpr(
        "id % 200000 AS visitorid",
        "timestamp_seconds(id) AS event_datetime",
        "'view' AS event_type",
    )
    overall = sketches.visitors_by_period(
        sketches.daily_visitor_sketches(events)
    ).filter("grain = 'all'")
    assert overall.first().approx_visitors == approx(200_000, rel=0.03)


def test_score_percentiles_are_within_rank_error(spark, folder):
    scores_by_model = defaultdict(list)
    for row in run_sql(
        folder, "FROM score_log WHERE conversion_prob BETWEEN 0 AND 1"
    ).to_pylist():
        scores_by_model[row["model_name"]].append(row["conversion_prob"])
    estimates = approx_score_percentiles(spark, folder).orderBy("percentile").collect()
    assert len(estimates) == 21 * len(scores_by_model)

    for model, scores in scores_by_model.items():
        scores.sort()
        percentiles = [row.approx_score for row in estimates if row.model_name == model]
        assert percentiles == sorted(percentiles)
        assert (percentiles[0], percentiles[-1]) == (scores[0], scores[-1])
        for step, score in enumerate(percentiles):
            assert score in scores
            assert bisect_left(scores, score) <= (step / 20 + 0.001) * len(scores) + 1
            assert bisect_right(scores, score) >= (step / 20 - 0.001) * len(scores) - 1
