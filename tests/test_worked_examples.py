"""Test jobs against hand-calculated results on small synthetic tables."""

import math
from datetime import date

import pytest
from pytest import approx

from cartwise.jobs import JOBS
from cartwise.operators.features import (
    FEATURES,
    build_modelling_table,
    sessions_with_early_counts,
)
from cartwise.sources.store import TableStore
from tests import awkward_shop
from tests.awkward_shop import DAY
from tests.helpers import START_MS, at, make_clean_events, make_raw_event

WEEK = 7 * DAY

# Sessions a to f are in descending order of predicted uplift.
# The last five columns are engagement, treatment arm, outcome and the control and treatment predictions.
OFFERS = [
    (session_id, 1, at(0), 1.0, treatment, outcome, 0.25, 0.25 + uplift)
    for session_id, treatment, outcome, uplift in [
        ("a", 1, 1, 0.5),
        ("b", 0, 0, 0.25),
        ("c", 1, 1, 0.0625),
        ("d", 0, 1, 0.0),
        ("e", 1, 0, -0.125),
        ("f", 0, 0, -0.25),
    ]
]
PULLS = [
    (n, "c", arm, at(n), reward)
    for n, (arm, reward) in enumerate(zip("xyxyxx", [1, 1, 1, 0, 1, None]))
]


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a job on the given tables and returns its sorted rows."""

    def run_job(job_name, *columns, **tables):
        result_df = JOBS[job_name](spark, awkward_shop.write(tmp_path, tables))
        return sorted(map(tuple, result_df.select(*columns or "*").collect()), key=str)

    return run_job


def approx_rows(rows):
    return [approx(row, abs=1e-4) for row in rows]


def make_session_events(visitor_id, start_second, num_stages, item_id=None):
    """Build raw events for a session's first ``num_stages`` funnel stages, one minute apart."""
    event_types = ("view", "addtocart", "transaction")[:num_stages]
    return [
        make_raw_event(visitor_id, event_type, start_second + 60 * i, item=item_id)
        for i, event_type in enumerate(event_types)
    ]


def make_exposure(visitor_id, variant, outcome=0, second=0, device="phone"):
    return visitor_id, "test", visitor_id, at(second), variant, device, outcome


def scored(*rows):
    """Build a score log from ``(second, target, score)`` tuples."""
    return [
        (str(n), n, at(second), target, score, "m", 1, 1, 0)
        for n, (second, target, score) in enumerate(rows)
    ]


def make_property_change(item_id, property_name, value, second=-1):
    return START_MS + 1000 * second, item_id, property_name, value, at(0)


def test_qini_curve(run):
    qini_values = [1, 2, 3, 2, 5 / 6, 2]
    expected = [
        (rank + 1, qini, 0.4 * rank, 29 / 36) for rank, qini in enumerate(qini_values)
    ]
    columns = "uplift_rank", "qini", "baseline", "qini_coefficient"
    assert run("qini_curve", *columns, offer_log=OFFERS) == approx_rows(expected)


def test_treatment_policy(run):
    profits = [40, 58.75, 61.5625, 59.0625, 45.9375, 22.1875]
    expected = list(zip("abcdef", profits, [True] * 3 + [False] * 3, strict=True))
    assert (
        run(
            "treatment_policy",
            "session_id",
            "cumulative_profit",
            "treat",
            offer_log=OFFERS,
        )
        == expected
    )


def test_uplift_segments(run):
    assert run(
        "uplift_segments",
        "segment",
        "sessions",
        "avg_uplift",
        "outcome_rate",
        offer_log=OFFERS,
    ) == [
        ("All", 6, 0.4375 / 6, 0.5),
        ("High Uplift", 2, 0.375, 0.5),
        ("Moderate Uplift", 1, 0.0625, 1),
        ("No Effect", 1, 0, 1),
        ("Sleeping Dogs", 2, -0.1875, 0),
    ]


def test_treatment_effect_by_engagement(run):
    expected = [("Q1", 6, 1 / 3, 0.4375 / 6, math.sqrt(0.5), 14 / 27, False)]
    assert run("treatment_effect_by_engagement", offer_log=OFFERS) == approx_rows(
        expected
    )


def test_bandit_reports(run):
    expected_arms = [
        ("c", "x", 3, 3, 1, 0.6, 4, 1, True),
        ("c", "y", 2, 1, 0.5, 0.4, 2, 2, False),
    ]
    assert run("bandit_arm_report", bandit_log=PULLS * 2) == expected_arms
    regret_curve = run(
        "bandit_regret_curve", "pull_number", "cumulative_regret", bandit_log=PULLS * 2
    )
    assert regret_curve == [(1, 0), (2, 0.5), (3, 0.5), (4, 1), (5, 1)]


def test_sample_size_plan(run):
    columns = (
        "segment",
        "lift_pct",
        "daily_sessions",
        "n_arcsine",
        "n_pooled",
        "days_pooled",
    )
    plan = run(
        "sample_size_plan",
        *columns,
        events_raw=make_session_events(1, 0, 3) + make_session_events(2, 0, 1),
    )
    assert plan[0] == ("all", 10, 2, 1565, 1565, 1565)


def test_experiment_roi(run):
    exposures = [
        make_exposure(1, "Control"),
        make_exposure(2, "Control"),
        make_exposure(3, "Treatment", 1),
    ]
    rows = run(
        "experiment_roi",
        experiment_log=[*exposures, make_exposure(4, "Treatment", second=DAY)],
    )
    assert rows[0] == ("test", "all", 60, 0.5, 2550, 30, 2520, 8400, 30240, 0.5 / 85)


def test_experiment_funnel(run):
    events = (
        make_session_events(1, 0, 3)
        + make_session_events(1, DAY, 2)
        + make_session_events(1, 2 * DAY, 1)
        + make_session_events(1, 3 * DAY, 3)
        + make_session_events(2, 0, 3)
    )
    exposures = [
        make_exposure(1, "Control", second=DAY + 60),
        make_exposure(2, "Treatment", second=121),
    ]
    assert run("experiment_funnel", events_raw=events, experiment_log=exposures) == [
        ("test", "Control", 1, 3, 2, 1, 66.67, 50, 33.33),
        ("test", "Treatment", 1, 0, 0, 0, None, None, None),
    ]


def test_treatment_with_higher_bounce_rate_breaches_guardrails(run):
    stage_counts = [1] * 4 + [3] * 16 + [1] * 16 + [3] * 4
    tables = {
        "events_raw": [
            row
            for visitor_id, num_stages in enumerate(stage_counts)
            for row in make_session_events(visitor_id, 0, num_stages, 7)
        ],
        "experiment_log": [
            make_exposure(visitor_id, "Treatment" if visitor_id >= 20 else "Control")
            for visitor_id in range(40)
        ],
        "item_properties_raw": [make_property_change(7, "price", "10")],
    }
    p_value = approx(math.erfc(0.6 / math.sqrt(2 * 0.16 / 19) / math.sqrt(2)) / 2)
    assert run(
        "experiment_guardrails",
        "guardrail",
        "control",
        "treatment",
        "p_value",
        "breached",
        **tables,
    ) == [
        ("avg_session_minutes", 1.6, 0.4, p_value, True),
        ("bounce_rate", 0.2, 0.8, p_value, True),
        ("cart_abandonment_rate", 0, 0, None, False),
        ("order_value", 10, 10, None, False),
        ("revenue_per_session", 8, 2, p_value, True),
    ]


def test_detects_heterogeneous_treatment_effect_by_device(run):
    groups = [
        ("phone", "Control", 10),
        ("phone", "Treatment", 40),
        (None, "Control", 10),
        (None, "Treatment", 10),
    ]
    exposures = [
        make_exposure(50 * group_index + n, variant, int(n < conversions), DAY, device)
        for group_index, (device, variant, conversions) in enumerate(groups)
        for n in range(50)
    ]
    events = (
        make_session_events(50, 0, 3, 7)
        + make_session_events(50, DAY, 3, 7)
        + make_session_events(51, DAY, 1)
    )
    prices = [
        make_property_change(7, "price", "99"),
        make_property_change(7, "price", "30", DAY),
        make_property_change(7, "price", "1", 2 * DAY),
    ]
    revenue_columns = "treatment_revenue_per_session", "treatment_order_value"
    columns = "segment", "lift_points", "significant", *revenue_columns
    tables = {
        "experiment_log": exposures,
        "events_raw": events,
        "item_properties_raw": prices,
    }
    casual, _, phone, unknown = run(
        "ab_test_heterogeneity", *columns, "heterogeneity_p", **tables
    )
    p_value = approx(math.erfc(0.6 / math.sqrt(4 * 0.16 / 50) / math.sqrt(2)))
    assert phone == ("phone", approx(60), True, 15, 30, p_value)
    assert unknown == ("unknown", 0, False, None, None, p_value)
    assert casual == ("casual", None, False, 30, 30, None)


def test_roi_alert_fires_in_second_consecutive_week_below_threshold(run):
    treatment_revenue_cents = {0: 350, 1: 349, 2: 100, 4: 100}
    decisions = [
        (2 * week + arm, "o", at(week * WEEK), arm, 100)
        for week in treatment_revenue_cents
        for arm in (0, 1)
    ]
    orders = [
        (
            2 * week + arm,
            2 * week + arm,
            at(0),
            treatment_revenue_cents[week] if arm else 100,
        )
        for week in treatment_revenue_cents
        for arm in (0, 1)
    ]
    tables = {"intervention_log": decisions * 2, "credited_orders": orders * 2}
    assert run(
        "intervention_roi_monitor",
        "week_start",
        "roi_pct",
        "below_limit",
        "roi_alert",
        **tables,
    ) == [
        (date(2024, 1, 1), 150, False, False),
        (date(2024, 1, 15), -100, True, True),
        (date(2024, 1, 29), -100, True, False),
        (date(2024, 1, 8), 149, True, False),
    ]


def test_calibration_curve(run):
    score_log = scored(
        *[(0, int(n < 2), 0.25) for n in range(5)],
        *[(0, int(n < 3), 0.75) for n in range(5)],
    )
    curve = run(
        "calibration_curve",
        "mean_score",
        "sessions",
        "observed_rate",
        score_log=score_log,
    )
    assert curve == [(0.25, 5, 0.4), (0.75, 5, 0.6)]


def test_constant_scores_fall_in_single_histogram_bin(run):
    bins = run(
        "score_histograms",
        "population",
        "lo",
        "sessions",
        score_log=scored((0, 0, 0.5), (0, 1, 0.5)),
    )
    assert len(bins) == 150
    assert [(lo, sessions) for _, lo, sessions in bins if sessions] == [
        (0.5, 2),
        (0.5, 1),
        (0.5, 1),
    ]


def test_weekly_monitors(run):
    score_log = scored(
        (0, 1, 0.875), (0, 0, 0.125), (2 * WEEK, 1, 0.25), (2 * WEEK, 0, 0.5)
    )
    columns = (
        "roc_auc",
        "calibration_error",
        "drift_ks",
        "auc_alert",
        "calibration_alert",
        "drift_alert",
    )
    weekly_metrics = run("weekly_model_monitor", *columns, score_log=score_log)
    assert weekly_metrics == [
        (0, 0.625, 0.5, True, True, False),
        (1, 0.125, 0, False, False, False),
    ]
    columns = (
        "auc_change_pct",
        "calibration_change_pct",
        "auc_alert",
        "calibration_alert",
    )
    assert run("model_trend_alerts", *columns, score_log=score_log) == [
        (-100, 400, True, True),
        (None, None, False, False),
    ]


def test_daily_scoring_monitor(run):
    score_log = scored((0, 1, 0.5), (0, 1, 0.5), (DAY, 1, None), (DAY, 0, 0.5))
    score_log[0] = (*score_log[0][:-1], None)
    assert run("daily_scoring_monitor", score_log=score_log) == [
        (date(2024, 1, 1), 2, 1, 1, 0.5, False, False, True),
        (date(2024, 1, 2), 2, 0.5, 0.5, 0, True, True, False),
    ]


def test_segment_lift(run):
    events = (
        make_session_events(1, 0, 3)
        + make_session_events(2, 0, 1)
        + make_session_events(3, 0, 1)
        + make_session_events(4, 5 * DAY, 3)
    )
    rows = run(
        "segment_lift",
        "dimension",
        "segment",
        "sessions",
        "lift_pct",
        events_raw=events,
    )
    assert rows[:2] == approx_rows(
        [("Day Type", "Weekday", 3, -100 / 3), ("Day Type", "Weekend", 1, 100)]
    )


def test_abandoned_cart_value(run):
    events = (
        make_session_events(1, 0, 2, 7)
        + make_session_events(1, 200, 2, 7)
        + make_session_events(1, 400, 2, 8)
        + make_session_events(2, 200, 2, 7)
        + make_session_events(3, 0, 3, 7)
    )
    prices = [
        make_property_change(7, "price", "10"),
        make_property_change(7, "price", "12.5", 100),
    ]
    assert run(
        "abandoned_cart_value", events_raw=events, item_properties_raw=prices
    ) == [(date(2024, 1, 1), 2, 3, 1, 22.5)]


def test_every_audience_counts_conversions_after_trigger(run):
    browsing_events = [
        make_raw_event(2, "view", second) for second in (0, 1, 2)
    ] + make_session_events(2, 400, 3)
    events = (
        make_session_events(1, 0, 2)
        + make_session_events(1, WEEK, 3)
        + browsing_events
        + make_session_events(3, 0, 1)
        + make_session_events(3, 400, 3)
    )
    events += (
        make_session_events(4, 0, 2)
        + make_session_events(4, 400, 3)
        + make_session_events(5, 0, 2)
        + make_session_events(5, WEEK + 1, 3)
    )
    score_log = scored((0, 1, 0.05), (0, 0, 0.05), (0, 1, 0.5))
    assert run(
        "intervention_audiences",
        "audience",
        "sessions",
        "conv_rate",
        events_raw=events,
        score_log=score_log,
    ) == [
        ("cart_reminder", 2, 0.5),
        ("exit_discount", 1, 1),
        ("free_shipping_hint", 7, 6 / 7),
        ("live_chat", 1, 1),
        ("recommendations", 1, 1),
        ("urgency_notice", 2, 0.5),
    ]


def test_category_funnel_counts_only_stages_within_category(run):
    events = (
        make_session_events(1, 0, 3, 7)
        + make_session_events(2, 0, 1, 7)
        + make_session_events(2, 9, 2, 8)
        + [make_raw_event(2, "transaction", 99, item=7)]
    )
    categories = [
        make_property_change(7, "categoryid", "70"),
        make_property_change(8, "categoryid", "80"),
    ]
    assert run(
        "stratified_funnels", events_raw=events, item_properties_raw=categories
    ) == [
        ("category", "70", 2, 1, 1, 50, 100, 50),
        ("category", "80", 1, 1, 0, 100, 0, 0),
        ("part_of_day", "night", 2, 2, 2, 100, 100, 100),
        ("user_type", "new", 2, 2, 2, 100, 100, 100),
    ]


@pytest.mark.parametrize("with_future", [False, True])
def test_item_and_recency_features_do_not_leak_future_data(run, with_future):
    events = [
        make_raw_event(1, "transaction", 0),
        make_raw_event(1, "view", 100, item=8),
        *make_session_events(2, 0, 1, 8),
    ]
    events += [
        *make_session_events(1, DAY, 2, 7),
        make_raw_event(1, "view", DAY + 300, item=8),
        *make_session_events(3, DAY, 1, 8),
    ]
    property_changes = [
        make_property_change(item_id, name, str(10 * item_id))
        for item_id in (7, 8, 9)
        for name in ("categoryid", "price")
    ]
    if with_future:
        events += [
            make_raw_event(1, "transaction", DAY + 90, item=9),
            *make_session_events(1, DAY + 301, 3, 9),
            *make_session_events(4, WEEK, 3, 8),
        ]
        property_changes += [
            make_property_change(7, "price", "1", DAY + 61),
            make_property_change(8, "categoryid", "70", DAY + 301),
        ]
    category_tree = [(5, None, at(0)), (70, 5, at(0))]
    rows = run(
        "build_item_recency_features",
        events_raw=events,
        item_properties_raw=property_changes,
        category_tree_raw=category_tree,
    )
    assert rows[0] == (
        "1_2",
        with_future,
        2,
        2,
        70,
        5,
        approx(220 / 3),
        2,
        DAY - 100,
        DAY,
    )


def test_rejects_full_session_columns_as_features(spark):
    sessions_df = sessions_with_early_counts(make_clean_events(spark, []))
    for column in set(sessions_df.columns) - {*FEATURES, "session_seq"}:
        with pytest.raises(ValueError, match=f"cannot be features: {column}"):
            build_modelling_table(sessions_df, [column])


SHOP_TABLES = {
    "events_raw": make_session_events(1, 0, 3)
    + make_session_events(1, DAY, 2)
    + make_session_events(2, 0, 1)
    + make_session_events(3, 0, 2)[1:]
    + make_session_events(None, 0, 1),
    "item_properties_raw": [
        make_property_change(7, "price", None),
        make_property_change(8, "title", "x" * 1001),
        make_property_change(None, "price", "1"),
    ],
    "category_tree_raw": [
        (1, None, at(0)),
        (2, 1, at(0)),
        (3, 2, at(0)),
        (4, 99, at(0)),
    ],
    "score_log": scored((0, 1, 0.5)),
}
EXPECTED_REPORTS = {
    "clean_events": {"events_by_type": {"event_type": "view", "row_count": 3}},
    "build_sessions": {
        "session_overview": {
            "total_sessions": 4,
            "avg_session_minutes": 0.75,
            "conversion_pct": 25,
        }
    },
    "build_session_funnels": {
        "funnel_rates": {"valid_sessions": 3, "view_to_cart_pct_valid": 66.67}
    },
    "session_anomalies": {
        "anomaly_counts": {"purchase_without_view": 0, "very_long": 0}
    },
    "build_category_tree": {
        "tree_shape": {"total_categories": 3, "root_categories": 1, "max_depth": 2}
    },
    "build_item_features": {
        "property_cleaning": {
            "raw_rows": 3,
            "dropped_rows": 1,
            "missing_values": 1,
            "long_values": 1,
        },
        "item_completeness": {"column_name": "title", "null_count": 1},
    },
    "export_session_extracts": {
        "session_nulls": {"column_name": "first_transaction_time", "null_count": 3},
        "repeated_sessions": {"table_name": "sessions", "duplicate_rows": 0},
    },
    "business_impact_report": {"traffic": {"row_count": 3, "monthly_sessions": 45}},
}


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_job_reports_expected_metrics(spark, tmp_path, name):
    JOBS[name](spark, awkward_shop.write(tmp_path / "in", SHOP_TABLES), str(tmp_path))
    for report_name, expected_metrics in EXPECTED_REPORTS[name].items():
        rows = (
            TableStore(spark, str(tmp_path))
            .read(f"reports/{report_name}", "json")
            .select(*expected_metrics)
            .collect()
        )
        assert expected_metrics in [row.asDict() for row in rows]
