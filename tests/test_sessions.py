"""Tests for sessions, funnels and features, using small event logs and a pure-Python reference implementation."""

import math
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from cartwise.operators.events import STAGES
from cartwise.operators.features import (
    feature_table,
    label_sessions,
    build_modelling_table,
    sessions_with_early_counts,
    with_activity_features,
    with_calendar_features,
)
from cartwise.operators.funnels import funnel_table, kpi_lock
from cartwise.operators.sessions import extend_sessions, session_table, sessionize
from cartwise.operators.spans import build_activity_spans
from tests.helpers import at, collect_by_key, make_clean_events, records

VISITS = {
    1: [
        ("view", 0),
        ("addtocart", 60),
        ("transaction", 120),
        ("view", 1920),
        ("view", 3721),
    ],
    2: [("transaction", 0)],
    3: [("view", 0), ("transaction", 10)],
    4: [("view", 0), ("transaction", 10), ("addtocart", 20)],
    5: [("addtocart", 0)],
    6: [("addtocart", 0), ("view", 10), ("transaction", 20)],
    7: [("VIEW", 0), ("addtocart", 300), ("view", 301)],
    8: [("addtocart", 0.6), ("view", 1.4)],
    9: [("signup", 0), (" view", 0)],
    None: [("view", 0)],
}

# With a 10-second session timeout, the generated logs cover every gap, slot and window boundary.
GAP, WINDOW = 10, 4
event_log_strategy = st.lists(
    st.tuples(
        st.sampled_from([1, 1, 1, 2, 3]),
        st.sampled_from(["view", *STAGES]),
        st.integers(0, 150),
    ),
    min_size=25,
    max_size=70,
)


def walk(log):
    """Sessionize the log in pure Python and return ``(second, event)`` pairs keyed by session ID."""
    sessions = {}
    for visitor in {row[0] for row in log}:
        session_number, prev_second = 0, -math.inf
        for second, event in sorted(
            (second, event)
            for visitor_id, event, second in log
            if visitor_id == visitor
        ):
            session_number += second - prev_second > GAP
            sessions.setdefault(f"{visitor}_{session_number}", []).append(
                (second, event)
            )
            prev_second = second
    return sessions


@pytest.fixture(scope="module")
def visits(spark):
    return make_clean_events(
        spark,
        [(visitor, *event) for visitor, events in VISITS.items() for event in events],
    )


def test_session_splits_only_when_gap_exceeds_timeout(visits):
    sessions = collect_by_key(session_table(visits), "session_id")
    assert (
        sessions["1_1"]["total_events"],
        sessions["1_1"]["session_duration_seconds"],
    ) == (4, 1920)
    assert sessions["1_2"]["total_events"] == 1
    assert sessions["8_1"]["session_duration_seconds"] == 0


def test_invalid_funnel_reports_first_violated_rule(visits):
    assert collect_by_key(funnel_table(visits), "session_id", "invalid_reason") == {
        **dict.fromkeys(["1_1", "1_2", "7_1", "8_1"]),
        "2_1": "TXN_WITHOUT_VIEW",
        "3_1": "TXN_WITHOUT_ADDTOCART",
        "4_1": "TXN_BEFORE_ADDTOCART",
        "5_1": "ADDTOCART_WITHOUT_VIEW",
        "6_1": "ADDTOCART_BEFORE_VIEW",
    }


def test_rates_count_valid_sessions_only(visits):
    assert kpi_lock(funnel_table(visits)).first() == (9, 4, 25.0, 75.0, 33.33)


def test_features_have_no_leakage_from_purchases_or_other_visitors(visits):
    columns = (
        "target",
        "events_so_far",
        "addtocarts_so_far",
        "user_past_conversions",
        "user_type",
    )
    rows = collect_by_key(feature_table(visits), "session_id")
    assert {
        key: tuple(row[column] for column in columns) for key, row in rows.items()
    } == {
        "1_1": (1, 2, 1, 0, "new"),
        "1_2": (0, 1, 0, 1, "casual"),
        "7_1": (0, 2, 1, 0, "new"),
        "8_1": (0, 2, 1, 0, "new"),
    }


def test_activity_features_count_purchases_when_enabled(visits):
    leaky_df = with_activity_features(
        sessions_with_early_counts(visits), count_purchases=True
    )
    assert collect_by_key(leaky_df, "session_id", "events_so_far")["1_1"] == 3


def test_purchases_and_post_decision_events_change_only_the_label(spark):
    base = [(1, "view", 1700), (1, "addtocart", 1790), (1, "view", 2000)]
    extra = [
        (1, "transaction", 1795),
        (1, "view", 2001),
        (1, "addtocart", 2500),
        (1, "view", 90_000),
    ]
    before, after = (
        collect_by_key(feature_table(make_clean_events(spark, log)), "session_id")[
            "1_1"
        ]
        for log in (base, base + extra)
    )
    assert before["target"] == 0
    assert after == {**before, "target": 1}


@pytest.mark.parametrize(
    "features", [[], ["hour", "has_transaction"], ["Target"], ["visitorid"], ["absent"]]
)
def test_invalid_feature_lists_are_rejected(visits, features):
    with pytest.raises(
        ValueError, match="empty|cannot be features|lacks required columns: absent"
    ):
        build_modelling_table(
            with_calendar_features(label_sessions(funnel_table(visits))), features
        )


def test_modelling_table_rejects_null_session_start(spark):
    schema = "session_id string, visitorid long, session_start timestamp, target int, hour int"
    with pytest.raises(SparkRuntimeException, match="has no session_start"):
        build_modelling_table(
            spark.createDataFrame([("1_1", 1, None, 0, 5)], schema), ["hour"]
        ).collect()


def test_feature_window_cannot_exceed_session_timeout(visits):
    with pytest.raises(ValueError, match="between 0 and the idle limit"):
        feature_table(visits, gap_s=60, window_s=61)


@given(event_log_strategy)
def test_sessionize_assigns_session_id_and_event_order(spark, tiny_ranges, log):
    events = make_clean_events(spark, log).withColumn(
        "event_id", F.monotonically_increasing_id()
    )
    sessionized = records(sessionize(events, GAP, tie_break="event_id"))
    columns = ("session_id", "event_order_in_session", "event_datetime", "event_type")
    assert sorted(
        tuple(row[column] for column in columns) for row in sessionized
    ) == sorted(
        (key, position, at(second), event)
        for key, session in walk(log).items()
        for position, (second, event) in enumerate(session, start=1)
    )


@given(event_log_strategy)
def test_early_counts_span_slot_boundaries(spark, log):
    def get_expected_counts(session):
        counts = Counter(
            event for second, event in session if second <= session[0][0] + WINDOW
        )
        return [len(session), *(counts[stage] for stage in STAGES)]

    columns = [
        "total_events",
        "views_so_far",
        "addtocarts_so_far",
        "transactions_so_far",
    ]
    rows = collect_by_key(
        sessions_with_early_counts(make_clean_events(spark, log), GAP, WINDOW),
        "session_id",
    )
    actual = {key: [row[column] for column in columns] for key, row in rows.items()}
    assert actual == {
        key: get_expected_counts(session) for key, session in walk(log).items()
    }


@given(event_log_strategy, st.integers(0, 25))
def test_incremental_merge_matches_full_recompute(spark, log, split_index):
    existing_df = session_table(make_clean_events(spark, log[:split_index]), GAP)
    merged = collect_by_key(
        extend_sessions(existing_df, make_clean_events(spark, log[split_index:]), GAP),
        "session_id",
    )
    actual = {
        key: (s["session_start"], s["session_end"], s["total_events"])
        for key, s in merged.items()
    }
    assert actual == {
        key: (at(s[0][0]), at(s[-1][0]), len(s)) for key, s in walk(log).items()
    }


def test_bot_traffic_is_aggregated_to_one_span_per_slot(spark):
    bot_events = spark.range(500_000).selectExpr(
        "7L AS visitorid",
        "timestamp_seconds(id % 86400) AS event_datetime",
        "'view' AS event_type",
    )
    assert build_activity_spans(bot_events, 1800).count() == 48
    assert collect_by_key(session_table(bot_events), "session_id", "views") == {
        "7_1": 500_000
    }
