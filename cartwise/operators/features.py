"""Session features available at *decision time*, a fixed interval after the session starts.

To prevent target leakage, features must not use later events or the session's own purchases.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.arithmetic import band
from cartwise.functions.utc import SATURDAY, add_seconds, utc_date, utc_hour
from cartwise.operators.funnels import (
    DECISION_WINDOW_SECONDS,
    filter_valid_sessions,
    with_validity,
)
from cartwise.operators.groups import derive
from cartwise.operators.sessions import SESSION_TIMEOUT_SECONDS
from cartwise.operators.spans import (
    merge_spans,
    spans_with_early_counts,
    encode_stage_indicators,
    count_stages_per_second,
)
from cartwise.sources.sizing import repartition_for_tasks, estimate_task_count
from cartwise.sources.tables import require_columns

KEYS = ("session_id", "visitorid", "session_start")
LABEL = "target"

# Allow-list: the only columns that may be used as model inputs.
ACTIVITY_FEATURES = (
    "events_so_far",
    "views_so_far",
    "addtocarts_so_far",
    "event_density",
    "view_ratio",
    "cart_ratio",
    "engagement_score",
    "is_bounce",
    "funnel_depth_prefix",
    "reached_cart_prefix",
    "cart_within_window",
)
CALENDAR_FEATURES = (
    "hour",
    "day_of_week",
    "day_of_month",
    "week_of_year",
    "month",
    "is_weekend",
    "is_business_hours",
    "part_of_day",
)
HISTORY_FEATURES = (
    "user_session_count",
    "user_past_conversions",
    "user_conversion_rate_past",
    "user_type",
    "is_first_session",
)
FEATURES = (*ACTIVITY_FEATURES, *CALENDAR_FEATURES, *HISTORY_FEATURES)

CATEGORICAL_FEATURES = ("part_of_day", "user_type")
NUMERIC_FEATURES = tuple(name for name in FEATURES if name not in CATEGORICAL_FEATURES)
CONTINUOUS_FEATURES = (
    "events_so_far",
    "views_so_far",
    "addtocarts_so_far",
    "event_density",
    "engagement_score",
    "user_session_count",
    "user_past_conversions",
    "user_conversion_rate_past",
)

# Deny-list: columns that leak the session outcome.
OUTCOME_COLUMNS = (
    "has_view",
    "has_addtocart",
    "has_transaction",
    "total_events",
    "views",
    "addtocarts",
    "transactions",
    "transactions_so_far",
    "revenue",
    "first_view_time",
    "first_addtocart_time",
    "first_transaction_time",
    "last_transaction_time",
    "view_to_cart_seconds",
    "cart_to_transaction_seconds",
    "session_end",
    "session_duration_seconds",
    "invalid_reason",
    "valid_funnel",
    "decision_time",
)

# Inclusive hour ranges for each part of the day (all other hours are night), and the maximum
# number of prior sessions for each user type.
PARTS_OF_DAY = {"morning": (5, 11), "afternoon": (12, 16), "evening": (17, 20)}
USER_TYPES = {"new": 0, "casual": 2, "regular": 10, "power": math.inf}


def sessions_with_early_counts(
    events: DataFrame,
    gap_s: int = SESSION_TIMEOUT_SECONDS,
    window_s: int = DECISION_WINDOW_SECONDS,
) -> DataFrame:
    """Sessionise events, with funnel columns and per-stage counts up to decision time as ``<count>_so_far``."""
    n_tasks = estimate_task_count(events)
    spans = spans_with_early_counts(
        count_stages_per_second(encode_stage_indicators(events), n_tasks),
        gap_s,
        window_s,
        n_tasks,
    )
    return with_validity(
        merge_spans(repartition_for_tasks(spans, n_tasks, "visitorid"), gap_s)
    )


def label_sessions(funnels: DataFrame) -> DataFrame:
    """Return valid sessions, with ``target`` set to 1 if the session has a purchase at any point.

    Validity depends on the whole session, so this population is itself not known at decision time.
    """
    return filter_valid_sessions(funnels).withColumn(LABEL, F.col("has_transaction"))


def with_engagement(
    rows: DataFrame, window_s: int = DECISION_WINDOW_SECONDS
) -> DataFrame:
    """Add the engagement features derived solely from ``events_so_far``."""
    density = f"events_so_far / {window_s / 60 + 1}D"
    return derive(
        rows,
        event_density=density,
        engagement_score=f"0.6D * events_so_far + 0.4D * ({density})",
        is_bounce="int(events_so_far <= 1)",
    )


def with_activity_features(
    sessions: DataFrame,
    window_s: int = DECISION_WINDOW_SECONDS,
    count_purchases: bool = False,
) -> DataFrame:
    """Add decision-window activity features to the output of :func:`sessions_with_early_counts`.

    ``count_purchases`` includes early purchases in ``events_so_far``. This leaks the label and
    exists only to measure how much the leakage inflates model performance.
    """
    early_events = "views_so_far + addtocarts_so_far" + (
        " + transactions_so_far" if count_purchases else ""
    )
    return derive(
        with_engagement(derive(sessions, events_so_far=early_events), window_s),
        view_ratio="views_so_far / (events_so_far + 1)",
        cart_ratio="addtocarts_so_far / (events_so_far + 1)",
        funnel_depth_prefix="int(views_so_far > 0) + int(addtocarts_so_far > 0)",
        reached_cart_prefix="int(addtocarts_so_far > 0)",
        cart_within_window="int(addtocarts_so_far > 0)",
    )


def with_calendar_features(
    sessions: DataFrame, window_s: int = DECISION_WINDOW_SECONDS
) -> DataFrame:
    """Add ``decision_time`` and the UTC calendar features derived from it."""
    decision_time = add_seconds("session_start", window_s)
    decision_time_df = derive(
        sessions,
        decision_time=decision_time,
        decision_date=utc_date(decision_time),
        hour=utc_hour(decision_time),
    )
    day_part_cases = [
        F.when(F.col("hour").between(*hours), part)
        for part, hours in PARTS_OF_DAY.items()
    ]
    return derive(
        decision_time_df,
        day_of_week="weekday(decision_date)",
        day_of_month="day(decision_date)",
        week_of_year="weekofyear(decision_date)",
        month="month(decision_date)",
        is_weekend=f"int(weekday(decision_date) >= {SATURDAY})",
        is_business_hours="int(hour BETWEEN 9 AND 17)",
        part_of_day=F.coalesce(*day_part_cases, F.lit("night")),
    )


def with_history_features(sessions: DataFrame) -> DataFrame:
    """Add history features computed from each visitor's prior sessions in the input.

    The window reuses the partitioning from sessionisation. Its size is bounded because a visitor
    can have at most one session per timeout interval.
    """
    visitor_window = Window.partitionBy("visitorid").orderBy("session_start")
    history_window = visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    history_df = derive(
        sessions,
        user_session_count=F.count("*").over(history_window),
        user_past_conversions=F.expr("count_if(has_transaction = 1)").over(
            history_window
        ),
    )
    return derive(
        history_df,
        user_conversion_rate_past="user_past_conversions / greatest(user_session_count, 1)",
        user_type=band("user_session_count", USER_TYPES),
        is_first_session="int(user_session_count = 0)",
    )


def session_features(
    sessions: DataFrame, window_s: int = DECISION_WINDOW_SECONDS
) -> DataFrame:
    """Build the modelling table from the valid sessions in :func:`sessions_with_early_counts` output."""
    features_df = with_activity_features(
        with_history_features(label_sessions(sessions)), window_s
    )
    return build_modelling_table(with_calendar_features(features_df, window_s))


def feature_table(
    events: DataFrame,
    gap_s: int = SESSION_TIMEOUT_SECONDS,
    window_s: int = DECISION_WINDOW_SECONDS,
) -> DataFrame:
    """Build the modelling table from events: keys, label and allow-listed features per valid session."""
    return session_features(
        sessions_with_early_counts(events, gap_s, window_s), window_s
    )


def validate_features(features: Sequence[str], also_denied: Sequence[str] = ()) -> None:
    """Raise ``ValueError`` if the feature list is empty or contains a key, the label or a denied column."""
    if not features:
        raise ValueError("The feature list is empty")
    denied_columns = {*KEYS, LABEL, *OUTCOME_COLUMNS, *also_denied}
    leaky_features = [name for name in features if name.lower() in denied_columns]
    if leaky_features:
        raise ValueError(
            f"Keys and outcomes cannot be features: {', '.join(leaky_features)}"
        )


def build_modelling_table(
    df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Select the keys, label and validated features. A null key or label fails the job."""
    validate_features(features)
    require_columns(df, [*KEYS, LABEL, *features], "The modelling table")
    non_null_exprs = [
        f"coalesce({name}, raise_error('A modelling row has no {name}')) AS {name}"
        for name in (*KEYS, LABEL)
    ]
    return df.selectExpr(*non_null_exprs, *[f"`{name}`" for name in features])
