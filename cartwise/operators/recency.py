"""Point-in-time catalogue and recency features as of each session's decision time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.numbers import parse_price
from cartwise.functions.utc import add_seconds, seconds_between
from cartwise.operators.catalogue import with_item_state
from cartwise.operators.features import label_sessions, build_modelling_table
from cartwise.operators.funnels import DECISION_WINDOW_SECONDS, with_validity
from cartwise.operators.groups import broadcast_if_small, derive, summarise
from cartwise.operators.ordered import join_as_of, with_rank
from cartwise.operators.sessions import SESSION_TIMEOUT_SECONDS, session_summary
from cartwise.operators.spans import time_slot, explode_session_slots
from cartwise.sources.scratch import checkpoint

ITEM_FEATURES = (
    "items_seen",
    "categories_seen",
    "main_categoryid",
    "root_category_id",
    "mean_price",
    "max_item_views",
)
RECENCY_FEATURES = ("seconds_since_last_visit", "seconds_since_last_purchase")


def with_recency(sessions: DataFrame) -> DataFrame:
    """Add the seconds from the visitor's previous session end and last prior purchase to session start."""
    visitor_window = Window.partitionBy("visitorid").orderBy("session_start")
    prior_window = visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    last_visit, last_purchase = (
        F.max(time_col).over(prior_window)
        for time_col in ("session_end", "last_transaction_time")
    )
    return derive(
        sessions,
        seconds_since_last_visit=seconds_between(last_visit, "session_start"),
        seconds_since_last_purchase=seconds_between(last_purchase, "session_start"),
    )


def _get_early_item_events(
    events: DataFrame, sessions: DataFrame, gap_s: int, window_s: int
) -> DataFrame:
    """Count view and add-to-cart events up to decision time as ``copies`` per session, item and timestamp."""
    windows = sessions.withColumn(
        "decision_time", add_seconds("session_start", window_s)
    ).select(
        "session_id",
        "visitorid",
        "session_start",
        "decision_time",
        explode_session_slots(gap_s, "decision_time"),
    )
    item_events = events.filter("event_type != 'transaction' AND itemid IS NOT NULL")
    joined = item_events.withColumn("slot", time_slot("event_datetime", gap_s)).join(
        windows, ["visitorid", "slot"]
    )
    return summarise(
        joined.filter("event_datetime BETWEEN session_start AND decision_time"),
        ["session_id", "session_start", "itemid", "event_ts_ms"],
        copies="count(*)",
    )


def _build_catalogue_features(
    early_events: DataFrame, properties: DataFrame, tree: DataFrame
) -> DataFrame:
    priced_events = with_item_state(early_events, properties).withColumn(
        "price", parse_price(F.col("price"))
    )
    category_stats = summarise(
        priced_events,
        ["session_id", "categoryid"],
        events="sum(copies)",
        price_sum="sum(copies * price)",
        priced_events="sum(copies) FILTER (WHERE price IS NOT NULL)",
    )
    session_features = summarise(
        category_stats,
        ["session_id"],
        categories_seen="count(categoryid)",
        main_categoryid="max_by(categoryid, (events, -categoryid)) FILTER (WHERE categoryid IS NOT NULL)",
        mean_price="sum(price_sum) / sum(priced_events)",
    )
    root_lookup = broadcast_if_small(
        tree.selectExpr("categoryid AS main_categoryid", "root_category_id")
    )
    return session_features.join(root_lookup, "main_categoryid", "left")


def _build_popularity_features(early_events: DataFrame, events: DataFrame) -> DataFrame:
    """Compute each session's distinct item count and maximum cumulative item views.

    View counts are looked up as of one second before the session starts.
    """
    views = events.filter("event_type = 'view' AND itemid IS NOT NULL")
    view_counts = summarise(
        views,
        ["itemid", F.unix_seconds("event_datetime").alias("second")],
        n="count(*)",
    )
    cumulative_views = with_rank(
        checkpoint(view_counts), ["second"], ["itemid"], sums={"views": "n"}
    )
    lookups = early_events.selectExpr(
        "session_id", "itemid", "unix_seconds(session_start) - 1 AS second"
    )
    return summarise(
        join_as_of(
            lookups,
            cumulative_views.select("itemid", "second", "views_so_far"),
            "itemid",
            "second",
        ),
        ["session_id"],
        items_seen="count(DISTINCT itemid)",
        max_item_views="max(views_so_far)",
    )


def item_recency_features(
    events: DataFrame,
    properties: DataFrame,
    tree: DataFrame,
    gap_s: int = SESSION_TIMEOUT_SECONDS,
    window_s: int = DECISION_WINDOW_SECONDS,
) -> DataFrame:
    """Return the keys, label, ``ITEM_FEATURES`` and ``RECENCY_FEATURES`` for every valid session.

    Item category and price are taken as of each event in the decision window. Item view counts cover
    all visitors' views before the session started. Undefined values are null, and missing counts are 0.
    """
    if not 0 <= window_s <= gap_s:
        raise ValueError(
            f"The window must lie between 0 and the idle limit, got {window_s}"
        )
    labelled_sessions = label_sessions(
        with_validity(with_recency(session_summary(events, gap_s)))
    )
    sessions = checkpoint(build_modelling_table(labelled_sessions, RECENCY_FEATURES))
    early_events = checkpoint(_get_early_item_events(events, sessions, gap_s, window_s))
    session_features = (
        sessions.join(
            _build_catalogue_features(early_events, properties, tree),
            "session_id",
            "left",
        )
        .join(_build_popularity_features(early_events, events), "session_id", "left")
        .fillna(0, ["items_seen", "categories_seen", "max_item_views"])
    )
    return build_modelling_table(session_features, (*ITEM_FEATURES, *RECENCY_FEATURES))
