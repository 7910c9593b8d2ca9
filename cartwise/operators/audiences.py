"""Target audiences for interventions and abandoned cart valuation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.arithmetic import total
from cartwise.functions.expressions import Expression, as_column
from cartwise.functions.numbers import parse_decimal
from cartwise.functions.utc import SECONDS_PER_DAY, utc_date
from cartwise.operators.catalogue import pivot_property_changes
from cartwise.operators.features import LABEL
from cartwise.operators.funnels import filter_valid_sessions
from cartwise.operators.groups import summarise
from cartwise.operators.ordered import join_as_of
from cartwise.operators.scores import HIGH_RISK
from cartwise.operators.sessions import SESSION_TIMEOUT_SECONDS, join_sessions
from cartwise.sources.scratch import checkpoint
from cartwise.sources.sizing import repartition_for_tasks, estimate_task_count

# Audience predicate for each intervention, using only data available at trigger time. A session
# may belong to several audiences.
AUDIENCES = {
    "cart_reminder": "has_addtocart = 1 AND has_transaction = 0",
    "exit_discount": "addtocarts_so_far = 0 AND views_so_far >= 3",
    "live_chat": "addtocarts_so_far > 0 AND transactions_so_far = 0 AND session_duration_seconds > 300",
    "free_shipping_hint": "has_addtocart = 1",
    "recommendations": "views_so_far + addtocarts_so_far <= 1",
}
SCORED_AUDIENCES = {"urgency_notice": f"risk_score >= {HIGH_RISK}D"}

FOLLOW_UP_DAYS = 7


def audience_sizes(
    sessions: DataFrame,
    audiences: Mapping[str, Expression] = AUDIENCES,
    days: int = FOLLOW_UP_DAYS,
) -> DataFrame:
    """Return the session count, visitor count and baseline conversion rate of each non-empty audience.

    ``sessions`` must include the label and all columns used by the audience predicates. Reminders trigger
    only after a session ends, so purchases in sessions starting up to ``days`` later also count.
    """
    visitor_window = Window.partitionBy("visitorid").orderBy(
        F.unix_seconds("session_start")
    )
    labels = [
        F.when(as_column(predicate), audience)
        for audience, predicate in audiences.items()
    ]
    memberships = sessions.select(
        "visitorid", "session_start", LABEL, F.array(*labels).alias("audiences")
    )
    with_conversion = repartition_for_tasks(
        memberships, estimate_task_count(sessions), "visitorid"
    ).withColumn(
        "buys",
        F.max(LABEL).over(visitor_window.rangeBetween(0, days * SECONDS_PER_DAY)),
    )
    return summarise(
        with_conversion.withColumn("audience", F.explode("audiences")).filter(
            "audience IS NOT NULL"
        ),
        ["audience"],
        sessions="count(*)",
        visitors="count(DISTINCT visitorid)",
        conv_rate="avg(buys)",
    )


def abandoned_items(
    events: DataFrame,
    funnels: DataFrame,
    properties: DataFrame,
    gap_s: int = SESSION_TIMEOUT_SECONDS,
) -> DataFrame:
    """Return one row per session and carted item, for valid sessions without a purchase.

    ``price`` is as of the item's first add-to-cart in the session, or null if missing or unparseable.
    """
    cart_events = events.filter(
        "event_type = 'addtocart' AND itemid IS NOT NULL"
    ).select("visitorid", "event_datetime", "itemid", "event_ts_ms")
    abandoned_sessions = filter_valid_sessions(funnels).filter(
        AUDIENCES["cart_reminder"]
    )
    items = summarise(
        join_sessions(cart_events, abandoned_sessions, gap_s),
        ["visitorid", "session_start", "itemid"],
        event_ts_ms="min(event_ts_ms)",
    )
    priced = join_as_of(
        checkpoint(items),
        pivot_property_changes(properties, ["price"]),
        "itemid",
        "event_ts_ms",
    )
    return priced.withColumn("price", parse_decimal(F.col("price")))


def abandoned_value_per_day(items: DataFrame) -> DataFrame:
    """Aggregate :func:`abandoned_items` into counts and total value by session start date."""
    return summarise(
        items,
        [utc_date("session_start").alias("session_date")],
        sessions="count(DISTINCT visitorid, session_start)",
        items="count(*)",
        unpriced_items="count_if(price IS NULL)",
        abandoned_value=total("price"),
    )
