"""Realised revenue per session, and incremental revenue of live offers against their holdouts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.arithmetic import to_wide_integer, total
from cartwise.functions.numbers import parse_price
from cartwise.functions.utc import monday_of, utc_date
from cartwise.operators.catalogue import pivot_property_changes
from cartwise.operators.funnels import with_validity
from cartwise.operators.groups import derive, summarise
from cartwise.operators.ordered import join_as_of
from cartwise.operators.sessions import SESSION_TIMEOUT_SECONDS
from cartwise.operators.spans import build_activity_spans, merge_spans, time_slot
from cartwise.sources.scratch import checkpoint

MIN_ROI_PERCENT = 150


def sessions_with_revenue(
    events: DataFrame, properties: DataFrame, gap_s: int = SESSION_TIMEOUT_SECONDS
) -> DataFrame:
    """Return each session with its funnel columns and ``revenue``, the sum of item prices as of purchase time.

    Purchases with a missing, unparseable or negative price contribute no revenue.
    """
    purchases = events.filter(
        "event_type = 'transaction' AND itemid IS NOT NULL"
    ).select(
        "visitorid",
        time_slot("event_datetime", gap_s).alias("slot"),
        "itemid",
        "event_ts_ms",
    )
    priced_purchases = join_as_of(
        checkpoint(purchases),
        pivot_property_changes(properties, ["price"]),
        "itemid",
        "event_ts_ms",
    )
    slot_revenue = summarise(
        priced_purchases,
        ["visitorid", "slot"],
        revenue=F.sum(parse_price(F.col("price"))),
    )
    spans = (
        build_activity_spans(events, gap_s)
        .join(slot_revenue, ["visitorid", "slot"], "left")
        .fillna(0, ["revenue"])
    )
    return with_validity(merge_spans(spans, gap_s))


def weekly_offer_roi(
    decisions: DataFrame, orders: DataFrame, min_roi_pct: int = MIN_ROI_PERCENT
) -> DataFrame:
    """Compute each offer's weekly incremental revenue and ROI relative to its holdout group.

    Decisions and orders are deduplicated, refunds reduce revenue, and null amounts are treated as 0.
    ``roi_alert`` is set when ROI is below ``min_roi_pct`` in both the current and the previous week.
    """
    attributed_orders = orders.dropna(subset=["decision_id"]).select(
        "order_id", "decision_id", "amount_cents"
    )
    decision_revenue = summarise(
        attributed_orders.distinct(), ["decision_id"], cents="sum(amount_cents)"
    )
    week_start = monday_of(utc_date("decided_at")).alias("week_start")
    unique_decisions = decisions.select(
        "decision_id", "offer", week_start, "treatment", "cost_cents"
    ).distinct()
    weekly_totals = summarise(
        unique_decisions.join(decision_revenue, "decision_id", "left"),
        ["offer", "week_start"],
        treated="count_if(treatment = 1)",
        held_out="count_if(treatment = 0)",
        treated_revenue=total("treatment * cents"),
        held_out_revenue=total("(1 - treatment) * cents"),
        cost=total("treatment * cost_cents"),
    )

    # Both values are in cents, scaled by the holdout size to keep the arithmetic in integers.
    scaled_uplift = to_wide_integer("treated_revenue") * F.col(
        "held_out"
    ) - to_wide_integer("held_out_revenue") * F.col("treated")
    scaled_cost = to_wide_integer("cost") * F.col("held_out")
    has_both_arms = F.expr("treated > 0 AND held_out > 0")
    is_roi_defined = has_both_arms & (F.col("cost") > 0)
    weekly_roi = derive(
        weekly_totals,
        **{
            column: f"{column} / 100"
            for column in ("treated_revenue", "held_out_revenue", "cost")
        },
        incremental_revenue=F.when(
            has_both_arms, scaled_uplift.cast("double") / F.col("held_out") / 100
        ),
        roi_pct=F.when(
            is_roi_defined,
            100
            * (scaled_uplift - scaled_cost).cast("double")
            / scaled_cost.cast("double"),
        ),
        below_limit=is_roi_defined
        & (100 * (scaled_uplift - scaled_cost) < min_roi_pct * scaled_cost),
    )
    previous_week_window = (
        Window.partitionBy("offer")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    was_below_limit = F.count_if("below_limit").over(previous_week_window) > 0
    return weekly_roi.withColumn("roi_alert", F.col("below_limit") & was_below_limit)
