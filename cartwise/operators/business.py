"""Business impact and ROI estimates for segments, targeting and experiments."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.arithmetic import percent
from cartwise.functions.expressions import named
from cartwise.functions.utc import days_between_inclusive
from cartwise.operators.experiments import arm_totals
from cartwise.operators.features import LABEL
from cartwise.operators.groups import join_group_summary, conversion_by, summarise
from cartwise.operators.quality import table_overview
from cartwise.operators.quantiles import bin_values, cumulative_counts
from cartwise.operators.scores import MODEL_KEY
from cartwise.operators.targeting import (
    BUDGET_PERCENTS,
    select_topk_cutoffs,
    best_first,
)
from cartwise.operators.uplift import ORDER_VALUE
from cartwise.sources.scratch import checkpoint

CONTACT_COST = 0.5
ASSUMED_RELATIVE_LIFT = 0.05
DAYS_PER_MONTH = 30


def segment_lift(
    sessions: DataFrame, dimensions: Mapping[str, Column], quartiles: Mapping[str, str]
) -> DataFrame:
    """Compute each segment's conversion rate and lift over the overall rate in one pass over the sessions.

    ``dimensions`` maps dimension names to low-cardinality column expressions. ``quartiles`` maps dimension
    names to numeric columns, which are binned into segments Q1, Q2 and so on.
    """
    labels = {name: label.cast("string") for name, label in dimensions.items()}
    aggregated = checkpoint(
        conversion_by(sessions, [*named(labels), *quartiles.values()], LABEL)
    )
    labelled = aggregated
    for name, column in quartiles.items():
        bins = bin_values(cumulative_counts(aggregated, column, weight="sessions"), 4)
        quartile_lookup = bins.selectExpr(
            f"value AS `{column}`", f"concat('Q', bin) AS `{name}`"
        )
        labelled = join_group_summary(labelled, quartile_lookup, [column])
    count_cols = ["sessions", "conversions"]
    segments = summarise(
        labelled.unpivot(count_cols, [*dimensions, *quartiles], "dimension", "segment"),
        ["dimension", "segment"],
        **{count_col: F.sum(count_col) for count_col in count_cols},
    )
    dimension_window = Window.partitionBy("dimension")
    rate = F.expr("conversions / sessions")
    overall_rate = F.sum("conversions").over(dimension_window) / F.sum("sessions").over(
        dimension_window
    )
    return segments.withColumns(
        {"conv_rate": rate, "lift_pct": 100 * (F.try_divide(rate, overall_rate) - 1)}
    )


def traffic_summary(sessions: DataFrame, period_days: int | None = None) -> DataFrame:
    """Summarise labelled sessions, adding the session count per 30 days as ``monthly_sessions``.

    ``period_days`` defaults to the length of the date range covered by the sessions.
    """
    days = (
        F.lit(period_days)
        if period_days
        else days_between_inclusive("first_time", "last_time")
    )
    monthly_sessions = F.coalesce(
        DAYS_PER_MONTH * F.col("row_count") / days, F.lit(0.0)
    )
    overview = table_overview(sessions, "session_start", ["visitorid"], LABEL)
    return overview.withColumn("monthly_sessions", monthly_sessions)


def targeting_impact(
    scores: DataFrame,
    traffic: DataFrame,
    percents: Sequence[float] = BUDGET_PERCENTS,
    relative_lift: float = ASSUMED_RELATIVE_LIFT,
    order_value: float = ORDER_VALUE,
    contact_cost: float = CONTACT_COST,
    by: Sequence[str] = MODEL_KEY,
) -> DataFrame:
    """Estimate the monthly revenue, cost and ROI of contacting the top ``percents`` of sessions by score.

    ``traffic`` is the output of :func:`traffic_summary`. Precision is measured on the scores, but the
    treatment effect is assumed: a contact raises the conversion rate by ``relative_lift``.
    """
    cutoffs = select_topk_cutoffs(best_first(scores, by, max(percents)), percents)
    budgets = join_group_summary(cutoffs, traffic.select("monthly_sessions"))
    precision = F.expr("hits_so_far / rank")
    targeted = F.expr("monthly_sessions * target_pct / 100")
    extra_conversions = targeted * precision * relative_lift
    revenue = extra_conversions * order_value
    cost = targeted * contact_cost
    metrics = {
        "precision_at_k": precision,
        "targeted": targeted,
        "extra_conversions": extra_conversions,
        "revenue": revenue,
        "cost": cost,
        "net_gain": revenue - cost,
        "roi_pct": percent(revenue - cost, cost),
    }
    return budgets.select(*by, "target_pct", "monthly_sessions", *named(metrics))


def experiment_roi(
    units: DataFrame,
    order_value: float = ORDER_VALUE,
    contact_cost: float = CONTACT_COST,
    period_days: int | None = None,
) -> DataFrame:
    """Estimate the monthly and annual profit of rolling out each treatment, for ``all`` units and per device.

    Traffic is measured over ``period_days``, which defaults to each experiment's exposure date range.
    """
    segments = F.expr(
        "explode(array('all', concat('device:', coalesce(device, 'unknown'))))"
    )
    totals = checkpoint(
        arm_totals(units.withColumn("segment", segments), ["experiment", "segment"])
    )
    days = period_days or days_between_inclusive(
        F.min("first_exposure"), F.max("last_exposure")
    )
    with_duration = join_group_summary(
        totals, summarise(totals, ["experiment"], days=days), ["experiment"]
    )

    monthly_units = F.expr(
        f"(control_units + treatment_units) * {DAYS_PER_MONTH} / days"
    )
    lift = F.expr("treatment_rate - control_rate")
    revenue = monthly_units * lift * order_value
    cost = monthly_units * contact_cost
    metrics = {
        "monthly_units": monthly_units,
        "lift": lift,
        "revenue": revenue,
        "cost": cost,
        "net_benefit": revenue - cost,
        "roi_pct": percent(revenue - cost, cost),
        "annual_net": 12 * (revenue - cost),
        "break_even_lift": F.lit(contact_cost / order_value),
    }
    return with_duration.filter(lift.isNotNull()).select(
        "experiment", "segment", *named(metrics)
    )
