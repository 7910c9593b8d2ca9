"""A/B test analysis beyond the primary metric: post-exposure funnels, guardrails and segment effects."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.arithmetic import band, ratio, rounded_percent
from cartwise.functions.expressions import Expression, named
from cartwise.functions.tails import (
    chi_square_upper_tail,
    is_significant,
    normal_upper_tail,
)
from cartwise.operators.experiments import CONTROL, TREATMENT, ab_test_readout
from cartwise.operators.features import USER_TYPES
from cartwise.operators.funnels import filter_valid_sessions
from cartwise.operators.groups import derive, summarise

ARMS = {
    CONTROL.lower(): f"variant_name = '{CONTROL}'",
    TREATMENT.lower(): f"variant_name = '{TREATMENT}'",
}


class Guardrail(NamedTuple):
    """A ratio metric over sessions: ``sum(part) / sum(whole)``.

    ``harm`` is 1 if an increase is a regression, and -1 if a decrease is.
    """

    part: Expression
    whole: Expression
    harm: int


GUARDRAILS = {
    "bounce_rate": Guardrail("int(total_events = 1)", 1, harm=1),
    "cart_abandonment_rate": Guardrail(
        "has_addtocart - has_transaction", "has_addtocart", harm=1
    ),
    "avg_session_minutes": Guardrail("session_duration_seconds", 60, harm=-1),
    "revenue_per_session": Guardrail("revenue", 1, harm=-1),
    "order_value": Guardrail("revenue", "has_transaction", harm=-1),
}


def with_post_exposure_metrics(
    units: DataFrame, funnels: DataFrame, **metrics: Expression
) -> DataFrame:
    """Add metric sums and a ``sessions`` count over each unit's valid sessions ending at or after exposure.

    Pre-exposure sessions are counted in ``earlier_sessions``. Exposures and sessions are unioned and
    summed cumulatively per visitor in descending time order, which avoids a many-to-many join
    between them.
    """
    metrics = {"sessions": 1, **metrics}
    sessions = filter_valid_sessions(funnels).select(
        "visitorid", *named({"time": "session_end", **metrics})
    )
    window = Window.partitionBy("visitorid")
    post_sums = {
        name: F.zeroifnull(F.sum(name).over(window.orderBy(F.desc("time"))))
        for name in metrics
    }
    return (
        sessions.unionByName(derive(units, time="exposed_at"), allowMissingColumns=True)
        .withColumns(
            {
                **post_sums,
                "earlier_sessions": F.count("sessions").over(window)
                - post_sums["sessions"],
            }
        )
        .filter("variant_name IS NOT NULL")
    )


def experiment_funnel(units: DataFrame, funnels: DataFrame) -> DataFrame:
    """Compute each arm's funnel over its visitors' valid sessions from first exposure onward."""
    stages = {"cart_sessions": "has_addtocart", "purchase_sessions": "has_transaction"}
    arm_totals = summarise(
        with_post_exposure_metrics(units, funnels, **stages),
        ["experiment", "variant_name"],
        units="count(*)",
        **{name: F.sum(name) for name in ("sessions", *stages)},
    )
    return derive(
        arm_totals,
        view_to_cart_pct=rounded_percent("cart_sessions", "sessions"),
        cart_to_transaction_pct=rounded_percent("purchase_sessions", "cart_sessions"),
        conversion_pct=rounded_percent("purchase_sessions", "sessions"),
    )


def experiment_guardrails(
    units: DataFrame,
    sessions: DataFrame,
    guardrails: Mapping[str, Guardrail] = GUARDRAILS,
) -> DataFrame:
    """Return both arms' values, their difference and a one-sided test per experiment and guardrail.

    ``sessions`` must have the funnel columns, ``total_events`` and ``revenue``. The randomisation unit
    is the visitor, so each ratio's variance is estimated from per-visitor sums with the delta method.
    No test is run and no breach is flagged unless each arm has at least two visitors with a positive
    denominator and the standard error is non-zero.
    """
    metrics = {
        f"{name}_{field}": getattr(guardrail, field)
        for name, guardrail in guardrails.items()
        for field in ("part", "whole")
    }
    structs_sql = ", ".join(
        f"('{name}' AS guardrail, {guardrail.harm} AS harm, double({name}_part) AS y, double({name}_whole) AS x)"
        for name, guardrail in guardrails.items()
    )
    unit_metrics = with_post_exposure_metrics(units, sessions, **metrics).selectExpr(
        "experiment", "variant_name", f"inline(array({structs_sql}))"
    )
    ratio_sql = "(sum(y) / sum(x))"
    rss_sql = f"greatest(sum(y * y) - 2 * {ratio_sql} * sum(x * y) + pow({ratio_sql}, 2) * sum(x * x), 0)"
    arm_stats = summarise(
        unit_metrics,
        ["experiment", "guardrail", "harm", "variant_name"],
        value="try_divide(sum(y), sum(x))",
        variance=f"if(count_if(x > 0) > 1, {rss_sql} / pow(sum(x), 2) / (1 - 1 / count_if(x > 0)), NULL)",
    )
    comparison = summarise(
        arm_stats,
        ["experiment", "guardrail", "harm"],
        **{arm: f"max(value) FILTER (WHERE {is_arm})" for arm, is_arm in ARMS.items()},
        error="if(count(variance) = 2, sqrt(sum(variance)), NULL)",
    )
    test_results = derive(
        comparison,
        difference="treatment - control",
        p_value=normal_upper_tail(ratio("harm * (treatment - control)", "error")),
    )
    return test_results.withColumn("breached", is_significant("p_value")).drop(
        "harm", "error"
    )


def ab_test_heterogeneity(units: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute each test's readout and revenue metrics by device and by visitor type at exposure.

    ``heterogeneity_p`` is the p-value of Cochran's Q test for equal lift across a dimension's segments.
    It uses only segments with both arms and non-zero variance, and is null if fewer than two qualify.
    ``sessions`` must have a ``revenue`` column.
    """
    segments = {
        "device": F.expr("coalesce(device, 'unknown')"),
        "user_type": band("earlier_sessions", USER_TYPES),
    }
    segment_structs = [
        F.struct(F.lit(name).alias("dimension"), value.alias("segment"))
        for name, value in segments.items()
    ]
    unit_metrics = with_post_exposure_metrics(
        units, sessions, revenue="revenue", orders="has_transaction"
    )
    revenue_aggs = {
        f"{arm}_{name}": ratio(
            f"sum(revenue) FILTER (WHERE {is_arm})",
            f"sum({denom}) FILTER (WHERE {is_arm})",
        )
        for name, denom in {
            "revenue_per_session": "sessions",
            "order_value": "orders",
        }.items()
        for arm, is_arm in ARMS.items()
    }
    by = ["experiment", "dimension", "segment"]
    readout = ab_test_readout(
        unit_metrics.select("*", F.inline(F.array(*segment_structs))),
        by,
        **revenue_aggs,
    )
    readout = readout.drop(
        "lift_pct", *[f"{arm}_{bound}" for arm in ARMS for bound in ("low", "high")]
    )

    window = Window.partitionBy("experiment", "dimension")
    variance = " + ".join(
        f"try_divide({arm}_rate * (1 - {arm}_rate), {arm}_units)" for arm in ARMS
    )
    weight = ratio(1, variance)
    lift = F.expr("treatment_rate - control_rate")
    pooled = derive(
        readout,
        mean_lift=F.sum(weight * lift).over(window) / F.sum(weight).over(window),
        degrees=F.count(weight).over(window) - 1,
    )
    q_stats = derive(
        pooled, scatter=F.sum(weight * (lift - F.col("mean_lift")) ** 2).over(window)
    )
    p_value = F.when(F.col("degrees") > 0, chi_square_upper_tail("scatter", "degrees"))
    return q_stats.select(*readout.columns, p_value.alias("heterogeneity_p"))
