"""Evaluation and targeting for predicted uplift: an offer's effect on a session's order probability.

Input rows come from a randomised trial, with ``treatment`` and ``outcome`` encoded as 0 or 1.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.arithmetic import band, to_fixed_point, ratio
from cartwise.functions.expressions import named
from cartwise.functions.tails import is_significant, student_both_tails
from cartwise.operators.groups import join_group_summary, summarise
from cartwise.operators.ordered import with_rank
from cartwise.operators.quantiles import bin_values, cumulative_counts
from cartwise.operators.targeting import select_topk_cutoffs
from cartwise.sources.scratch import checkpoint

OFFER_COST = 2.5
ORDER_VALUE = 85.0

# Inclusive upper bounds of predicted uplift.
UPLIFT_SEGMENTS = {
    "Sleeping Dogs": -0.02,
    "No Effect": 0.02,
    "Moderate Uplift": 0.10,
    "High Uplift": math.inf,
}

_ARM_SUMS = {
    "treated": "treatment",
    "treated_orders": "treatment * outcome",
    "control_orders": "(1 - treatment) * outcome",
}


def with_uplift(predictions: DataFrame) -> DataFrame:
    """Filter to rows with valid treated and control probabilities and add their difference as ``uplift_score``."""
    valid_predictions = predictions.filter(
        "pred_control BETWEEN 0 AND 1 AND pred_treated BETWEEN 0 AND 1"
    )
    return valid_predictions.withColumn(
        "uplift_score", F.expr("pred_treated - pred_control")
    )


def uplift_segments(scored: DataFrame) -> DataFrame:
    """Aggregate session statistics by uplift segment, with an ``All`` row for the grand total."""
    segments = scored.withColumn(
        "segment", band("uplift_score", UPLIFT_SEGMENTS)
    ).rollup("segment")
    return segments.agg(
        F.count("*").alias("sessions"),
        F.avg("uplift_score").alias("avg_uplift"),
        F.stddev_pop("uplift_score").alias("stddev_uplift"),
        F.min("uplift_score").alias("min_uplift"),
        F.max("uplift_score").alias("max_uplift"),
        F.expr("avg(int(uplift_score < 0))").alias("negative_share"),
        F.avg("outcome").alias("outcome_rate"),
    ).fillna("All", ["segment"])


def qini_curve(scored: DataFrame, key_col: str = "session_id") -> DataFrame:
    """Compute the cumulative treatment effect by uplift rank, with a random-targeting baseline.

    The difference between the treated and control order rates is scaled by the cumulative row count,
    not just the treated count. ``qini_coefficient`` is the mean height of the curve above its baseline.
    """
    labelled = scored.dropna(subset=["outcome"]).select(
        key_col, "uplift_score", "treatment", "outcome"
    )

    def build_effect_sql(suffix: str, count_col: str) -> str:
        treated_rate = f"treated_orders_{suffix} / greatest(treated_{suffix}, 1)"
        control_rate = (
            f"control_orders_{suffix} / greatest({count_col} - treated_{suffix}, 1)"
        )
        return f"({treated_rate} - {control_rate}) * {count_col}"

    curve = checkpoint(
        with_rank(labelled, ["-uplift_score", key_col], sums=_ARM_SUMS).selectExpr(
            key_col,
            "rank AS uplift_rank",
            "treated_so_far",
            "rank - treated_so_far AS control_so_far",
            f"{build_effect_sql('so_far', 'rank')} AS qini",
            f"{build_effect_sql('total', 'group_size')} * (rank - 1) / greatest(group_size - 1, 1) AS baseline",
            "group_size",
        )
    )
    return join_group_summary(
        curve, summarise(curve, qini_coefficient="avg(qini - baseline)")
    )


def qini_summary(curve: DataFrame, target_pct: float = 10) -> DataFrame:
    """Return the coefficient of a :func:`qini_curve` and its value at the top ``target_pct`` percent cutoff."""
    cutoff = select_topk_cutoffs(curve, [target_pct], "uplift_rank")
    return cutoff.select(
        "target_pct", "uplift_rank", "qini", "baseline", "qini_coefficient"
    )


def effect_by_quantile(
    scored: DataFrame, value_col: str, num_bins: int = 4
) -> DataFrame:
    """Compare observed and predicted treatment effects per quantile bin, with a t-test of the observed effect.

    Only bins with both treated and control rows are returned.
    """
    labelled = scored.dropna(subset=["outcome"])
    sum_exprs = {**_ARM_SUMS, "uplift": "uplift_score"}
    segments = summarise(
        bin_values(cumulative_counts(labelled, value_col, sums=sum_exprs), num_bins),
        [F.expr("concat('Q', bin) AS segment")],
        sessions="sum(n)",
        control="sum(n - treated)",
        **{name: F.sum(name) for name in sum_exprs},
    ).filter("treated > 0 AND control > 0")
    observed_effect = F.expr("treated_orders / treated - control_orders / control")
    pooled_variance = ratio(
        "treated_orders * (1 - treated_orders / treated) + control_orders * (1 - control_orders / control)",
        "sessions - 2",
    )
    metrics = {
        "observed_effect": observed_effect,
        "predicted_uplift": "uplift / sessions",
        "t_statistic": ratio(
            observed_effect,
            F.sqrt(pooled_variance * F.expr("1 / treated + 1 / control")),
        ),
    }
    return (
        segments.select("segment", "sessions", *named(metrics))
        .withColumn("p_value", student_both_tails("t_statistic", "sessions - 2"))
        .withColumn("significant", is_significant("p_value"))
    )


def treatment_policy(
    scored: DataFrame,
    key_col: str = "session_id",
    cost: float = OFFER_COST,
    order_value: float = ORDER_VALUE,
) -> DataFrame:
    """Compute cumulative expected profit by uplift rank; ``treat`` flags the rows up to its maximum.

    No rows are flagged if none has a positive net benefit.
    """
    sum_exprs = {"uplift": to_fixed_point("uplift_score")}
    ranked = with_rank(
        scored.select(key_col, "uplift_score"),
        ["-uplift_score", key_col],
        sums=sum_exprs,
    )
    net_benefit = order_value * F.col("uplift_score") - cost
    cumulative_cost = float(cost) * F.col("rank")
    cumulative_revenue = order_value * F.col("uplift_so_far").cast("double")
    return ranked.select(
        key_col,
        F.col("rank").alias("benefit_rank"),
        net_benefit.alias("net_benefit"),
        cumulative_cost.alias("cumulative_cost"),
        cumulative_revenue.alias("cumulative_revenue"),
        (cumulative_revenue - cumulative_cost).alias("cumulative_profit"),
        F.try_divide(
            100 * (cumulative_revenue - cumulative_cost), cumulative_cost
        ).alias("roi_pct"),
        (net_benefit > 0).alias("treat"),
    )


def policy_cutoff(policy: DataFrame) -> DataFrame:
    """Summarise a :func:`treatment_policy`: candidate and treated counts, expected profit and ROI."""
    treated_rank = F.expr("if(treat, benefit_rank, NULL)")
    return summarise(
        policy,
        candidates="count(*)",
        treated="count_if(treat)",
        expected_profit=F.coalesce(
            F.max_by("cumulative_profit", treated_rank), F.lit(0.0)
        ),
        roi_pct=F.max_by("roi_pct", treated_rank),
    )
