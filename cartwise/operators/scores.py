"""Summary statistics and segmentation for conversion scores.

This module and the other evaluation modules expect ``session_id``, a binary ``target`` and
``conversion_prob`` columns. Results are computed per ``by`` group, which defaults to the model.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.arithmetic import band
from cartwise.operators.features import LABEL
from cartwise.operators.groups import join_group_summary, broadcast_if_small, summarise
from cartwise.operators.ordered import with_rank
from cartwise.operators.quantiles import bin_by_rank, cumulative_counts, quantile
from cartwise.sources.tables import require_columns

SCORE_COL = "conversion_prob"
MODEL_KEY = ("model_name",)

HIGH_RISK = 0.9
# Inclusive upper bound on the non-conversion probability for each segment.
RISK_SEGMENTS = {
    "Low Risk": 0.5,
    "Medium Risk": 0.8,
    "High Risk": 0.95,
    "Very High Risk": math.inf,
}


def filter_scored(scores: DataFrame) -> DataFrame:
    """Keep rows with a score in [0, 1]. Raise if the label or score column is missing."""
    return require_columns(scores, [LABEL, SCORE_COL], "The score table").filter(
        F.col(SCORE_COL).between(0, 1)
    )


def with_risk(scores: DataFrame) -> DataFrame:
    """Add ``risk_score``, the probability of not converting."""
    return scores.withColumn("risk_score", 1 - F.col(SCORE_COL))


def with_score_deciles(scores: DataFrame, by: Sequence[str] = MODEL_KEY) -> DataFrame:
    """Add the ascending ``score_rank`` and ``score_decile``, from D1 (lowest) to D10.

    Deciles are equal-frequency bins, so tied scores may fall into different deciles.
    """
    decile = F.concat(F.lit("D"), bin_by_rank(F.col("rank") - 1, "group_size", 10))
    return with_rank(scores, [SCORE_COL, "session_id"], by).select(
        *scores.columns, F.col("rank").alias("score_rank"), decile.alias("score_decile")
    )


def risk_segments(scores: DataFrame, by: Sequence[str] = MODEL_KEY) -> DataFrame:
    """Compare predicted and actual conversion rates per risk segment."""
    return summarise(
        with_risk(scores),
        [*by, band("risk_score", RISK_SEGMENTS).alias("risk_segment")],
        sessions="count(*)",
        conversions=F.sum(LABEL),
        conv_rate=F.avg(LABEL),
        avg_risk="avg(risk_score)",
        avg_conversion_prob=F.avg(SCORE_COL),
    )


def high_risk_audience(
    scores: DataFrame, min_risk: float = HIGH_RISK, by: Sequence[str] = MODEL_KEY
) -> DataFrame:
    """Return sessions at or above ``min_risk``, with their audience's size and conversion rate."""
    audience = with_risk(scores).filter(F.col("risk_score") >= min_risk)
    audience_stats = summarise(
        audience, by, audience_size="count(*)", audience_conv_rate=F.avg(LABEL)
    )
    return join_group_summary(audience, broadcast_if_small(audience_stats), by)


def with_populations(scores: DataFrame) -> DataFrame:
    """Explode each row into two ``population`` rows: ``all`` and either ``converters`` or ``non_converters``."""
    populations = f"array('all', if({LABEL} = 1, 'converters', 'non_converters'))"
    return scores.withColumn("population", F.explode(F.expr(populations)))


def score_distribution(scores: DataFrame, by: Sequence[str] = MODEL_KEY) -> DataFrame:
    """Compute the score mean, sample standard deviation and exact quartiles, overall and per class."""
    group_cols = [*by, "population"]
    sum_of_squares = (
        "if(count(*) = 1, 0, sum(n * pow(value - mass_total / n_total, 2)))"
    )
    return summarise(
        cumulative_counts(
            with_populations(scores), SCORE_COL, group_cols, sums={"mass": SCORE_COL}
        ),
        group_cols,
        sessions="sum(n)",
        mean="sum(mass) / sum(n)",
        stddev=f"sqrt(try_divide({sum_of_squares}, sum(n) - 1))",
        q1=quantile(0.25),
        median=quantile(0.5),
        q3=quantile(0.75),
    )
