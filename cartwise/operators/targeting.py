"""Top-k, cumulative gain and lift metrics for targeting the highest-scoring sessions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.arithmetic import (
    to_wide_integer,
    rounded_percent,
    rounded_ratio,
)
from cartwise.operators.features import LABEL
from cartwise.operators.groups import join_group_summary, broadcast_if_small, summarise
from cartwise.operators.ordered import with_rank, top_k_size
from cartwise.operators.scores import MODEL_KEY, SCORE_COL
from cartwise.sources.scratch import checkpoint

# Typical campaign budgets, as a percentage of traffic.
BUDGET_PERCENTS = (1, 2, 5, 10)


def best_first(
    scores: DataFrame, by: Sequence[str] = MODEL_KEY, top_percent: float | None = None
) -> DataFrame:
    """Rank sessions by descending score, then id, with a running count of positives in ``hits_so_far``."""
    return with_rank(
        scores, [f"-{SCORE_COL}", "session_id"], by, {"hits": LABEL}, top_percent
    )


def select_topk_cutoffs(
    ranked_df: DataFrame, percents: Sequence[float], rank_col: str = "rank"
) -> DataFrame:
    """Select the last ranked row within each top percentage, labelled with that percentage as ``target_pct``."""
    cutoff_labels = [
        F.when(F.col(rank_col) == top_k_size(percent), percent) for percent in percents
    ]
    cutoff_rows = ranked_df.filter(F.coalesce(*cutoff_labels).isNotNull())
    return cutoff_rows.withColumn(
        "target_pct", F.explode(F.array_compact(F.array(*cutoff_labels)))
    )


def topk_metrics(
    scores: DataFrame,
    percents: Sequence[float] = BUDGET_PERCENTS,
    by: Sequence[str] = MODEL_KEY,
) -> DataFrame:
    """Compute precision, lift and recall at each top percentage, rounded for reporting."""
    lift = rounded_ratio(
        to_wide_integer("hits_so_far") * F.col("group_size"),
        to_wide_integer("hits_total") * F.col("rank"),
    )
    return select_topk_cutoffs(best_first(scores, by, max(percents)), percents).select(
        *by,
        F.expr("concat(double(target_pct), '%') AS target_pct"),
        F.col("rank").alias("k"),
        rounded_percent("hits_so_far", "rank", places=3).alias("precision_at_k"),
        lift.alias("lift"),
        rounded_percent("hits_so_far", "greatest(hits_total, 1)").alias("recall_at_k"),
    )


def topk_composition(
    scores: DataFrame,
    mean_cols: Mapping[str, str],
    percent: float = 5,
    by: Sequence[str] = MODEL_KEY,
) -> DataFrame:
    """Compare converters and non-converters in the top ``percent`` of sessions.

    ``mean_cols`` maps output names to the columns to average.
    """
    averages = {name: F.avg(column) for name, column in mean_cols.items()}
    return summarise(
        best_first(scores, by, percent), [*by, LABEL], sessions="count(*)", **averages
    )


def gains(
    scores: DataFrame, num_blocks: int = 20, by: Sequence[str] = MODEL_KEY
) -> DataFrame:
    """Compute the cumulative gain, lift and block number at each rank.

    Each block holds ``group_size // num_blocks`` rows (at least one); remaining rows form extra blocks.
    """
    gain = "try_divide(hits_so_far, hits_total)"
    return best_first(scores, by).selectExpr(
        "session_id",
        *by,
        "rank AS score_rank",
        "hits_so_far AS positives_so_far",
        "100 * rank / group_size AS population_pct",
        f"{gain} AS gain",
        f"{gain} / (rank / group_size) AS lift",
        f"int((rank - 1) div greatest(group_size div {num_blocks}, 1)) + 1 AS block",
        "group_size",
    )


def lift_blocks(gains_df: DataFrame, by: Sequence[str] = MODEL_KEY) -> DataFrame:
    """Compute the mean cumulative lift and mean population percentage per block of :func:`gains`."""
    return summarise(
        gains_df,
        [*by, "block"],
        sessions="count(*)",
        avg_population_pct="avg(population_pct)",
        block_lift="avg(lift)",
    )


def with_block_lift(gains_df: DataFrame, by: Sequence[str] = MODEL_KEY) -> DataFrame:
    """Add ``block_lift``, the mean lift of the row's block, to the output of :func:`gains`."""
    gains_df = checkpoint(gains_df)
    join_keys = [*by, "block"]
    block_means = lift_blocks(gains_df, by).select(*join_keys, "block_lift")
    return join_group_summary(gains_df, broadcast_if_small(block_means), join_keys)
