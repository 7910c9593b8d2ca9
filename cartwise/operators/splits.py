"""Train/test splitting and class weighting."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.functions.arithmetic import as_fraction
from cartwise.functions.utc import SECONDS_PER_DAY
from cartwise.operators.features import LABEL
from cartwise.operators.groups import join_group_summary, summarise
from cartwise.operators.ordered import with_rank
from cartwise.operators.quantiles import cumulative_counts

HOLDOUT_DAYS = 14
SEED = 42


def _side(is_test: Column) -> Column:
    return F.when(is_test, "test").otherwise("train")


class Holdout(NamedTuple):
    """The train and test sets of a holdout split."""

    train: DataFrame
    test: DataFrame


def split_last_days(
    sessions: DataFrame, days: int = HOLDOUT_DAYS, column: str = "split"
) -> DataFrame:
    """Assign sessions starting within ``days`` of the latest start to the test set. Raise if either set is empty."""
    start_micros = F.unix_micros("session_start")
    min_start, max_start = sessions.agg(
        F.min(start_micros), F.max(start_micros)
    ).first()
    if max_start is None:
        raise ValueError("There are no sessions, so the train and test sides are empty")
    cutoff = max_start - days * SECONDS_PER_DAY * 1_000_000
    if min_start >= cutoff:
        raise ValueError(
            f"All sessions start within the last {days} days, so the train side is empty"
        )
    return sessions.withColumn(column, _side(start_micros >= cutoff))


def split_holdout(sessions: DataFrame, days: int = HOLDOUT_DAYS) -> Holdout:
    """Return the train and test sets from :func:`split_last_days` as separate DataFrames."""
    split_sessions = split_last_days(sessions, days, "_side")
    return Holdout(
        *[
            split_sessions.filter(F.col("_side") == split).drop("_side")
            for split in Holdout._fields
        ]
    )


def split_by_time_quantile(
    sessions: DataFrame, train_fraction: float = 0.8, column: str = "split"
) -> DataFrame:
    """Assign sessions starting strictly before the ``train_fraction`` quantile to the train set.

    The quantile is exact and linearly interpolated. Using the first start time at or above it as
    the cutoff gives the same split and avoids rounding.
    """
    numerator, denominator = as_fraction(train_fraction).as_integer_ratio()
    start_micros = F.unix_micros("session_start")
    reaches_quantile = f"(n_so_far - 1) * {denominator} >= (n_total - 1) * {numerator}"
    cutoff = (
        cumulative_counts(sessions, start_micros)
        .filter(reaches_quantile)
        .agg(F.min("value"))
        .first()[0]
    )
    return sessions.withColumn(column, _side(start_micros >= F.lit(cutoff)))


def split_summary(df: DataFrame, column: str = "split") -> DataFrame:
    """Compute the row count, positive count and positive rate of each split."""
    return summarise(
        df,
        [column],
        sessions="count(*)",
        positives=F.sum(LABEL),
        positive_rate=F.avg(LABEL),
    )


def with_class_weights(df: DataFrame, column: str = "split") -> DataFrame:
    """Add two weight columns that correct for class imbalance. Both are null for non-training rows.

    ``balanced_weight`` gives each class a total weight of half the training row count.
    ``positive_weight`` keeps negatives at 1 and scales positives to the same total weight.
    """
    is_train = f"`{column}` = 'train'"
    class_counts = summarise(
        df.filter(is_train), _pos=F.sum(LABEL), _neg=F.sum(1 - F.col(LABEL))
    )
    class_size = f"if({LABEL} = 1, _pos, _neg)"
    return join_group_summary(df, class_counts).selectExpr(
        *df.columns,
        f"if({is_train}, (_pos + _neg) / (2 * {class_size}), NULL) AS balanced_weight",
        f"if({is_train}, _neg / {class_size}, NULL) AS positive_weight",
    )


def seeded_hash(key_col: str, salt: str, seed: int = SEED) -> Column:
    """Return a deterministic 64-bit hash of the key. Different salts give independent hashes."""
    return F.xxhash64(F.lit(salt), F.lit(seed), key_col)


def split_stratified(
    df: DataFrame,
    key_col: str,
    strata: Sequence[str],
    test_fraction: float = 0.3,
    seed: int = SEED,
) -> DataFrame:
    """Reproducibly sample exactly ``test_fraction`` of each stratum, rounded half up, into the test set.

    ``key_col`` must be unique. Adds ``stratum_rows``, ``stratum_test_rows`` and ``split``.
    """
    numerator, denominator = as_fraction(test_fraction).as_integer_ratio()
    test_size = F.expr(
        f"(2 * group_size * {numerator} + {denominator}) div {2 * denominator}"
    )
    return with_rank(df, [seeded_hash(key_col, "split", seed), key_col], strata).select(
        *df.columns,
        F.col("group_size").alias("stratum_rows"),
        test_size.alias("stratum_test_rows"),
        _side(F.col("rank") <= test_size).alias("split"),
    )
