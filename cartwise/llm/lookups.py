"""Lookup joins that handle skewed join keys.

Adaptive query execution does not reliably detect this skew. Above 2,000 shuffle partitions, Spark by
default records only the mean size of a map task's blocks under 100 MB, which hides a hot key that is
spread across all map tasks.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.llm.frames import is_broadcastable, unique_column_name
from cartwise.session import get_shuffle_partitions

_BUCKETS_PER_PARTITION = 32


def _compute_salt_factors(tally: DataFrame, join_keys: Sequence[str]) -> Column | None:
    """Return an expression for the number of salt values per key, or None if no key needs salting.

    Rows are counted per hash bucket rather than per key, which keeps the shuffle tiny. A bucket is hot
    if it has more rows than the average partition, so there are fewer hot buckets than partitions.
    """
    n_partitions = get_shuffle_partitions(tally.sparkSession)
    bucket = F.pmod(
        F.xxhash64(*join_keys), F.lit(_BUCKETS_PER_PARTITION * n_partitions)
    )
    bucket_counts = tally.groupBy(bucket).agg(F.sum("n")).toArrow()
    bucket_ids, row_counts = (column.to_numpy() for column in bucket_counts.columns)
    salt_factors = np.ceil(row_counts / max(row_counts.sum() / n_partitions, 1)).astype(
        np.int32
    )
    if not (salt_factors > 1).any():
        return None
    factor_by_bucket = F.map_from_arrays(
        F.lit(bucket_ids[salt_factors > 1]), F.lit(salt_factors[salt_factors > 1])
    )
    return F.coalesce(F.try_element_at(factor_by_bucket, bucket), F.lit(1))


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    tally: DataFrame | None = None,
) -> DataFrame:
    """Run an ``inner`` or ``left`` join on ``join_keys``, salting hot keys to spread them across tasks.

    The salt is a hash of the ``spread_by`` columns, so it is deterministic across task retries. A hot
    key's lookup rows are replicated for every salt value, which grows the lookup by at most about 3%.
    Counting rows takes an extra scan of ``df``, unless a cheaper ``tally`` of keys and row counts ``n``
    is provided. The counts only affect partition balance, so they may be approximate.
    """
    if how not in ("inner", "left"):
        raise ValueError("A salted join is either inner or left")
    if df.select(*join_keys).dtypes != lookup.select(*join_keys).dtypes:
        raise ValueError(
            "Keys must have the same types on both sides, or their hashes would differ"
        )
    salt_factor = _compute_salt_factors(
        df.select(*join_keys, F.lit(1).alias("n")) if tally is None else tally,
        join_keys,
    )
    if salt_factor is None:
        return df.join(lookup, list(join_keys), how)
    salt_col = unique_column_name(df, "salt", lookup)
    salted_df = df.withColumn(
        salt_col, F.pmod(F.xxhash64(*spread_by), salt_factor).cast("int")
    )
    replicated_lookup = lookup.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), salt_factor - 1))
    )
    return salted_df.join(replicated_lookup, [*join_keys, salt_col], how).drop(salt_col)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    extra_bytes: Column | None = None,
) -> DataFrame:
    """Use a broadcast join if the lookup :func:`is_broadcastable`, otherwise a :func:`salted_join`."""
    if is_broadcastable(lookup, extra_bytes):
        return df.join(F.broadcast(lookup), list(join_keys), how)
    return salted_join(df, lookup, join_keys, spread_by, how)
