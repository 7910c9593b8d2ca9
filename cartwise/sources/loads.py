"""Incrementally merge an append-only log into a table, handling late and out-of-order rows.

A load is the set of rows that share a load timestamp. A ledger records each load's row count and batch ID,
so new loads, even backdated ones, and loads that have gained rows are never skipped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.operators.groups import broadcast_if_small, summarise
from cartwise.operators.ranges import RANGE_COL, KeyRanges
from cartwise.sources.batches import UpsertTable
from cartwise.sources.scratch import checkpoint

LOAD_TIME = "load_timestamp"
DEFAULT_BATCHES = 3

Merge = Callable[[DataFrame | None, DataFrame], DataFrame]
"""A function that merges the existing rows for a batch's keys, if any, with the batch's raw rows."""


def compute_batch_boundaries(
    df: DataFrame, time_col: str, num_batches: int = DEFAULT_BATCHES
) -> KeyRanges:
    """Split distinct timestamps into ``num_batches`` ranges, or one per timestamp if there are fewer."""
    ts_micros = F.unix_micros(time_col)
    quantiles = F.percentile_approx(
        ts_micros, [(index + 1) / num_batches for index in range(num_batches)]
    )
    batch_ends, max_ts = df.agg(quantiles, F.max(ts_micros)).first()
    return KeyRanges.at(
        df,
        ts_micros,
        sorted({end + 1 for end in (batch_ends or [])[:-1] if end < max_ts}),
    )


def apply_loads(
    table: UpsertTable,
    raw_df: DataFrame,
    merge: Merge,
    num_batches: int = DEFAULT_BATCHES,
) -> None:
    """Upsert unprocessed rows of the raw log into the table, in batches ordered by load time."""
    store = table.store
    ledger_name = f"{table.name}_changes/loads"
    loads_df = summarise(raw_df, [LOAD_TIME], size="count(*)")
    if table.last_batch() is None:
        loads_df = checkpoint(loads_df).withColumn("batch", F.lit(None).cast("int"))
    else:
        applied_df = store.read(ledger_name).filter(
            F.col("batch") <= table.last_batch()
        )
        loads_df = checkpoint(
            loads_df.join(
                applied_df.withColumnRenamed("size", "applied"), LOAD_TIME, "full"
            )
        )
        _reprocess_partial_loads(table, raw_df, merge, loads_df)
        loads_df = loads_df.selectExpr(
            LOAD_TIME, "greatest(size, applied) AS size", "batch"
        )

    next_batch_id = 0 if table.last_batch() is None else table.last_batch() + 1
    batched_df = compute_batch_boundaries(
        loads_df.filter("batch IS NULL"), LOAD_TIME, num_batches
    ).place(loads_df)
    ledger_df = batched_df.selectExpr(
        LOAD_TIME, "size", f"coalesce(batch, {next_batch_id} + {RANGE_COL}) AS batch"
    )
    pending_df = store.replace(ledger_name, ledger_df).filter(
        F.col("batch") >= next_batch_id
    )
    ts_expr = (
        f"coalesce(unix_micros({LOAD_TIME}), raise_error('A row has no {LOAD_TIME}'))"
    )
    bounds_df = summarise(
        pending_df, ["batch"], start=f"min({ts_expr})", end=f"max({ts_expr})"
    )
    for batch_id, start, end in sorted(bounds_df.collect()):
        batch_df = raw_df.filter(
            f"{LOAD_TIME} BETWEEN timestamp_micros({start}) AND timestamp_micros({end})"
        )
        if next_batch_id:
            batch_df = batch_df.join(
                broadcast_if_small(pending_df), LOAD_TIME, "left_semi"
            )
        table.upsert(
            batch_id, merge(table.rows_for(batch_df) if batch_id else None, batch_df)
        )


def _reprocess_partial_loads(
    table: UpsertTable, raw_df: DataFrame, merge: Merge, loads_df: DataFrame
) -> None:
    """Recompute the rows for all keys in partially applied loads. This is idempotent."""
    partial_df = loads_df.filter("size > applied")
    if partial_df.isEmpty():
        return
    if not loads_df.filter("coalesce(size, 0) < applied").isEmpty():
        raise ValueError(
            f"A load of {table.name} has grown, but earlier rows that it builds on are gone"
        )
    keys_df = (
        raw_df.join(broadcast_if_small(partial_df), LOAD_TIME, "left_semi")
        .select(*table.key)
        .distinct()
    )
    history_df = raw_df.join(
        broadcast_if_small(loads_df.filter("applied IS NOT NULL")),
        LOAD_TIME,
        "left_semi",
    )
    affected_df = history_df.join(broadcast_if_small(keys_df), table.key, "left_semi")
    table.upsert(table.last_batch() + 1, merge(None, affected_df))
