"""Feed a streaming query with unprocessed click log rows, or with changes to a fully refreshed table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.operators.groups import derive, summarise
from cartwise.sources.files import Folder
from cartwise.sources.loads import DEFAULT_BATCHES, LOAD_TIME
from cartwise.sources.scratch import checkpoint
from cartwise.sources.sizing import repartition_for_tasks, estimate_task_count
from cartwise.streaming.lateness import build_final_heartbeat, punctual
from cartwise.streaming.runner import AppendOnlyFolder, StreamRunner


def _get_appendable_folder(raw_df: DataFrame, location: str) -> str | None:
    """Return ``location`` if it is appendable, else None. Single files and table versions are only replaced."""
    is_plain_folder = (
        location.endswith(".parquet")
        and Folder(raw_df.sparkSession, location).is_folder()
    )
    return location if is_plain_folder else None


def _resolve_source_folder(
    runner: StreamRunner, raw_df: DataFrame, folder: str | None, in_order: bool
) -> AppendOnlyFolder | None:
    """Return the settings for streaming the folder directly, or None if the query uses its inbox."""
    source = runner.source(folder if in_order else None)
    if source is None:
        return None
    if source != folder:
        raise ValueError(
            f"{runner.name} follows {source}, so it cannot resume on another table"
        )
    num_files = max(len(raw_df.inputFiles()), 1)
    # Read out-of-order files in a single micro-batch, where their order does not matter.
    return AppendOnlyFolder(
        folder, max(num_files // DEFAULT_BATCHES, 1) if in_order else num_files
    )


def _files_are_in_load_order(raw_df: DataFrame) -> bool:
    """Return whether reading the files by modification time, as Spark does, guarantees load order."""
    files_df = summarise(
        raw_df,
        ["_metadata.file_path", "_metadata.file_modification_time"],
        first=F.min(LOAD_TIME),
        last=F.max(LOAD_TIME),
    )
    # Files with the same modification time may be read in any order, so assume the worst case.
    file_window = Window.orderBy(
        "file_modification_time", F.desc("last"), F.desc("first")
    )
    prev_max_load = F.max("last").over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        derive(files_df, newest_so_far=prev_max_load)
        .filter("first < newest_so_far")
        .isEmpty()
    )


def run_unordered_stream(
    runner: StreamRunner, raw_df: DataFrame, location: str
) -> None:
    """Run an order-independent query over the raw log."""
    source_folder = _resolve_source_folder(
        runner, raw_df, _get_appendable_folder(raw_df, location), in_order=True
    )
    if not source_folder:
        loads_df = checkpoint(summarise(raw_df, [LOAD_TIME], size="count(*)"))
        runner.enqueue(runner.undelivered(raw_df), LOAD_TIME, loads_df)
    runner.run(source_folder)


def run_ordered_stream(
    runner: StreamRunner,
    raw_df: DataFrame,
    events_df: DataFrame,
    location: str,
    is_final: bool,
) -> None:
    """Run a query that requires the raw log in load order. ``events_df`` is the cleaned ``raw_df``.

    The latest load may still grow between runs. Raise before processing anything if a new on-time
    event appears in an older load, because the output it would change has already been finalised.
    """
    store = runner.store
    ledger_name = f"streams/{runner.name}/loads"
    loads_df = summarise(
        punctual(events_df),
        [LOAD_TIME],
        size="count(*)",
        event_datetime="max(event_datetime)",
    )
    if store.has(ledger_name):
        loads_df = checkpoint(loads_df)
        seen_df = store.read(ledger_name).selectExpr(LOAD_TIME, "size AS seen")
        first_new_load_expr = (
            f"min({LOAD_TIME}) FILTER (WHERE size > coalesce(seen, 0))"
        )
        has_new_events, is_out_of_order = summarise(
            loads_df.join(seen_df, LOAD_TIME, "full"),
            has_new=f"{first_new_load_expr} IS NOT NULL",
            is_out_of_order=f"{first_new_load_expr} < max({LOAD_TIME}) FILTER (WHERE seen > 0)",
        ).first()
        if has_new_events and runner.has_ended:
            raise RuntimeError(
                f"The input of {runner.name} was declared ended, so it takes no more rows"
            )
        if is_out_of_order:
            raise ValueError(
                f"Events came in loads that {runner.name} has passed; replay into a new output folder"
            )
    loads_df = store.replace(ledger_name, loads_df)

    folder = _get_appendable_folder(raw_df, location)
    source_folder = _resolve_source_folder(
        runner,
        raw_df,
        folder,
        in_order=folder is not None and _files_are_in_load_order(raw_df),
    )
    if not source_folder:
        runner.enqueue(runner.undelivered(raw_df), LOAD_TIME, loads_df)
    if is_final:
        runner.enqueue_last(build_final_heartbeat(loads_df))
    runner.run(source_folder)


def with_revision_columns(
    df: DataFrame, revision: int = 0, withdrawn: bool = False
) -> DataFrame:
    """Add the changelog columns: a ``revision`` number and a ``withdrawn`` tombstone flag."""
    return derive(df, revision=revision, withdrawn=F.lit(withdrawn))


def get_active_revisions(revisions_df: DataFrame, key: str) -> DataFrame:
    """Return the latest revision for each key, excluding keys whose latest revision is a tombstone."""
    partitioned_df = repartition_for_tasks(
        revisions_df, estimate_task_count(revisions_df), key
    )
    with_latest_df = derive(
        partitioned_df, newest=F.max("revision").over(Window.partitionBy(key))
    )
    return with_latest_df.filter("revision = newest AND NOT withdrawn").drop(
        "revision", "withdrawn", "newest"
    )


def run_revision_stream(
    runner: StreamRunner, df: DataFrame, key: str, time_col: str
) -> None:
    """Run a query on the rows inserted, updated or deleted in a table since the last run."""
    changes_df = with_revision_columns(df)
    if runner.deliveries:
        prev_df = checkpoint(get_active_revisions(runner.delivered(), key))
        deleted_df = with_revision_columns(
            prev_df.join(df, key, "left_anti"), runner.deliveries, withdrawn=True
        )
        changes_df = checkpoint(
            with_revision_columns(df.exceptAll(prev_df), runner.deliveries).unionByName(
                deleted_df
            )
        )
    runner.enqueue(
        changes_df,
        time_col,
        checkpoint(summarise(changes_df, [time_col], size="count(*)")),
    )
    runner.run()
