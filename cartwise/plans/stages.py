"""Resumable end-to-end pipeline from CSV files to predictions."""

import logging
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cartwise.concurrency import run_concurrently
from cartwise.models.conversion import best_model_predictions
from cartwise.operators import (
    catalogue,
    events,
    features,
    funnels,
    hierarchy,
    quality,
    sessions,
)
from cartwise.plans._inputs import origin
from cartwise.sources.csv_feeds import FEEDS, Feed, load_feed
from cartwise.sources.landing import open_delivery
from cartwise.sources.store import TableStore
from cartwise.sources.tables import RAW_TABLE_COLUMNS, require_columns

logger = logging.getLogger(__name__)

# Intermediate table that lets sessions, funnels and features share a single pass over the events.
# It is excluded from the reported row counts.
SUMMARIES = "session_summaries"

# Columns that downstream stages require from each table.
REQUIRED_COLUMNS = {
    **RAW_TABLE_COLUMNS,
    "events_clean": ("event_id", *events.EVENT_COLUMNS),
    SUMMARIES: (
        *sessions.SESSION_COLUMNS,
        *funnels.FUNNEL_COLUMNS,
        "views_so_far",
        "addtocarts_so_far",
    ),
    "session_funnels": funnels.FUNNEL_COLUMNS,
    "ml_features": (*features.KEYS, features.LABEL, *features.FEATURES),
}


class DerivedTableStage(NamedTuple):
    """A stage that builds one stored table from another."""

    table: str
    source: str
    build: Callable[[DataFrame], DataFrame]


def _build_stage_layers(store: TableStore) -> list[list[DerivedTableStage]]:
    """Return layers of derived-table stages in dependency order. Stages in a layer run concurrently."""
    sessionize = partial(sessions.sessionize, tie_break="event_id")
    return [
        [
            DerivedTableStage("events_clean", "events_raw", events.event_table),
            DerivedTableStage(
                "category_tree_clean", "category_tree_raw", hierarchy.category_table
            ),
            DerivedTableStage(
                "item_features", "item_properties_raw", catalogue.item_table
            ),
        ],
        [
            DerivedTableStage("events_sessionized", "events_clean", sessionize),
            DerivedTableStage(
                SUMMARIES, "events_clean", features.sessions_with_early_counts
            ),
        ],
        [
            DerivedTableStage(
                "sessions", SUMMARIES, lambda df: df.select(*sessions.SESSION_COLUMNS)
            ),
            DerivedTableStage(
                "session_funnels",
                SUMMARIES,
                lambda df: df.select(*funnels.FUNNEL_COLUMNS),
            ),
            DerivedTableStage("ml_features", SUMMARIES, features.session_features),
        ],
        [
            DerivedTableStage("kpi_lock", "session_funnels", funnels.kpi_lock),
            DerivedTableStage(
                "test_predictions",
                "ml_features",
                partial(best_model_predictions, store),
            ),
        ],
    ]


class _PipelineRun:
    """A pipeline run that writes a completion marker for each stage under ``runs/<number>``."""

    def __init__(self, store: TableStore, stage_names: Sequence[str], restart: bool):
        last_run_id = max(map(int, store.folder.children("runs")), default=0)
        finished = set(store.folder.children(f"runs/{last_run_id}"))
        should_resume = (
            last_run_id > 0 and not restart and not finished.issuperset(stage_names)
        )
        self.finished = finished if should_resume else set()
        self._store = store
        self._markers = f"runs/{last_run_id if should_resume else last_run_id + 1}"
        store.folder.make(self._markers)
        if should_resume:
            logger.info(
                "Resuming run %d, which has finished %s", last_run_id, sorted(finished)
            )

    def load(self, feed: Feed, paths: Sequence[str]) -> None:
        load_feed(self._store, feed, paths)
        self._store.folder.write_marker(f"{self._markers}/{feed.table}")

    def build(self, stage: DerivedTableStage) -> None:
        source_df = require_columns(
            self._store.read(stage.source), REQUIRED_COLUMNS[stage.source], stage.source
        )
        note = origin(self._store.spark, self._store.folder.location)
        self._store.replace(stage.table, stage.build(source_df), note=note)
        self._store.folder.write_marker(f"{self._markers}/{stage.table}")


def run_all_stages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    restart: bool = False,
    stop_after: str | None = None,
) -> DataFrame:
    """Run the pipeline from the CSV export to predictions and return each stage's row count.

    A run that failed or was ended by ``stop_after`` resumes with its unfinished stages, unless
    ``restart`` is set. After a complete run, the next one overwrites every table.
    """
    store = TableStore(spark, output_dir)
    layers = _build_stage_layers(store)
    stage_names = [feed.table for feed in FEEDS] + [
        stage.table for layer in layers for stage in layer
    ]
    if stop_after is not None and stop_after not in stage_names:
        raise ValueError(
            f"Unknown stage {stop_after!r}; the stages are {', '.join(stage_names)}"
        )
    selected_stages = (
        stage_names[: stage_names.index(stop_after) + 1] if stop_after else stage_names
    )

    run = _PipelineRun(store, stage_names, restart)
    pending_stages = set(selected_stages) - run.finished
    feeds = [feed for feed in FEEDS if feed.table in pending_stages]
    if feeds:
        with open_delivery(spark, data_dir, feeds) as feed_paths:
            run_concurrently(
                spark,
                *[partial(run.load, feed, feed_paths[feed.name]) for feed in feeds],
            )
    for layer in layers:
        run_concurrently(
            spark,
            *[
                partial(run.build, stage)
                for stage in layer
                if stage.table in pending_stages
            ],
        )
    counts_df = quality.row_counts(
        {name: store.read(name) for name in selected_stages if name != SUMMARIES}
    )
    return counts_df.withColumnRenamed("table_name", "stage")
