"""Jobs that run the streaming operators until all available clickstream data is processed.

When rerun with the same ``output_dir``, they resume from their checkpoints.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.models import conversion
from cartwise.operators.events import clean_events
from cartwise.operators.features import KEYS
from cartwise.operators.scores import HIGH_RISK, SCORE_COL
from cartwise.plans._inputs import read_stored_features
from cartwise.session import temporary_setting
from cartwise.sources.batches import UpsertTable
from cartwise.sources.loads import LOAD_TIME
from cartwise.sources.store import TableStore
from cartwise.sources.tables import read_table, get_table_location
from cartwise.streaming import feeds
from cartwise.streaming.abandonment import (
    MERGE_BEFORE_SHUFFLE_SETTING,
    detect_abandoned_carts,
)
from cartwise.streaming.activity import hourly_activity
from cartwise.streaming.decisions import DecisionCounter
from cartwise.streaming.runner import Query, StreamRunner
from cartwise.streaming.sinks import append_to, upsert_into

# The only clickstream columns needed for streaming counts and sessionization.
ACTIVITY_COLUMNS = ("event_ts_ms", "visitorid", "event", LOAD_TIME)


def _clean_raw_events(raw_df: DataFrame) -> DataFrame:
    missing_columns = {
        name: F.lit(None)
        for name in ("itemid", "transactionid")
        if name not in raw_df.columns
    }
    return clean_events(raw_df.withColumns(missing_columns), keep=[LOAD_TIME])


def _run_unordered_stream(
    store: TableStore, name: str, query: Query, raw_df: DataFrame, data_dir: str
) -> None:
    location = get_table_location(store.spark, data_dir, "events_raw")
    feeds.run_unordered_stream(
        StreamRunner(store, name, raw_df.schema, query), raw_df, location
    )


def _run_ordered_stream(
    store: TableStore, name: str, query: Query, data_dir: str, final: bool
) -> None:
    raw_df = read_table(store.spark, data_dir, "events_raw", ACTIVITY_COLUMNS)
    location = get_table_location(store.spark, data_dir, "events_raw")
    feeds.run_ordered_stream(
        StreamRunner(store, name, raw_df.schema, query),
        raw_df,
        _clean_raw_events(raw_df),
        location,
        final,
    )


def stream_clean_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean events as they arrive and append each to the event table exactly once."""
    store = TableStore(spark, output_dir)
    raw_df = read_table(spark, data_dir, "events_raw")
    sink_path = store.folder.path("live_events.parquet")
    _run_unordered_stream(
        store,
        "live_events",
        lambda df: append_to(_clean_raw_events(df), sink_path),
        raw_df,
        data_dir,
    )
    return spark.read.schema(_clean_raw_events(raw_df).schema).parquet(sink_path)


def stream_hourly_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert hourly view, add-to-cart and purchase counts, updating past hours when late events arrive."""
    store = TableStore(spark, output_dir)
    raw_df = read_table(spark, data_dir, "events_raw", ACTIVITY_COLUMNS)

    def aggregate_hourly(df: DataFrame) -> DataFrame:
        return hourly_activity(_clean_raw_events(df))

    table = UpsertTable(
        store, "hourly_activity", ["hour_start"], aggregate_hourly(raw_df).schema
    )
    _run_unordered_stream(
        store,
        "hourly_activity",
        lambda df: upsert_into(aggregate_hourly(df), table),
        raw_df,
        data_dir,
    )
    return table.fold()


def stream_cart_abandonment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    final: bool = True,
) -> DataFrame:
    """Emit a reminder trigger when a session with a cart and no purchase is inactive for 30 minutes.

    Pass ``final=False`` if more loads will follow, to leave the last sessions open.
    """
    store = TableStore(spark, output_dir)
    raw_df = read_table(spark, data_dir, "events_raw")

    def build_reminders(df: DataFrame) -> DataFrame:
        return detect_abandoned_carts(_clean_raw_events(df))

    sink_path = store.folder.path("cart_reminders.parquet")
    with temporary_setting(spark, MERGE_BEFORE_SHUFFLE_SETTING, "true"):
        _run_ordered_stream(
            store,
            "cart_reminders",
            lambda df: append_to(build_reminders(df), sink_path),
            data_dir,
            final,
        )
    return spark.read.schema(build_reminders(raw_df).schema).parquet(sink_path)


def stream_decision_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    final: bool = True,
) -> DataFrame:
    """Emit activity counts for each session's first five minutes without waiting for it to end.

    Pass ``final=False`` if more loads will follow, to leave the last sessions open.
    """
    store = TableStore(spark, output_dir)
    counter = DecisionCounter(store, "decision_counts")
    _run_ordered_stream(
        store,
        "decision_counts",
        lambda df: counter.sink(_clean_raw_events(df)),
        data_dir,
        final,
    )
    return counter.results()


def stream_session_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = "logistic",
) -> DataFrame:
    """Score incoming feature rows with a saved model and flag sessions at high risk of not converting.

    The model is trained first unless it exists in the output directory. Late events can change or
    renumber sessions, so a resumed run appends new revisions of their scores and returns the latest.
    """
    store = TableStore(spark, output_dir)
    features_df = read_stored_features(spark, data_dir)
    model = conversion.load_or_train(store, model_name, features_df)

    def score(df: DataFrame) -> DataFrame:
        is_high_risk = (F.col("risk_score") >= HIGH_RISK).alias("is_high_risk")
        scored_df = conversion.score_sessions(model, df)
        return scored_df.select(
            *KEYS, SCORE_COL, "risk_score", is_high_risk, "revision", "withdrawn"
        )

    sink_path = store.folder.path("live_scores.parquet")
    revisions_df = feeds.with_revision_columns(features_df)
    runner = StreamRunner(
        store,
        "live_scores",
        revisions_df.schema,
        lambda df: append_to(score(df), sink_path),
    )
    feeds.run_revision_stream(runner, features_df, "session_id", "session_start")
    return feeds.get_active_revisions(
        spark.read.schema(score(revisions_df).schema).parquet(sink_path), "session_id"
    )
