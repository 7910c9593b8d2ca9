"""Streaming sinks with exactly-once semantics across restarts."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from cartwise.sources.batches import UpsertTable


def append_to(df: DataFrame, location: str) -> DataStreamWriter:
    """Return an append-mode Parquet writer, whose commit log hides files from uncommitted batches."""
    return (
        df.writeStream.outputMode("append").format("parquet").option("path", location)
    )


def upsert_into(agg_df: DataFrame, table: UpsertTable) -> DataStreamWriter:
    """Return a writer that upserts the updated rows of a streaming aggregation into ``table``."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_applied(batch_id):
            # Force evaluation: Spark only commits aggregation state when the batch is fully computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_id, batch_df)

    return agg_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
