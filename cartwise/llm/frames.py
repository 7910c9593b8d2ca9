"""DataFrame helpers shared by the corpus operators."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.session import temporary_setting
from cartwise.sources.scratch import checkpoint, new_scratch_folder, staging_folder

BROADCAST_BYTES_SETTING = "spark.cartwise.llm.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 << 20
_ARROW_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4 << 20
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Materializer = Callable[[DataFrame], DataFrame]


def sanitize_text(column_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column_name).cast("string"), F.lit("")))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` cast to long and ``text`` cleaned by :func:`sanitize_text`."""
    return documents.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))


def unique_column_name(rows: DataFrame, name: str, *other_dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of the given DataFrames."""
    existing_names = {
        column.lower() for df in (rows, *other_dfs) for column in df.columns
    }
    while name in existing_names:
        name += "_"
    return name


def use_small_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 4 MB, unless the session already sets a limit.

    Spark's default suits narrow rows. With documents it makes every worker hold hundreds of megabytes.
    """
    if spark.conf.get(_ARROW_BYTES_SETTING, None) is None:
        spark.conf.set(_ARROW_BYTES_SETTING, str(_ARROW_BATCH_BYTES))


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame just read from files if it has too few partitions to keep the cores busy."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def stored(rows: DataFrame, location: str | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet, by default in the shared scratch directory, and read it back.

    The shuffle files are not needed after the write, so Spark is configured to clean them up immediately.
    """
    spark = rows.sparkSession
    location = location or new_scratch_folder(spark)
    with temporary_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        rows.write.parquet(location, compression="zstd")
    return spark.read.schema(rows.schema).parquet(location)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer like :func:`stored` whose tables are deleted when the context exits."""
    with staging_folder(spark) as folder:
        yield lambda rows: stored(rows, folder.path(uuid.uuid4().hex))


def is_broadcastable(rows: DataFrame, extra_bytes: Column | None = None) -> bool:
    """Return whether a DataFrame's estimated size is within the broadcast threshold (32 MB by default).

    ``extra_bytes`` is the per-row size of strings and arrays. This triggers a Spark job, so ``rows``
    should be cheap to read.
    """
    threshold = int(
        rows.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)
        )
    )
    variable_bytes = (
        F.lit(0) if extra_bytes is None else F.coalesce(extra_bytes, F.lit(0))
    )
    estimated_bytes = (
        rows.agg(F.sum(variable_bytes + 8 * (len(rows.columns) + 1))).first()[0] or 0
    )
    return estimated_bytes <= threshold


def broadcast_if_small(rows: DataFrame, extra_bytes: Column | None = None) -> DataFrame:
    """Add a broadcast hint if :func:`is_broadcastable` is true; larger inputs use a shuffle join."""
    return F.broadcast(rows) if is_broadcastable(rows, extra_bytes) else rows


def deduplicate_by_id(
    documents: DataFrame, also_equal: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate on ``doc_id`` and the ``also_equal`` columns, keeping a row whose text sorts first.

    All rows with a null ID are kept. Texts are compared only for duplicate IDs.
    """
    id_counts = documents.filter(F.col("doc_id").isNotNull()).groupBy("doc_id").count()
    duplicate_ids = checkpoint(id_counts.filter(F.col("count") > 1).select("doc_id"))
    if duplicate_ids.isEmpty():
        return documents
    duplicate_ids = broadcast_if_small(duplicate_ids)
    duplicate_groups = documents.join(duplicate_ids, "doc_id", "semi").groupBy(
        "doc_id", *also_equal
    )
    deduplicated_docs = duplicate_groups.agg(
        F.min_by(F.struct("*"), sanitize_text()).alias("row")
    ).select("row.*")
    return documents.join(duplicate_ids, "doc_id", "anti").unionByName(
        deduplicated_docs
    )
