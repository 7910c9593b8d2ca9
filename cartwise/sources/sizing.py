"""Scale the number of shuffle tasks with input size to keep per-task memory bounded.

Compressed events expand roughly 50x in a stage's sorts and hash tables. Adaptive query execution only sees
compressed sizes, and never gives an aggregate or a window more tasks than the session's shuffle partitions.
"""

import math
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from statistics import mean
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from cartwise.session import get_shuffle_partitions, temporary_setting
from cartwise.sources.files import Folder

TASK_BYTES_SETTING = "spark.cartwise.inputBytesPerTask"

_DEFAULT_TASK_BYTES = 4 << 20
_MAX_TASKS = 20_000
_MAX_SAMPLED_FILES = 32


def estimate_task_count(df: DataFrame) -> int | None:
    """Estimate the task count from input file sizes. Return None if one task per core is enough.

    Only file metadata is read, and long file lists are sampled. The estimate affects load balancing only.
    """
    spark = df.sparkSession
    files = [] if df.isStreaming else sorted(df.inputFiles())
    if not files:
        return None
    sampled_files = files[:: math.ceil(len(files) / _MAX_SAMPLED_FILES)]
    estimated_bytes = len(files) * mean(
        Folder(spark, unquote(file)).size() for file in sampled_files
    )
    tasks = math.ceil(
        estimated_bytes
        / int(spark.conf.get(TASK_BYTES_SETTING, str(_DEFAULT_TASK_BYTES)))
    )
    shuffle_partitions = get_shuffle_partitions(spark)
    if tasks <= min(shuffle_partitions, spark.sparkContext.defaultParallelism):
        return None
    return min(tasks, max(_MAX_TASKS, shuffle_partitions))


def repartition_for_tasks(df: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into ``tasks`` partitions. If ``tasks`` is None, leave partitioning to Spark."""
    return df.repartition(tasks, *keys) if tasks else df


@contextmanager
def shuffles_over(spark: SparkSession, tasks: int | None) -> Iterator[None]:
    """Temporarily use ``tasks`` shuffle partitions with AQE coalescing disabled. No-op if ``tasks`` is None."""
    with ExitStack() as stack:
        if tasks:
            stack.enter_context(
                temporary_setting(spark, "spark.sql.shuffle.partitions", str(tasks))
            )
            coalesce_setting = "spark.sql.adaptive.coalescePartitions.enabled"
            stack.enter_context(temporary_setting(spark, coalesce_setting, "false"))
        yield
