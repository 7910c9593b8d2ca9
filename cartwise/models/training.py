"""Training data preparation shared by all learners."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import cache
from threading import Lock
from typing import Any

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.functions.arithmetic import total
from cartwise.models.encoding import FEATURES_COL, Encoding
from cartwise.operators.features import FEATURES, LABEL, validate_features
from cartwise.operators.groups import summarise
from cartwise.sources.scratch import checkpoint
from cartwise.sources.tables import require_columns

# Number of equal-width time buckets in the training period. The validation split falls on a bucket boundary.
_TIME_STEPS = 65_536

_MIN_ROWS_PER_TASK = 10_000
_MAX_ROWS_PER_TASK = 2_000_000

# Sampling from deduplicated rows adds several jobs per tree, so it only pays off at or above these thresholds.
_MIN_ROWS_TO_DEDUPLICATE = 1_000_000
_MIN_DUPLICATION_FACTOR = 3


@dataclass(frozen=True)
class TrainingSet:
    """Training data with features, a binary ``label`` and a ``moment`` column for chronological ordering."""

    rows: DataFrame
    encoding: Encoding
    positives: int
    negatives: int
    _shared: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    @classmethod
    def of(
        cls, train: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL
    ) -> "TrainingSet":
        """Build a training set from a materialised DataFrame with ``session_start`` and a 0/1 label."""
        validate_features(features, also_denied=[label])
        require_columns(
            train, [*features, label, "session_start"], "The training table"
        )
        # Use a hash of the whole row to break ties between sessions that start in the same second.
        sort_key = (
            F.unix_seconds("session_start")
            + F.pmod(F.xxhash64(*train.columns), 2**20) / 2**20
        )
        df = train.select(
            *features, F.col(label).alias("label"), sort_key.alias("moment")
        )
        positives, negatives = summarise(
            df, positives=total("label"), negatives=total("1 - label")
        ).first()
        if not positives + negatives:
            raise ValueError("The training table is empty")
        return cls(df, Encoding.fit(df, features), positives, negatives)

    @property
    def size(self) -> int:
        """The number of training rows."""
        return self.positives + self.negatives

    def balanced_weights(self) -> tuple[float, float]:
        """Return the (negative, positive) class weights that give each class a total of ``size / 2``."""
        return self.size / (2 * self.negatives), self.size / (2 * self.positives)

    def is_latest(self, fraction: float) -> Column:
        """Flag the most recent ``fraction`` of rows: at least one and never all, however short the period."""
        return self._once(f"latest {fraction}", lambda: self._latest(fraction))

    def _latest(self, fraction: float) -> Column:
        start, end = self.rows.agg(F.min("moment"), F.max("moment")).first()
        time_bucket = F.floor(
            (F.col("moment") - start) / ((end - start) or 1) * _TIME_STEPS
        )
        cutoff = self.rows.agg(F.percentile(time_bucket, 1 - fraction)).first()[0]
        return time_bucket > min(cutoff, _TIME_STEPS - 1)

    def _once(self, cache_key: str, compute: Callable[[], Any]) -> Any:
        """Memoise ``compute`` under a lock so concurrent learners share a single pass over the data."""
        lock, cached_compute = self._shared.setdefault(
            cache_key, (Lock(), cache(compute))
        )
        with lock:
            return cached_compute()

    def _marked(self, validation: Column | None) -> DataFrame:
        return self.rows.withColumn(
            "validation", F.lit(False) if validation is None else validation
        )

    def _folded(self, validation: Column | None) -> DataFrame:
        flagged = self._marked(validation).drop("moment")
        deduplicated = summarise(flagged, flagged.columns, copies="count(*)")
        return self._once(f"folded {validation}", lambda: checkpoint(deduplicated))

    def folds_well(self, validation: Column | None = None) -> bool:
        """Return whether there are enough rows and duplicates to justify deduplicating before sampling."""
        is_large = self.size >= _MIN_ROWS_TO_DEDUPLICATE
        return (
            is_large
            and self.size >= _MIN_DUPLICATION_FACTOR * self._folded(validation).count()
        )

    def examples(
        self,
        stages: Sequence[Transformer],
        class_weights: tuple[float, float],
        fold: bool,
        validation: Column | None = None,
    ) -> DataFrame:
        """Return weighted feature vectors, checkpointed so that executor loss only requires a re-read.

        Most sessions have duplicate features. With ``fold``, identical rows are deduplicated and their
        weights summed. This makes each pass cheaper and is equivalent for learners that do not sample rows.
        """
        df = (
            self._folded(validation)
            if fold
            else self._marked(validation).withColumn("copies", F.lit(1))
        )
        # Seeded sampling depends on partitioning and row order, so derive both from the data alone.
        row_count = df.count() if fold else self.size
        num_partitions = math.ceil(
            max(
                math.sqrt(row_count / _MIN_ROWS_PER_TASK),
                row_count / _MAX_ROWS_PER_TASK,
            )
        )
        partitioned = df.repartition(num_partitions, *df.columns).sortWithinPartitions(
            *df.columns
        )

        negative_weight, positive_weight = class_weights
        weight_expr = f"copies * if(label = 1, {positive_weight!r}D, {negative_weight!r}D) AS weight"
        vectors = PipelineModel(list(stages)).transform(partitioned)
        return checkpoint(
            vectors.selectExpr(
                FEATURES_COL, "label", "validation", "copies", weight_expr
            )
        )
