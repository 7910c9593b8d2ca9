"""Range partitioning of a sort key into ranges of roughly equal size.

A window function processes each group in one task, which fails on skewed data where one model, item
or visitor accounts for much of a table. Adding the range id to the window's partition key splits such
a group into ordered ranges. The caller then propagates a small summary across each range boundary.

``repartitionByRange`` is unsuitable because it resamples on every evaluation, so the pass that
aggregates the ranges and the pass that ranks their rows would use different boundaries.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.functions.arithmetic import indicator
from cartwise.functions.expressions import Expression, named
from cartwise.operators.groups import summarise
from cartwise.session import get_shuffle_partitions
from cartwise.sources.scratch import checkpoint

RANGE_COL = "_range"
MIN_RANGE_ROWS_SETTING = "spark.cartwise.minRowsPerRange"

_MIN_RANGE_ROWS = 5_000
_MAX_RANGES = 16_384
_RANGES_PER_PARTITION = 8
_SAMPLES_PER_RANGE = 20


@dataclass(frozen=True)
class KeyRanges:
    """Range boundaries (``cuts``) over an ascending sort key.

    The boundaries are literals in the plan, so range assignment is deterministic across passes and task
    retries. There are fewer than 16,384 of them, which bounds the size of the related broadcasts.
    """

    spark: SparkSession
    key: Column
    key_type: str
    cuts: list[str]

    @classmethod
    def balanced(cls, df: DataFrame, keys: Sequence[Expression]) -> "KeyRanges":
        """Choose boundaries from a sample of about 20 keys per range. The sample affects balance only.

        The input is scanned once and sampled at the rate the minimum range size requires. The sample
        size gives an estimate of the row count, and the sample is downsampled if the ranges can be larger.
        """
        spark = df.sparkSession
        key = _build_sort_key(keys)
        fraction = min(1.0, _SAMPLES_PER_RANGE / _get_min_range_rows(spark))
        sampled_keys = checkpoint(df.select(key.alias("key")).sample(fraction, seed=0))
        sample_size = sampled_keys.count()
        num_ranges = _get_num_ranges(spark, round(sample_size / fraction))
        boundaries = []
        if num_ranges > 1:
            sample = summarise(
                sampled_keys.sample(
                    min(1.0, num_ranges * _SAMPLES_PER_RANGE / sample_size), seed=1
                ),
                keys=F.sort_array(F.collect_list("key")),
                step=f"ceil(count(*) / {num_ranges})",
            )
            evenly_spaced = (
                "filter(keys, (key, index) -> index > 0 AND index % step = 0)"
            )
            boundaries = sample.selectExpr(
                f"transform({evenly_spaced}, cut -> to_json(cut))"
            ).first()[0]
        return cls(spark, key, sampled_keys.dtypes[0][1], boundaries)

    @classmethod
    def at(
        cls, df: DataFrame, key_expr: Expression, boundaries: Sequence[int]
    ) -> "KeyRanges":
        """Create ranges over a single integer key, starting a new one at each ascending boundary."""
        key = _build_sort_key([key_expr])
        literals = [json.dumps({"k0": boundary}) for boundary in boundaries]
        return cls(df.sparkSession, key, df.select(key).dtypes[0][1], literals)

    @property
    def count(self) -> int:
        """The number of ranges."""
        return len(self.cuts) + 1

    def place(self, df: DataFrame) -> DataFrame:
        """Add each row's range id: the number of boundaries at or below its key.

        A binary search resolves one bit per step, and each step embeds only the boundaries it may need.
        """
        # Cast the key once to match the boundaries' nullability, avoiding a cast in every comparison.
        df = df.withColumns({RANGE_COL: F.lit(0), "_key": self.key.cast(self.key_type)})
        for bit in reversed(range(len(self.cuts).bit_length())):
            midpoints = self._literal(self.cuts[2**bit - 1 :: 2 ** (bit + 1)])
            in_upper_half = indicator(F.get(midpoints, RANGE_COL) <= F.col("_key"))
            df = df.withColumn(RANGE_COL, F.expr(f"2 * {RANGE_COL}") + in_upper_half)
        return df.drop("_key")

    def cut_groups(self, key_col: str) -> DataFrame:
        """Return each range id after the first, with the leading key that may span its lower boundary."""
        boundaries = self.spark.tvf.posexplode(self._literal(self.cuts))
        return boundaries.selectExpr(
            f"pos + 1 AS {RANGE_COL}", f"col.k0 AS `{key_col}`"
        )

    def rows_of_cut_groups(self, df: DataFrame, key_col: str) -> DataFrame:
        """Return the rows whose leading key, ``key_col``, may span several ranges, with their range ids."""
        boundary_keys = F.broadcast(self.cut_groups(key_col).select(key_col))
        return self.place(df.join(boundary_keys, key_col, "left_semi"))

    def _literal(self, boundaries: Sequence[str]) -> Column:
        return F.from_json(
            F.lit(f"[{','.join(boundaries)}]"), f"array<{self.key_type}>"
        )


def _build_sort_key(exprs: Sequence[Expression]) -> Column:
    return F.struct(*named({f"k{index}": expr for index, expr in enumerate(exprs)}))


def _get_min_range_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_RANGE_ROWS_SETTING, str(_MIN_RANGE_ROWS)))


def _get_num_ranges(spark: SparkSession, num_rows: int) -> int:
    """Choose the range count, allowing several per shuffle partition to even out hash partitioning."""
    max_ranges = min(get_shuffle_partitions(spark) * _RANGES_PER_PARTITION, _MAX_RANGES)
    return max(1, min(num_rows // _get_min_range_rows(spark), max_ranges))
