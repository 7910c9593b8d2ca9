"""Test that salted joins match unsalted joins and reduce skew when one key has a third of the rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cartwise.llm.lookups import join_lookup, salted_join
from cartwise.session import temporary_setting


def make_skewed_df(spark, hot_key, n_rows):
    join_key = F.when(F.col("id") % 3 == 0, F.lit(hot_key).cast("long")).otherwise(
        F.col("id")
    )
    return spark.range(n_rows, numPartitions=2).withColumn("key", join_key)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_regardless_of_key_counts(
    spark, nothing_is_small, how
):
    skewed_df = (
        make_skewed_df(spark, 7, 90)
        .union(make_skewed_df(spark, None, 90))
        .withColumn("salt", F.lit("own"))
    )
    lookup_df = spark.createDataFrame(
        [(7, "a"), (7, "b"), (8, "c"), (None, "d")], "key long, salt_ string"
    )
    expected_df = skewed_df.join(lookup_df, "key", how)
    for key_counts_df in (
        None,
        spark.createDataFrame([(8, 1_000)], "key long, n long"),
    ):
        actual_df = salted_join(
            skewed_df,
            lookup_df,
            ["key"],
            spread_by=["id"],
            how=how,
            tally=key_counts_df,
        )
        assert actual_df.columns == expected_df.columns
        assert Counter(actual_df.collect()) == Counter(expected_df.collect())
    assert (
        salted_join(
            skewed_df.limit(0), lookup_df, ["key"], spread_by=["id"], how=how
        ).collect()
        == []
    )


@pytest.mark.parametrize("hot_key", [7, None])
def test_hot_key_is_split_across_partitions_without_aqe(
    spark, nothing_is_small, hot_key
):
    df = make_skewed_df(spark, hot_key, 30_000)
    lookup_df = spark.range(30_000).toDF("key")
    with (
        temporary_setting(spark, "spark.sql.adaptive.enabled", "false"),
        temporary_setting(spark, "spark.sql.shuffle.partitions", "60"),
    ):
        unsalted_sizes, salted_sizes = (
            Counter(joined_df.select(F.spark_partition_id()).toArrow()[0].to_pylist())
            for joined_df in (
                df.join(lookup_df, "key", "left"),
                join_lookup(df, lookup_df, ["key"], ["id"], "left"),
            )
        )
    assert unsalted_sizes.total() == salted_sizes.total() == 30_000
    assert max(unsalted_sizes.values()) > 10_000 and max(salted_sizes.values()) < 2_500


def test_salted_join_rejects_unsupported_join_type_and_mismatched_key_types(spark):
    df = make_skewed_df(spark, 7, 3)
    with pytest.raises(ValueError, match="inner or left"):
        salted_join(df, df.select("key"), ["key"], spread_by=["id"], how="full")
    with pytest.raises(ValueError, match="same types"):
        salted_join(df, df.select(F.col("key").cast("int")), ["key"], spread_by=["id"])
