"""Tests for ranks, as-of joins and quantiles against brute-force implementations.

Key ranges are kept small so that almost every group spans a range boundary.
"""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pytest import approx

from cartwise.operators.ordered import join_as_of, with_rank, trailing_mean
from cartwise.operators.quantiles import cumulative_counts, quantile
from cartwise.operators.ranges import RANGE_COL, KeyRanges
from tests.helpers import collect_by_key

pytestmark = pytest.mark.usefixtures("tiny_ranges")

group_key_strategy = st.sampled_from(["hot", "hot", "hot", "", "é", None])
numbers = st.integers(-3, 3)


@given(
    st.lists(st.tuples(group_key_strategy, numbers, numbers), min_size=30, max_size=80),
    st.sampled_from([None, 25]),
)
def test_ranks_and_running_totals(spark, generated_rows, top_percent):
    rows = [(row_id, *row) for row_id, row in enumerate(generated_rows)]
    expected = {}
    for group_key in {row[1] for row in rows}:
        group_rows = sorted(
            (row for row in rows if row[1] == group_key),
            key=lambda row: (-row[2], row[0]),
        )
        amounts = [row[3] for row in group_rows]
        top_rows = (
            group_rows[: max(len(group_rows) * top_percent // 100, 1)]
            if top_percent
            else group_rows
        )
        for rank, row in enumerate(top_rows, start=1):
            expected[row[0]] = (
                rank,
                len(group_rows),
                sum(amounts[:rank]),
                sum(amounts),
            )

    df = spark.createDataFrame(rows, "id int, team string, score int, amount int")
    result = with_rank(
        df, ["-score", "id"], ["team"], {"amount": "amount"}, top_percent
    ).collect()
    assert len(result) == len(expected)
    assert {
        r.id: (r.rank, r.group_size, r.amount_so_far, r.amount_total) for r in result
    } == expected


@given(
    st.lists(st.tuples(group_key_strategy, numbers), min_size=30, max_size=60),
    st.dictionaries(
        st.tuples(group_key_strategy, numbers), st.none() | numbers, min_size=8
    ),
)
def test_as_of_join_returns_latest_value_at_or_before_each_row(spark, lookups, changes):
    def get_value_as_of(key, time):
        history = [
            (t, v)
            for (k, t), v in changes.items()
            if k == key and t <= time and v is not None
        ]
        return max(history)[1] if history and key is not None else None

    change_rows = [(*key_and_time, value) for key_and_time, value in changes.items()]
    result = join_as_of(
        spark.createDataFrame(lookups, "item string, time long"),
        spark.createDataFrame(change_rows, "item string, time long, price int"),
        "item",
        "time",
    )
    assert Counter(map(tuple, result.collect())) == Counter(
        (*row, get_value_as_of(*row)) for row in lookups
    )


@given(st.lists(numbers.map(float) | st.floats(-1e6, 1e6), min_size=1, max_size=60))
def test_quantiles_interpolate_linearly(spark, values):
    probabilities = [0, 0.1, 0.25, 0.5, 0.99, 1]
    df = spark.createDataFrame([(value,) for value in [*values, None]], "x double")
    actual = cumulative_counts(df, "x").agg(*map(quantile, probabilities)).first()
    assert list(actual) == approx(np.quantile(values, probabilities), abs=1e-6)


def test_trailing_mean_spans_block_boundaries(spark):
    df = spark.range(1, 24).selectExpr("id", "id * id AS x")
    means = collect_by_key(
        trailing_mean(df, "x", 4, "id", block_rows=5), "id", "trailing_mean"
    )
    assert means == {
        n: sum(k * k for k in range(n - 3, n + 1)) / 4 if n > 3 else None
        for n in range(1, 24)
    }


def test_skewed_group_with_tied_scores_is_split_across_ranges(spark):
    df = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 100) AS model", "0.5D AS score"
    )
    range_sizes_df = (
        KeyRanges.balanced(df, ["model", "score", "id"])
        .place(df)
        .groupBy(RANGE_COL)
        .count()
    )
    assert range_sizes_df.agg(F.max("count")).first()[0] < 30_000 / 20


def test_ranks_are_exact_with_sub_millisecond_range_boundaries(spark):
    df = spark.range(500).selectExpr("id", "timestamp_micros(4000 - 7 * id) AS time")
    assert collect_by_key(with_rank(df, ["time", "id"]), "id", "rank") == {
        key: 500 - key for key in range(500)
    }
