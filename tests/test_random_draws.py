"""Tests that splits and variant assignments are exactly sized, balanced and deterministic."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from cartwise.operators import experiments, splits
from cartwise.plans.experiments import assign_variants
from cartwise.plans.experiments_sql import CART_INTENT_VISITORS
from cartwise.plans.features import split_stratified
from tests.helpers import assert_same_rows, at, collect_by_key, run_sql


def make_sessions(spark, start_seconds):
    return spark.createDataFrame(
        [(s, at(s)) for s in start_seconds], "second long, session_start timestamp"
    )


def test_stratified_split_holds_out_30_percent_rounded_half_up(spark, tiny_ranges):
    sizes = {"one": 1, "five": 5, "fifteen": 15, None: 101}
    arms = [arm for arm, size in sizes.items() for _ in range(size)]
    df = spark.createDataFrame(list(enumerate(arms)), "id long, arm string")
    assignments = collect_by_key(
        splits.split_stratified(df, "id", ["arm"]), "id", "split"
    )
    test_counts = Counter(
        arms[key] for key, split in assignments.items() if split == "test"
    )
    assert test_counts == {"five": 2, "fifteen": 5, None: 30}

    reordered_df = df.orderBy(F.desc("id")).repartition(3)
    assert (
        collect_by_key(
            splits.split_stratified(reordered_df, "id", ["arm"]), "id", "split"
        )
        == assignments
    )
    assert (
        collect_by_key(
            splits.split_stratified(df, "id", ["arm"], seed=1), "id", "split"
        )
        != assignments
    )


def test_trial_split_is_independent_of_time(spark, shop_dir):
    assignments = collect_by_key(split_stratified(spark, shop_dir), "contact_id")
    contacts = run_sql(
        shop_dir, "SELECT DISTINCT * FROM contact_log ORDER BY contacted_at"
    ).to_pylist()
    assert len(assignments) == len(contacts)
    for treatment in (0, 1):
        arm = [
            assignments[row["contact_id"]]
            for row in contacts
            if row["treatment"] == treatment
        ]
        is_test = [row["split"] == "test" for row in arm]
        assert {(row["arm_rows"], row["arm_test_rows"]) for row in arm} == {
            (len(arm), sum(is_test))
        }
        half = len(arm) // 2
        assert np.mean(is_test[:half]) == approx(
            0.3, abs=5 * math.sqrt(0.3 * 0.7 / half)
        )


def test_variant_assignment_and_sampling_are_balanced_and_independent(spark):
    visitors = spark.range(40_000).toDF("visitorid")
    assigned = (
        experiments.assign_variants(visitors)
        .toPandas()
        .set_index("visitorid")
        .sort_index()
    )
    sampled = assigned[assigned.in_sample]
    assert len(sampled) == 10_000
    for group in (assigned, sampled):
        assert abs(
            (group.variant_name == "Treatment").sum() - len(group) / 2
        ) <= 2.5 * math.sqrt(len(group))
    assert abs((sampled.index < 20_000).sum() - 5_000) <= 250

    subset = collect_by_key(
        experiments.assign_variants(visitors.where("visitorid < 50")),
        "visitorid",
        "variant_name",
    )
    assert subset == assigned.variant_name.head(50).to_dict()


@pytest.mark.parametrize("tables", ["shop_dir", "awkward_dir", "empty_dir"])
def test_every_cart_intent_visitor_is_assigned(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    assigned = assign_variants(spark, input_dir).toArrow()
    assert_same_rows(
        assigned.select(["visitorid", "cart_sessions"]),
        run_sql(input_dir, CART_INTENT_VISITORS),
    )
    assert all(assigned["in_sample"].to_pylist())


def test_holdout_start_is_inclusive(spark):
    split_df = splits.split_last_days(make_sessions(spark, [0, 1, 14 * 86_400 + 1]))
    assert collect_by_key(split_df, "second", "split") == {
        0: "train",
        1: "test",
        14 * 86_400 + 1: "test",
    }


@pytest.mark.parametrize("seconds", [[], [0, 14 * 86_400]])
def test_empty_split_raises(spark, seconds):
    with pytest.raises(ValueError, match="empty"):
        splits.split_holdout(make_sessions(spark, seconds))


def test_quantile_split_keeps_tied_start_times_together(spark):
    split_df = splits.split_by_time_quantile(make_sessions(spark, [1, 2, 3, 3, 3, 4]))
    assert set(split_df.select("second", "split").collect()) == {
        (1, "train"),
        (2, "train"),
        (3, "test"),
        (4, "test"),
    }
