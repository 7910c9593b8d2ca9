"""Tests for column expressions against exact arithmetic and known values."""

import math
from datetime import date, datetime, timezone
from fractions import Fraction
from functools import partial
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F
from pytest import approx

from cartwise.functions import tails, utc
from cartwise.functions.arithmetic import as_fraction, band, rounded_percent
from cartwise.functions.numbers import parse_decimal, parse_integer, parse_integer_part
from tests.helpers import at


def evaluate(spark, column, schema, rows):
    return [
        row[0] for row in spark.createDataFrame(rows, schema).select(column).collect()
    ]


def test_rounded_percent_rounds_exact_value_half_up(spark):
    cases = {
        (201, 20_000): 1.01,
        (1, 800): 0.13,
        (1, 3): 33.33,
        (0, 5): 0.0,
        (1, 0): None,
    }
    cases[2**62, 2**63 - 1] = 50.0
    assert evaluate(
        spark, rounded_percent("a", "b"), "a long, b long", list(cases)
    ) == list(cases.values())


def test_band_upper_bound_is_inclusive(spark):
    labels = band("x", {"low": 1, "high": math.inf})
    assert evaluate(spark, labels, "x double", [(1.0,), (1.000001,), (None,)]) == [
        "low",
        "high",
        None,
    ]


def test_as_fraction_requires_value_between_0_and_1():
    assert as_fraction(0.3) == Fraction(3, 10)
    with pytest.raises(ValueError, match="between 0 and 1"):
        as_fraction(30)


def test_numeric_strings_are_parsed_strictly(spark):
    all_null = (None, None, None)
    cases = {
        "+007": (7, 7.0, 7),
        " 12 ": (None, 12.0, 12),
        "-1.9": (None, -1.9, -1),
        "9223372036854775807": (2**63 - 1, None, None),
        **dict.fromkeys(
            ["9223372036854775808", "12,50", "1e3", "3.", ".5", "1\n", "٣", "", None],
            all_null,
        ),
    }
    text = F.col("text")
    parsed = F.struct(
        parse_integer(text), parse_decimal(text), parse_integer_part(text)
    )
    assert evaluate(spark, parsed, "text string", [(case,) for case in cases]) == list(
        cases.values()
    )


def test_utc_date_parts_ignore_session_time_zone(spark):
    date_parts = F.struct(utc.utc_date("t"), utc.utc_hour("t"), utc.utc_weekday("t"))
    timestamps = [(datetime(2024, 11, 4, tzinfo=timezone.utc),), (at(-1),)]
    expected = [(date(2024, 11, 4), 0, 0), (date(2023, 12, 31), 23, 6)]
    assert evaluate(spark, date_parts, "t timestamp", timestamps) == expected


@pytest.mark.parametrize(
    ("tail", "closed_form"),
    [
        (tails.normal_upper_tail, lambda x: NormalDist().cdf(-x)),
        (tails.normal_both_tails, lambda x: 2 * NormalDist().cdf(-x)),
        (
            partial(tails.student_both_tails, degrees=1),
            lambda x: 1 - 2 * math.atan(x) / math.pi,
        ),
        (
            partial(tails.student_both_tails, degrees=2),
            lambda x: 1 - x / math.sqrt(2 + x * x),
        ),
        (
            partial(tails.student_both_tails, degrees=10**13),
            lambda x: 2 * NormalDist().cdf(-x),
        ),
        (
            partial(tails.chi_square_upper_tail, degrees=1),
            lambda x: math.erfc(math.sqrt(x / 2)),
        ),
        (
            partial(tails.chi_square_upper_tail, degrees=4),
            lambda x: math.exp(-x / 2) * (1 + x / 2),
        ),
    ],
)
def test_tail_probabilities_match_closed_forms(spark, tail, closed_form):
    points = [0.0, 0.3, 1.96, 5.0]
    *values, null_result = evaluate(
        spark, tail("x"), "x double", [(x,) for x in [*points, None]]
    )
    assert values == approx([closed_form(x) for x in points], rel=1e-8)
    assert null_result is None


def test_kolmogorov_tail_matches_tabulated_quantiles(spark):
    cases = {
        0.0: 1.0,
        0.82757: 0.5,
        1.22385: 0.1,
        1.35810: 0.05,
        1.62762: 0.01,
        6.0: 0.0,
    }
    values = evaluate(
        spark, tails.kolmogorov_upper_tail("x"), "x double", [(x,) for x in cases]
    )
    assert values == approx(list(cases.values()), abs=1e-5)
