"""Tests for column helpers, row-level features, random draws and pooled moments."""

import math
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from prepkit.functions import columns, features
from prepkit.functions.draws import random_long, random_uniform
from prepkit.functions.pooling import moment_matched_points, pooled_mean, pooled_std
from tests.datasets import EDGE_CASE_TEXTS


@pytest.fixture
def apply(table):
    def evaluate(expression, values, data_type="double"):
        return [
            row[0]
            for row in table(zip(values), f"x {data_type}").select(expression).collect()
        ]

    return evaluate


def test_columns_are_selected_by_type_and_suffix(table):
    df = table(
        [], "id bigint, `a.b` double, f float, d decimal(4, 1), t string, t_x date"
    )
    assert columns.numeric_columns(df, exclude=["id"]) == ["a.b", "f", "d"]
    assert columns.float_columns(df) == ["a.b", "f"]
    assert columns.text_columns(df) == ["t"]
    assert columns.columns_ending_with(df, "_x") == ["t_x"]


def test_require_columns_reports_all_missing_columns(table):
    with pytest.raises(columns.MissingColumnError, match="scoring needs .*: b, c"):
        columns.require_columns(table([], "a int"), ["a", "b", "c"], "scoring")


def test_double_and_string_literals_round_trip_exactly(apply):
    numbers = [0.1 + 0.2, 5e-324, -1.7976931348623157e308, math.inf, None]
    literals = expr(f"array({', '.join(map(columns.double_sql, numbers))})")
    assert apply(literals, [0.0]) == [numbers]
    assert (
        apply(columns.array_lookup(numbers, "x", "double"), range(5), "int") == numbers
    )
    indices = range(len(EDGE_CASE_TEXTS))
    assert (
        apply(columns.array_lookup(EDGE_CASE_TEXTS, "x"), indices, "int")
        == EDGE_CASE_TEXTS
    )


@pytest.mark.parametrize(
    ("kind", "days"),
    [
        ("date", [date(2016, 12, 31), date(2017, 1, 1), date(2018, 1, 1)]),
        ("string", ["2016-12-31", "2017-12-31", "2018-01-01"]),
        ("timestamp_ntz", [datetime(y, 12, 31, 23, 59) for y in (2016, 2017, 2018)]),
    ],
)
def test_in_year(apply, kind, days):
    actual = apply(features.in_year(col("x"), 2017), [*days, None], kind)
    assert actual == [False, True, False, None]


def test_any_positive_treats_null_as_false(table):
    df = table([(1, None), (0, 2), (0, 0), (None, None), (-1, None)], "a int, b int")
    assert df.where(features.any_positive(df.a, df.b)).collect() == [(1, None), (0, 2)]


def test_collapse_categories_maps_null_to_other(apply):
    collapsed = features.collapse_categories(col("x"), ["None", "Central"])
    actual = apply(collapsed, ["Central", "None", "central", None], "string")
    assert actual == ["Central", "None", "Other", "Other"]


def test_map_codes_matches_by_numeric_value(apply):
    labels = features.map_codes(col("x"), {6037: "LA County"})
    assert apply(labels, [6037.0, 6037.5, None]) == ["LA County", None, None]


def test_intervals_are_right_closed(apply):
    labels = features.interval_label(col("x"), [0, 25, 50, 100])
    actual = apply(labels, [0.0, 25.0, 25.5, 100.0, 101.0, None])
    assert actual == [None, "(0, 25]", "(25, 50]", "(50, 100]", None, None]


def test_sign_label_treats_zero_as_positive(apply):
    actual = apply(features.sign_label(col("x")), [-0.1, 0.0, -0.0, None])
    assert actual == ["negative", "positive", "positive", None]


def test_format_plain_decimal_uses_shortest_form_without_exponent(apply):
    numbers = [1950.0, 60371001001000.0, 60371001.001001, -0.5, 1e-7, 1e21, 0.1 + 0.2]
    expected = [np.format_float_positional(number, trim="0") for number in numbers]
    assert apply(features.format_plain_decimal(col("x")), [*numbers, None]) == [
        *expected,
        None,
    ]


def test_random_uniform_is_uniform_and_independent_across_seeds_and_salts(spark):
    draws = [
        random_uniform(["id"], 1, "a"),
        random_uniform(["id"], 2, "a"),
        random_uniform(["id"], 1, "b"),
    ]
    samples = np.array(spark.range(20_000).select("id", *draws).collect()).T
    assert np.abs(np.corrcoef(samples) - np.eye(4)).max() < 0.03
    assert np.abs(np.histogram(samples[1], 10, (0, 1))[0] - 2_000).max() < 200


def test_random_long_distinguishes_null_key_positions(table):
    df = table([(None, 1), (1, None)], "a bigint, b bigint")
    assert df.select(random_long(["a", "b"], 1, "x")).distinct().count() == 2


def test_pooled_moments_are_numerically_stable_for_large_means(table):
    values = 1e9 + np.random.default_rng(0).normal(size=1_000)
    group_stats = [
        (len(p), p.mean(), p.std(ddof=1)) for p in np.split(values[1:], [10, 700])
    ]
    df = table(
        [*group_stats, (1, values[0], None), (0, None, None)],
        "n bigint, m double, s double",
    )
    actual = df.agg(pooled_mean(df.n, df.m), pooled_std(df.n, df.m, df.s)).first()
    assert actual == pytest.approx((values.mean(), values.std(ddof=1)), rel=1e-6)


@pytest.mark.parametrize(
    "values", [[0.1], [0.1] * 7, [1.0, 2.0], [-3.0, 0.5, 0.5, 40.0]]
)
def test_moment_matched_points_preserve_count_mean_and_variance(table, values):
    (points,) = (
        table(zip(values), "x double").agg(moment_matched_points(col("x"))).first()
    )
    expanded = np.repeat(*zip(*points))
    assert (len(expanded), len(points)) == (len(values), min(len(set(values)), 2))
    assert (expanded.mean(), expanded.var()) == pytest.approx(
        (np.mean(values), np.var(values))
    )
