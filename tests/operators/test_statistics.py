"""Tests for p-values, correlations, trend lines, group means and bootstrap intervals."""

import math
from decimal import Decimal, localcontext
from functools import partial
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from prepkit.operators import correlation, means
from prepkit.operators.bootstrap import bootstrap_mean_intervals
from prepkit.operators.distributions import with_f_test
from prepkit.operators.outliers import box_stats
from prepkit.workspace import settings
from tests.support import assert_same_table, collect_sorted_rows, to_pandas


@pytest.fixture
def p_values(table):
    def compute_p_values(cases):
        df = table(cases, "f double, d1 bigint, d2 bigint")
        return [row.p_value for row in with_f_test(df, df.f, df.d1, df.d2).collect()]

    return compute_p_values


def exact_f_tail(f: float, d1: int, d2: int) -> float:
    """Compute the F upper-tail probability for even ``d1`` as a finite sum in 60-digit precision."""
    with localcontext(prec=60):
        a = Decimal(d2) / 2
        x = d2 / (d2 + d1 * Decimal(f))
        term, total = x**a, Decimal(0)
        for j in range(d1 // 2):
            total += term
            term *= (a + j) / (j + 1) * (1 - x)
        return float(total) if total >= Decimal("1e-300") else 0.0


def test_f_tail_is_accurate_from_one_to_a_trillion_degrees_of_freedom(p_values):
    f_statistics = [1e-9, 0.3, 0.97, 1.0, 1.04, 2.5, 40.0, 1e12]
    cases = list(
        product(f_statistics, [2, 6, 28, 720, 20_000], [1, 2, 7, 31, 150_000, 10**12])
    )
    expected = [exact_f_tail(*case) for case in cases]
    np.testing.assert_allclose(p_values(cases), expected, rtol=1e-9)


def test_t_tail_matches_closed_forms(p_values):
    t_stats = np.array([0.01, 0.9, 1.0, 1.96, 8.0, 20.0])
    actual = np.reshape(
        p_values([(t * t, 1, d) for d in (1, 2, 10**15) for t in t_stats]), (3, -1)
    )
    normal_tail = [math.erfc(t / math.sqrt(2)) for t in t_stats]
    expected = [
        2 / math.pi * np.arctan(1 / t_stats),
        1 - t_stats / np.sqrt(2 + t_stats**2),
        normal_tail,
    ]
    np.testing.assert_allclose(actual, expected, rtol=1e-9)


def test_p_value_edge_cases(p_values):
    cases = [(0.0, 1, 5), (math.inf, 1, 5), (None, 1, 5), (2.0, 0, 5), (2.0, 1, -1)]
    assert p_values(cases) == [1.0, 0.0, None, None, None]


@pytest.fixture
def points(table):
    groups = {
        "noisy": [(1, 2), (2, 1), (3, 4), (4, 3), (None, 9), (9, math.nan)],
        "perfect": [(0.1, 0.3), (0.2, 0.2), (0.3, 0.1)],
        "flat x": [(0.1, 1), (0.1, 2), (0.1, 3)],
        "flat y": [(1, 0.1), (2, 0.1), (3, 0.1)],
        "short": [(1, 1), (2, 2)],
    }
    rows = [
        (name, *point)
        for name, group_points in groups.items()
        for point in group_points
    ]
    return table(rows, "g string, x double, y double")


def test_pearson_test(points):
    actual = {
        g: stats
        for g, *stats in correlation.pearson_test(points, "x", "y", ["g"]).collect()
    }
    assert actual["noisy"] == [4, pytest.approx(0.6), pytest.approx(0.4), False]
    assert actual["perfect"] == [3, pytest.approx(-1), 0.0, True]
    assert [actual[g][1:] for g in ("flat x", "flat y", "short")] == [[None] * 3] * 3


def test_trend_lines(points):
    actual = {
        g: stats
        for g, *stats in correlation.trend_lines(points, "x", "y", ["g"]).collect()
    }
    assert actual["noisy"] == pytest.approx([4, 0.6, 1.0, 0.36, math.sqrt(0.32)])
    assert actual["flat y"] == [3, 0.0, pytest.approx(0.1), None, 0.0]
    assert [actual[g][1:] for g in ("flat x", "short")] == [[None] * 4] * 2


def test_correlation_matrix_is_pairwise_complete_and_shift_invariant(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(
        rng.integers(0, 50, (600, 3)).cumsum(axis=1), columns=list("abc")
    )
    pdf = pdf.mask(rng.random(pdf.shape) < 0.3).assign(constant=0.1, none=np.nan)
    pdf["flat with a"] = np.where(pdf.a.notna(), 0.7, rng.random(600))
    shifted_df = spark.createDataFrame(pa.Table.from_pandas(pdf.assign(b=pdf.b + 1e10)))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 37}):
        matrix = correlation.correlation_matrix(shifted_df.repartition(5), list(pdf))
        actual = to_pandas(matrix, ["col_a", "col_b"])
    non_null = pdf.notna().astype(int)
    np.testing.assert_array_equal(
        actual.n.unstack().loc[[*pdf], [*pdf]], non_null.T @ non_null
    )
    expected = pdf.corr()
    expected.loc["constant", :] = expected.loc[:, "constant"] = np.nan
    expected.loc["a", "flat with a"] = expected.loc["flat with a", "a"] = np.nan
    np.testing.assert_allclose(
        actual.r.unstack().loc[[*pdf], [*pdf]], expected, atol=1e-7
    )


@pytest.fixture
def groups(table):
    values = {"a": [1, 2, 3], "b": [2, 3, 4], "c": [6, 7, 8, None], None: [4, 4, 4]}
    return table([(g, x) for g, xs in values.items() for x in xs], "g string, x double")


def test_anova(groups):
    df = groups.selectExpr("*", "1 AS one_group", "ascii(g) / 10D AS flat_within")
    actual = means.one_way_anova(df, ["x", "flat_within"], ["g", "one_group"])
    assert collect_sorted_rows(actual) == [
        ("g", "flat_within", 10, 3, None, None, None),
        ("g", "x", 9, 3, pytest.approx(21), pytest.approx(0.001953125), True),
        ("one_group", "flat_within", 10, 1, None, None, None),
        ("one_group", "x", 12, 1, None, None, None),
    ]


def test_null_keys_are_excluded_from_groups_but_included_in_overall_mean(table, groups):
    assert collect_sorted_rows(means.group_means(groups, ["x"], ["g"]))[-1] == (
        "c",
        4,
        7.0,
    )
    df = groups.union(table([("d", 17.0)], "g string, x double"))
    actual = collect_sorted_rows(means.mean_intervals(df, "x", ["g"]))
    margin = 1.96 / math.sqrt(3)
    assert actual[0] == (
        "a",
        3,
        2.0,
        pytest.approx(2 - margin),
        pytest.approx(2 + margin),
        5.0,
    )
    assert actual[3:] == [("d", 1, 17.0, None, None, 5.0)]


def test_t_test_verdicts(table, groups):
    df = groups.union(table([("flat", 4.0)] * 2, "g string, x double"))
    actual = to_pandas(means.t_test_against_overall(df, "x", ["g"], alpha=0.1), "g")
    assert actual.verdict.tolist() == ["lower", "not_significant", "higher", None]
    assert actual.t_statistic["c"] == pytest.approx(3 * math.sqrt(3))
    assert actual.p_value["c"] == pytest.approx(1 - math.sqrt(27 / 29))


def test_bootstrap_intervals_match_numpy_resampling(spark):
    rng = np.random.default_rng(6)
    samples = {
        "heavy": np.abs(rng.standard_cauchy(400)),
        "one giant": np.append(rng.random(29), 1e4),
        "narrow": 1e6 + rng.normal(size=200),
        "narrow and skewed": 1e6 + np.append(rng.random(39) / 1e3, 50.0),
        "constant": np.full(40, 0.1),
        "single": np.array([-2.0]),
    }
    names = [name for name, values in samples.items() for _ in values]
    df = spark.createDataFrame(
        pa.table({"g": names, "x": np.concatenate(list(samples.values()))})
    )
    actual = to_pandas(bootstrap_mean_intervals(df, "x", ["g"]), "g")
    repartitioned = to_pandas(
        bootstrap_mean_intervals(df.repartition(3), "x", ["g"]), "g"
    )
    pd.testing.assert_frame_equal(repartitioned, actual, rtol=1e-12)
    for name, values in samples.items():
        n, mean, low, high = actual.loc[name]
        assert (n, mean) == (len(values), pytest.approx(values.mean(), rel=1e-12))
        assert values.min() <= low <= high <= values.max()
        if np.ptp(values):
            resampled_means = rng.choice(values, (20_000, len(values))).mean(axis=1)
            assert 0.005 <= (resampled_means < low).mean() <= 0.06, name
            assert 0.94 <= (resampled_means < high).mean() <= 0.995, name


@pytest.mark.parametrize(
    "operator",
    [
        partial(means.t_test_against_overall, column="x", by=["g"]),
        partial(means.one_way_anova, measures=["x", "y"], factors=["g"]),
        partial(correlation.trend_by_feature, features=["x", "g"], target="y"),
        partial(correlation.correlation_matrix, columns=["x", "y"]),
        partial(box_stats, column="y", by=["g"]),
    ],
    ids=lambda operator: operator.func.__name__,
)
def test_frequency_weights_are_equivalent_to_repeated_rows(spark, operator):
    df = spark.range(200, numPartitions=3).selectExpr(
        "id % 3 AS g",
        "nullif(id % 17, 4) AS x",
        "tan(id) AS y",
        "if(id = 5, 99, id % 4 + 1) AS w",
    )
    exploded_df = df.selectExpr("*", "explode(sequence(1, w))")
    assert_same_table(operator(df, weight="w"), operator(exploded_df).toArrow())
