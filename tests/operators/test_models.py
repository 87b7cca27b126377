"""Tests for imputation, grouped least squares and association tests against reference values."""

import math

import numpy as np
import pytest

from prepkit.operators import joins
from prepkit.operators.association import chi_square_test, welch_test
from prepkit.operators.binning import bin_scatter_points
from prepkit.operators.imputation import MedianImputer
from prepkit.operators.regression import GroupedLinearModel
from tests.support import collect_sorted_rows, to_pandas

POINTS_SCHEMA = "id int, g string, a double, b double, y double"


@pytest.mark.parametrize("broadcast_rows", [joins.BROADCAST_ROWS, 0])
def test_imputes_median_of_most_specific_group_with_data(
    table, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    observed_rows = [
        (1.0, "a", 1.0),
        (1.0, "a", 2.0),
        (2.0, "a", 10.0),
        (None, "b", 50.0),
    ]
    missing_rows = [
        (1.0, "b", math.nan),
        (3.0, "a", None),
        (None, "a", None),
        (math.nan, None, None),
    ]
    rows = [(n, *row, None) for n, row in enumerate(observed_rows + missing_rows)]
    df = table(
        rows, "id int, `zip.code` double, key string, value double, `no values` double"
    )
    imputer = MedianImputer.fit(df, ["value", "no values"], ["zip.code", "key"])
    imputed_df = imputer.transform(df, list_as="filled").select(
        "id", "value", "`no values`", "filled"
    )
    expected_values = [1.0, 2.0, 10.0, 50.0, 1.5, 2.0, 2.0, 6.0]
    assert collect_sorted_rows(imputed_df) == [
        (n, x, None, "value" * (n > 3)) for n, x in enumerate(expected_values)
    ]


def test_least_squares_matches_numpy_regardless_of_feature_scale(table):
    rng = np.random.default_rng(3)
    group, (a, b, noise) = rng.integers(3, size=300), rng.normal(size=(3, 300))
    y = group + 2 * a - b + noise
    rows = zip(range(300), map(str, group), 1e9 + 1e3 * a, 1e-9 * b, y)
    df = table(rows, POINTS_SCHEMA).selectExpr("*", "0.1D AS constant").repartition(5)
    model = GroupedLinearModel.fit(df, "y", ["a", "constant", "b"], "g")
    design_matrix = np.column_stack([np.eye(3)[group], a, b])
    coefficients = np.linalg.lstsq(design_matrix, y)[0]
    assert model.slopes == pytest.approx(
        {"a": coefficients[3] / 1e3, "b": coefficients[4] * 1e9}
    )
    assert model.mean == pytest.approx(y.mean())
    predicted = to_pandas(model.predict(df), "id").predicted
    np.testing.assert_allclose(predicted, design_matrix @ coefficients, atol=1e-7)
    assert (
        model.predict(table([(0, "unseen", 1.0, 1.0, 1.0)], POINTS_SCHEMA))
        .first()
        .predicted
        is None
    )


@pytest.mark.parametrize("b", ["0.3 * a + 1", "if(g = '0', 0.1D, 0.7D)"])
def test_rank_deficient_fit_predicts_null(table, b):
    base_df = table(
        [(n, str(n % 2), n * n / 7, 0.0, math.sin(n)) for n in range(20)], POINTS_SCHEMA
    )
    df = base_df.selectExpr("g", "a", f"{b} AS b", "y")
    model = GroupedLinearModel.fit(df, "y", ["a", "b"], "g")
    assert model.predict(df).where("predicted IS NOT NULL").isEmpty()
    assert model.mean == pytest.approx(np.sin(np.arange(20)).mean())


def test_welch_with_fractional_degrees_of_freedom(table):
    samples = {
        "fine": ([1.0, 2.0, 6.0], [0.0, 1.0]),
        "constant": ([0.1] * 3, [0.7] * 3),
        "single": ([1.0], [1.0, 2.0]),
    }
    rows = [
        (g, s, x)
        for g, sample_pair in samples.items()
        for s, xs in zip("ab", sample_pair)
        for x in xs
    ]
    df = table(rows, "g string, s string, x double")
    result = to_pandas(welch_test(df, "x", "s", ("a", "b"), ["g"]), "g")
    t = 2.5 / math.sqrt(7 / 3 + 1 / 4)
    dof = (7 / 3 + 1 / 4) ** 2 / (49 / 18 + 1 / 16)
    xs = np.linspace(0, t, 200_001)
    norm_constant = (
        math.gamma((dof + 1) / 2) / math.gamma(dof / 2) / math.sqrt(dof * math.pi)
    )
    p = 1 - 2 * np.trapezoid(norm_constant * (1 + xs**2 / dof) ** -((dof + 1) / 2), xs)
    result_columns = ["statistic", "df", "p_value"]
    assert list(result.loc["fine", result_columns]) == pytest.approx(
        [t, dof, p], rel=1e-9
    )
    assert (
        result.loc[["constant", "single"], [*result_columns, "reject_null"]]
        .isna()
        .all(axis=None)
    )


@pytest.mark.parametrize(
    "counts",
    [
        [[5, 0, 2], [1, 7, 3]],
        [[9, 8], [8, 9]],
        [[600, 3], [2, 500]],
        [[1, 2, 3], [2, 4, 6]],
    ],
)
def test_chi_square_matches_closed_form(table, counts):
    observed = np.array(counts)
    rows = [cell for cell, count in np.ndenumerate(observed) for _ in range(count)]
    result = chi_square_test(
        table([*rows, (None, 0)], "a int, b int"), "a", "b"
    ).first()
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
    statistic = ((observed - expected) ** 2 / expected).sum()
    dof = observed.shape[1] - 1
    p = math.exp(-statistic / 2) if dof == 2 else math.erfc(math.sqrt(statistic / 2))
    assert result[:4] == pytest.approx(
        (observed.sum(), statistic, dof, p), rel=1e-9, abs=0
    )


@pytest.mark.parametrize("rows", [[], [(1, 1), (1, 2)]])
def test_chi_square_requires_two_levels_per_variable(table, rows):
    result = chi_square_test(table(rows, "a int, b int"), "a", "b").first()
    assert tuple(result) == (len(rows), None, None, None, None)


def test_bin_scatter_points_handles_bin_edges_and_constant_axis(table):
    df = table(
        [(x, 7.0) for x in (0.0, 0.5, 1.0, 4.0, math.nan, None)], "x double, y double"
    )
    expected_bins = [(1, 4, 2, 0.25, 7.0), (2, 4, 1, 1.0, 7.0), (4, 4, 1, 4.0, 7.0)]
    assert (
        collect_sorted_rows(bin_scatter_points(df, "x", "y", bins=4)) == expected_bins
    )
