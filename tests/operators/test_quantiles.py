"""Tests for exact and approximate (bounded rank error) quantiles, compared with NumPy."""

import numpy as np
import pyarrow as pa
import pytest

from prepkit.operators import joins, quantiles
from prepkit.operators.quantiles import column_quantiles, fit_quantiles, group_quantiles
from tests.support import collect_sorted_rows

PROBABILITIES = {"lowest": 0.0, "p10": 0.1, "q1": 0.25, "median": 0.5, "highest": 1.0}


def make_edge_case_columns(size: int = 3_001) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(1)
    return {
        "both signs": rng.standard_cauchy(size),
        "narrow.far": 1e12 + rng.normal(size=size),
        "neighbours": 1 + rng.integers(0, 50, size) * 2.0**-52,
        "mostly zero": rng.choice([0.0, -0.0, 0.0, 3.0], size),
        "hot value": np.where(
            rng.random(size) < 0.4, 5.0, 5 + rng.normal(size=size) * 1e-9
        ),
        "all scales": 10.0 ** rng.uniform(-320, 300, size),
        "gaps": np.where(rng.random(size) < 0.5, np.nan, rng.random(size)),
    }


@pytest.fixture(params=["default cells", "tiny cells"])
def cell_limits(request, monkeypatch):
    """Run with default and reduced limits, so small inputs need as many scans as billions of rows."""
    if request.param == "tiny cells":
        monkeypatch.setattr(quantiles, "LISTABLE_ROWS", 20)
        monkeypatch.setattr(quantiles, "RANGES_PER_CELL", 16)


def test_quartiles_are_interpolated(table):
    df = table([(1, None), (2, None), (3, float("nan")), (4, None)], "a int, b double")
    actual = fit_quantiles(df, ["a", "b"], quantiles.OUTER_QUARTILES)
    assert actual == {"a": (1.75, 3.25), "b": (None, None)}


@pytest.mark.usefixtures("cell_limits")
def test_column_quantiles_are_exact(spark):
    columns = make_edge_case_columns()
    df = spark.createDataFrame(pa.table(columns)).repartition(3)
    for name, actual in fit_quantiles(df, list(columns), PROBABILITIES).items():
        expected = np.nanquantile(columns[name], list(PROBABILITIES.values()))
        np.testing.assert_array_equal(actual, expected, err_msg=name)


@pytest.mark.usefixtures("cell_limits")
def test_quartiles_and_moments_match_numpy(spark):
    columns = {
        name: make_edge_case_columns()[name]
        for name in ("both signs", "neighbours", "gaps")
    }
    df = spark.createDataFrame(pa.table(columns))
    actual = sorted(quantiles.column_quartiles_and_moments(df, list(columns)).collect())
    for row, values in zip(actual, columns.values(), strict=True):
        values = values[~np.isnan(values)]
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert (row.mean, row.std) == pytest.approx((values.mean(), values.std(ddof=1)))
        assert row.median == np.median(values)


@pytest.mark.parametrize("broadcast_rows", [10, 20_000])
def test_group_quantiles_are_exact_for_any_number_of_groups(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(quantiles, "LISTABLE_ROWS", 50)
    rng = np.random.default_rng(2)
    group = np.where(rng.random(30_000) < 0.4, 0, rng.zipf(1.5, 30_000) % 300)
    values = rng.lognormal(size=30_000)
    df = spark.createDataFrame(
        pa.table({"rows": pa.array(group, mask=group == 5), "x": values})
    )
    actual = collect_sorted_rows(group_quantiles(df, "x", ["rows"]))
    expected = [
        (
            key,
            (group == key).sum(),
            *np.quantile(values[group == key], [0.25, 0.5, 0.75]),
        )
        for key in np.setdiff1d(group, [5])
    ]
    np.testing.assert_allclose(actual, expected, rtol=1e-14)


@pytest.mark.usefixtures("cell_limits")
def test_approximate_quantiles_are_input_values_within_rank_error(spark):
    columns = make_edge_case_columns()
    df = spark.createDataFrame(pa.table(columns))
    actual = collect_sorted_rows(
        column_quantiles(df, list(columns), PROBABILITIES, rank_error=0.01)
    )
    for (_, n, *estimates), values in zip(actual, columns.values(), strict=True):
        sorted_values = np.sort(values[~np.isnan(values)])
        assert n == len(sorted_values)
        assert estimates == sorted(estimates)
        for estimate, p in zip(estimates, PROBABILITIES.values()):
            ranks = np.flatnonzero(sorted_values == estimate) + 1
            assert np.abs(ranks - p * n).min() <= 0.01 * n + 1


def test_rejects_out_of_range_probabilities(table):
    with pytest.raises(ValueError, match="between 0 and 1"):
        column_quantiles(table([], "x double"), ["x"], {"bad": 25})
