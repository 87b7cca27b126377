"""Test jobs downstream of the property job's splits against pandas and NumPy."""

import math

import numpy as np
import pandas as pd
import pytest

from prepkit.plans import error_drivers, new_sales, train_exploration, wrangling
from prepkit.plans.acquisition import select_homes
from prepkit.plans.flowers import FEATURES, cluster_scatter, run_flower_study
from prepkit.plans.homes import AGE_BANDS, DEFAULT_FILLS
from prepkit.statements import load_statements
from tests.support import run_sql, to_pandas

KEY = list(wrangling.KEY_COLUMNS)


@pytest.fixture(scope="module")
def wrangled(spark, awkward_dir):
    return to_pandas(wrangling.run_property_job(spark, awkward_dir).side_by_side(), KEY)


@pytest.fixture(scope="module")
def homes(wrangled):
    pdf = wrangled.reset_index()
    signs = np.where(pdf.logerror >= 0, "positive", "negative")
    bands = pd.cut(pdf.age, AGE_BANDS)
    return pdf.assign(abs_error=pdf.logerror.abs(), error_sign=signs, age_band=bands)


def test_exploration_uses_only_train_split(spark, awkward_dir, homes, tmp_path):
    actual = train_exploration.explore_train_split(spark, awkward_dir, str(tmp_path))
    actual = to_pandas(actual, KEY).reset_index()
    assert actual[[*KEY, "split"]].equals(homes[[*KEY, "split"]])
    train = homes[homes.split == "train"]
    measures = (
        train[list(wrangling.PREPARED_COLUMNS)]
        .select_dtypes(float)
        .drop(columns="poolcnt")
    )
    q1 = measures.quantile(0.25)
    q3 = measures.quantile(0.75)
    is_outlier = (measures < q1 - 1.5 * (q3 - q1)) | (measures > q3 + 1.5 * (q3 - q1))
    inliers = train[~is_outlier.any(axis=1)]
    assert list(actual.index[actual.explored]) == list(inliers.index)

    expected = {"overall_mean": pd.Series(inliers.abs_error.mean(), inliers.index)}
    for name, group_cols in train_exploration.GROUPINGS.items():
        groups = inliers.groupby(list(group_cols), observed=True).abs_error
        expected[name] = groups.transform("mean")
        assert sorted(pd.read_parquet(tmp_path / f"{name}s").n) == sorted(groups.size())
    by_county = train.groupby("county")
    expected["age_r"] = train.county.map(
        {c: g.age.corr(g.abs_error) for c, g in by_county}
    )
    for name in ("abs_error", "logerror"):
        means = by_county[name].transform("mean")
        between = ((means - means.mean()) ** 2).sum()
        within = ((train[name] - means) ** 2).sum()
        f_stat = (
            between
            / (by_county.ngroups - 1)
            / (within / (len(train) - by_county.ngroups))
        )
        expected[f"f_{name}"] = pd.Series(f_stat, train.index)
    for name, values in expected.items():
        np.testing.assert_allclose(
            actual[name], values.reindex(actual.index), err_msg=name
        )
    num_outliers = pd.read_parquet(tmp_path / "outliers_removed").num_outliers
    assert list(num_outliers) == [len(train) - len(inliers)]


def test_error_model_matches_least_squares_on_train(
    spark, awkward_dir, homes, tmp_path
):
    actual = to_pandas(
        error_drivers.model_error_drivers(spark, awkward_dir, str(tmp_path)), KEY
    )
    design = pd.get_dummies(homes.county, dtype=float).join(
        homes[list(error_drivers.DRIVER_COLUMNS)]
    )
    is_train = homes.split == "train"
    solution = np.linalg.lstsq(design[is_train], homes.abs_error[is_train])[0]
    residual = homes.abs_error - design @ solution
    np.testing.assert_allclose(actual.residual, residual, atol=1e-9)
    np.testing.assert_allclose(actual.baseline, homes.abs_error[is_train].mean())
    coefficients = (
        pd.read_parquet(tmp_path / "coefficients").set_index("term").coefficient
    )
    np.testing.assert_allclose(coefficients[design.columns], solution, atol=1e-9)
    accuracy = pd.read_parquet(tmp_path / "accuracy").sort_values("split")
    np.testing.assert_allclose(
        accuracy.model_rmse**2, (residual**2).groupby(homes.split).mean()
    )


def test_error_sign_statistics_overall_and_per_county(spark, awkward_dir, homes):
    actual = to_pandas(
        error_drivers.error_sign_tests(spark, awkward_dir), ["scope", "subject"]
    )
    assert len(actual) == 8
    for scope, rows in [("all", homes), *homes.groupby("county")]:
        by_sign = rows.groupby("error_sign").abs_error
        t = by_sign.mean().diff()["positive"] / math.sqrt(
            (by_sign.var() / by_sign.size()).sum()
        )
        assert actual.statistic[scope, "abs_error"] == pytest.approx(t)
        observed = pd.crosstab(rows.error_sign, rows.home_size).to_numpy()
        expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
        size_result = actual.loc[scope, "home_size"]
        assert size_result.statistic == pytest.approx(
            ((observed - expected) ** 2 / expected).sum()
        )
        assert [size_result.n_negative, size_result.n_positive] == list(by_sign.size())


def test_recipe_matches_property_job_on_training_year(spark, awkward_dir, wrangled):
    acquired_df = select_homes(spark, awkward_dir)
    recipe = new_sales.HomeRecipe.fit(acquired_df)
    assert new_sales.HomeRecipe.from_table(recipe.to_table(spark)) == recipe
    ready_df = recipe.prepare(acquired_df).where("status = 'ready'").drop("status")
    actual = to_pandas(recipe.scaler.transform(ready_df), KEY).loc[wrangled.index]
    pd.testing.assert_frame_equal(actual, wrangled.drop(columns="split"))


def test_new_sales_use_saved_recipe_without_refitting(
    spark, awkward_dir, tmp_path, monkeypatch
):
    recipe_dir = str(tmp_path / "saved")
    kept_cols = new_sales.run_new_sales_job(
        spark, awkward_dir, recipe_dir
    ).recipe.kept_columns
    monkeypatch.delattr(new_sales.HomeRecipe, "fit")
    actual = new_sales.prepare_new_sales(spark, awkward_dir, str(tmp_path), recipe_dir)
    actual = to_pandas(actual).sort_values(KEY)

    sql_2018 = load_statements()["acquire_properties"].replace("= 2017", "= 2018")
    acquired = (
        run_sql(awkward_dir, sql_2018).to_pandas().drop_duplicates(KEY).sort_values(KEY)
    )
    assert list(actual.id) == list(acquired.id)
    reject_conditions = [
        acquired.fillna(DEFAULT_FILLS)[kept_cols].count(axis=1)
        < round(0.75 * len(kept_cols)),
        ~(acquired[["bedroomcnt", "bathroomcnt"]] > 0).any(axis=1),
        actual[list(wrangling.PREPARED_COLUMNS)].isna().any(axis=1),
    ]
    statuses = list(np.select(reject_conditions, new_sales.STATUSES[:3], "ready"))
    assert list(actual.status) == statuses
    counts = dict(pd.read_parquet(tmp_path / "homes_per_status").to_numpy())
    assert counts == {status: statuses.count(status) for status in new_sales.STATUSES}
    assert len(pd.read_parquet(tmp_path / "ready_scaled")) == counts["ready"] > 0


def test_scatter_bins_include_every_clustered_flower(spark, awkward_dir):
    flowers = to_pandas(run_flower_study(spark, awkward_dir).assignments()).dropna(
        subset="cluster"
    )
    for bin_col, name in zip(("bin_x", "bin_y"), FEATURES):
        low = flowers[name].min()
        high = flowers[name].max()
        edges = low + np.arange(1, 100) * ((high - low) / 100)
        flowers[bin_col] = np.searchsorted(edges, flowers[name], "right") + 1
    group_cols = ["cluster", "species", "bin_x", "bin_y"]
    bins = flowers.groupby(group_cols, dropna=False)
    actual = to_pandas(cluster_scatter(spark, awkward_dir)).sort_values(group_cols)
    assert list(actual.num_flowers) == list(bins.size())
    means = bins[
        ["bin_x", "bin_y", *FEATURES, *(f"centroid_{name}" for name in FEATURES)]
    ].mean()
    np.testing.assert_allclose(
        actual.drop(columns=["cluster", "species", "num_flowers"]), means
    )


@pytest.mark.parametrize(
    ("report", "rows"),
    [
        (train_exploration.explore_train_split, 0),
        (error_drivers.model_error_drivers, 0),
        (error_drivers.error_sign_tests, 8),
        (new_sales.prepare_new_sales, 0),
        (cluster_scatter, 0),
    ],
)
def test_reports_handle_empty_tables(spark, empty_dir, report, rows):
    assert len(report(spark, empty_dir).collect()) == rows
