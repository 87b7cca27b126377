"""Tests for profiling and binning, compared with pandas and NumPy where equivalents exist."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from prepkit.operators import binning, profile
from tests.support import count_jobs, collect_sorted_rows, to_pandas


@pytest.fixture
def gappy(table):
    rows = [(1, 1.0, "a"), (2, math.nan, "b"), (3, None, None), (4, 4.0, "a")]
    return table(rows, "id int, `x.y` double, `s t` string")


def test_head_shape_and_schema(gappy):
    assert [
        row.id for row in profile.head(gappy.repartition(3), ["id"], 2).collect()
    ] == [1, 2]
    assert collect_sorted_rows(profile.table_shape(gappy)) == [(4, 3)]
    assert profile.schema_info(gappy).collect() == [
        ("id", 0, "int", 4),
        ("x.y", 1, "double", 2),
        ("s t", 2, "string", 3),
    ]


def test_missing_values_by_column_row_and_group(gappy):
    assert collect_sorted_rows(profile.nulls_by_column(gappy, ["id"])) == [
        ("s t", 1, 25.0),
        ("x.y", 2, 50.0),
    ]
    assert collect_sorted_rows(profile.nulls_by_row(gappy, ["id"])) == [
        (0, 0, 2),
        (1, 50, 1),
        (2, 100, 1),
    ]
    assert collect_sorted_rows(profile.null_rate_by_group(gappy, ["s t"], ["id"])) == [
        ("a", "x.y", 2, 0, 0.0),
        ("b", "x.y", 1, 1, 1.0),
    ]


def test_describe_matches_pandas(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"a": rng.normal(1e6, 1, 500), "b": rng.integers(-5, 5, 500)})
    pdf = pdf.assign(constant=0.1, one=[2.0, *[np.nan] * 499], none=np.nan)
    df = spark.createDataFrame(pa.Table.from_pandas(pdf)).repartition(7)
    actual = to_pandas(profile.describe(df, df.columns), "column_name")
    np.testing.assert_allclose(
        actual, pdf.describe().T.sort_index(), rtol=1e-9, atol=1e-15
    )
    assert actual.loc["constant", "std"] == 0


def test_value_counts_break_ties_by_code_point(table):
    values = ["b", "b", "\U0001f3e0", "\uff5e", "B", "", None]
    actual = profile.value_counts(table(zip(values), "s string"), ["s"]).orderBy(
        "position"
    )
    assert [row[1:] for row in actual.collect()] == [
        ("b", 2, 1),
        ("", 1, 2),
        ("B", 1, 3),
        ("\uff5e", 1, 4),
        ("\U0001f3e0", 1, 5),
    ]


@pytest.mark.parametrize("columns", [["id", "x.y"], ["id", "s t"]])
def test_summarize_handles_numeric_only_and_string_only_tables(gappy, columns):
    report = profile.summarize(
        gappy.drop(*set(gappy.columns) - set(columns)), keys=["id"]
    )
    type_sections = {"describe", "bins"} if "x.y" in columns else {"value_counts"}
    sections = {row.section for row in report.collect()}
    assert sections == {"info", "nulls_by_col", "nulls_by_row", *type_sections}


def test_summarize_job_count_is_independent_of_column_count(spark):
    def count_summary_jobs(num_columns: int) -> int:
        df = spark.range(50).selectExpr(
            *(f"double(id % {i + 2}) AS c{i}" for i in range(num_columns))
        )
        return count_jobs(spark, lambda: profile.summarize(df).collect())

    assert count_summary_jobs(30) == count_summary_jobs(2)


@pytest.mark.parametrize(
    "values",
    [[0, 1, 5, 10], [0.1 * i for i in range(11)], [-3.3, 7.7, 2.2], [4, 4], [0]],
)
def test_bins_match_pandas_and_numpy(table, values):
    df = table(zip([*map(float, values), None]), "x double").selectExpr(
        "x", "double(NULL) AS none"
    )
    right_closed = to_pandas(binning.binned_counts(df, df.columns), "bin")
    labels, edges = pd.cut(values, 10, retbins=True)
    assert right_closed.num_rows.tolist() == labels.value_counts().tolist()
    np.testing.assert_allclose(
        [*right_closed.lower_edge, right_closed.upper_edge[10]], edges, atol=1e-15
    )

    left_closed = to_pandas(binning.histograms(df, df.columns), "bin")
    counts, edges = np.histogram(values, 5)
    assert left_closed.num_rows.tolist() == counts.tolist()
    np.testing.assert_allclose(
        [*left_closed.lower_edge, left_closed.upper_edge[5]], edges, atol=1e-15
    )


def test_pair_density_counts_pairwise_complete_rows(table):
    df = table([(0.0, 1.0), (10.0, 1.0), (10.0, None)], "b double, a double")
    assert collect_sorted_rows(binning.pair_density(df, ["b", "a"])) == [
        ("a", "a", 3, 3, 2),
        ("a", "b", 3, 1, 1),
        ("a", "b", 3, 5, 1),
        ("b", "b", 1, 1, 1),
        ("b", "b", 5, 5, 2),
    ]


@pytest.mark.parametrize(
    ("areas", "classes"),
    [
        ([100, 200, 300, 400, 500], list("ssmml")),
        ([0, 7, 7, 7, 7, None], [None, *"ssss", None]),
    ],
)
def test_quartile_classes(table, areas, classes):
    df = table(zip(areas), "area int")
    actual = df.select(binning.quartile_class(df, "area", ["s", "m", "l"])).collect()
    assert [row[0] for row in actual] == classes
