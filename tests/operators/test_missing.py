"""Tests for missing value handling and reshaping."""

import math

import pytest

from prepkit.functions.columns import MissingColumnError
from prepkit.operators import missing, reshape
from prepkit.workspace import materialize
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    ("share", "total", "expected"),
    [
        (0.5, 5, 2),
        (0.5, 7, 4),
        (0.75, 6, 4),
        (0.95, 10, 10),
        (0.35, 90, 32),
        (0.64, 0, 0),
    ],
)
def test_required_count_rounds_half_to_even(share, total, expected):
    assert missing.required_count(share, total) == expected


def test_normalizes_nan_and_optionally_empty_strings_to_null(table):
    df = table(
        [(math.nan, math.nan, "", " ")], "`a.b` double, f float, s string, t string"
    )
    assert collect_sorted_rows(missing.normalize_missing(df)) == [(None, None, "", " ")]
    assert collect_sorted_rows(missing.normalize_missing(df, empty_text=True)) == [
        (None, None, None, " ")
    ]
    assert missing.normalize_missing(df).dtypes == df.dtypes


def test_fill_constants_replaces_nan_and_ignores_missing_columns(table):
    df = table(
        [(math.nan, None, 1), (None, "", None)], "`a.b` double, s string, `c d.e` int"
    )
    filled_df = missing.fill_constants(df, {"a.b": 1, "s": "None", "gone": 0})
    assert filled_df.collect() == [(1.0, "None", 1), (1.0, "", None)]
    assert filled_df.dtypes == df.dtypes


def test_complete_cases(table):
    df = table([(1.0, ""), (math.nan, "a"), (2.0, None)], "`a/b` double, s string")
    assert collect_sorted_rows(missing.complete_cases(df)) == [(1.0, "")]
    assert collect_sorted_rows(missing.complete_cases(df, ["a/b"])) == [
        (1.0, ""),
        (2.0, None),
    ]
    assert missing.complete_cases(df, []).count() == 3


def test_drop_sparse_filters_columns_before_rows(table):
    rows = [(1, 1.0, 1, 1), (2, 1.0, None, 1), (3, math.nan, None, 1)]
    rows += [(4, None, None, None), (5, None, None, None)]
    df = table(rows, "id int, a double, b int, c int")
    result = missing.drop_sparse(df, column_share=0.5, row_share=0.5, keys=["id"])
    assert result.table.columns == ["id", "a", "c"]
    assert collect_sorted_rows(result.report("id", "b")) == [
        (1, 1, 2, 2),
        (2, None, 2, 2),
        (3, None, 1, 2),
    ]


def test_wide_table_can_be_renamed_and_joined_after_dropping_sparse_rows(spark):
    wide_df = spark.range(3).selectExpr(
        "id", *(f"try_divide(1, id - {i}) AS c{i}" for i in range(60))
    )
    filtered_df = missing.drop_sparse_rows(
        missing.normalize_missing(materialize(wide_df))
    )
    renamed_df = filtered_df.toDF("id", *(f"d{i}" for i in range(60)))
    assert materialize(renamed_df.join(spark.range(2), "id")).count() == 2


def test_threshold_sweep(table):
    df = table(
        [(1, 1, 1), (1, 1, None), (1, None, None), (1, None, None)],
        "a int, c int, b int",
    )
    assert collect_sorted_rows(missing.threshold_sweep(df, [25, 50, 95])) == [
        (25, 3, 2, 1, ""),
        (50, 2, 2, 2, "b"),
        (95, 1, 4, 4, "b,c"),
    ]


def test_drop_columns_raises_on_missing_column_only_when_strict(table):
    df = table([], "a int, `b.c` int")
    assert reshape.drop_columns(df, ["b.c", "gone"], strict=False).columns == ["a"]
    with pytest.raises(MissingColumnError, match="gone"):
        reshape.drop_columns(df, ["b.c", "gone"])


def test_moves_keys_first_and_casts_codes_to_string(table):
    df = table([(1950.0, 1), (math.nan, 2)], "year double, id int")
    result_df = reshape.move_keys_first(
        reshape.cast_codes_to_string(df, ["year"]), ["id"]
    )
    assert collect_sorted_rows(result_df) == [(1, "1950.0"), (2, None)]


def test_melt_keeps_duplicates_and_drops_missing_values(table):
    rows = [("a", 1.0, 1.0), ("b", math.nan, 2.0), ("c", None, None), (None, 3.0, 4.0)]
    melted_df = reshape.melt(
        table(rows, "city string, z1 double, z2 double"), ["city"], "zip"
    )
    assert collect_sorted_rows(melted_df) == [("a", 1.0), ("a", 1.0), ("b", 2.0)]


def test_union_fills_missing_columns_with_null(table):
    union_df = reshape.union_tables(
        table([(1, 2)], "a int, b int"), table([(3, 4)], "c int, b int")
    )
    assert collect_sorted_rows(union_df) == [(None, 4, 3), (1, 2, None)]
