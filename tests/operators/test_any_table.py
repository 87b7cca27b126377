"""Tests that operators return the same numeric results regardless of column names and types."""

from concurrent.futures import ThreadPoolExecutor
from numbers import Number

import pytest

from prepkit.functions.columns import col
from prepkit.operators import (
    binning,
    bootstrap,
    correlation,
    duplicates,
    kmeans,
    means,
    missing,
    outliers,
    profile,
    ranking,
    sampling,
    trimming,
)
from prepkit.operators.encoding import OneHotEncoder
from prepkit.operators.joins import HOT_KEY_ROWS_CONF
from prepkit.workspace import settings

# Each entry holds the column names (key, group and two measures) and the measures' data types.
TABLES = [
    (("k", "g", "x", "y"), ("double", "double")),
    (("the.key", "a/b `c`", "x (cm)", "y's.1"), ("decimal(9, 1)", "float")),
    (("draw", "count", "value", "rows"), ("smallint", "bigint")),
    (("select", "value", "low", "group"), ("int", "tinyint")),
]
OPERATORS = {
    "summarize": lambda df, k, g, x, y: profile.summarize(df, [k]),
    "value_counts": lambda df, k, g, x, y: profile.value_counts(df, [g]),
    "null_rate": lambda df, k, g, x, y: profile.null_rate_by_group(df, [g], [k]),
    "pair_density": lambda df, k, g, x, y: binning.pair_density(df, [x, y]),
    "drop_sparse": lambda df, k, g, x, y: missing.drop_sparse(df, 0.5, 1.0, [k]).table,
    "fill": lambda df, k, g, x, y: missing.fill_constants(df, {x: 0}),
    "drop_duplicates": lambda df, k, g, x, y: duplicates.drop_duplicates(df.drop(y), k),
    "latest": lambda df, k, g, x, y: ranking.latest_per_key(df, [g], x),
    "number_rows": lambda df, k, g, x, y: ranking.number_rows(df, [g], [col(k)]),
    "remove": lambda df, k, g, x, y: outliers.Fences.fit(df, [x, y], 0.1).remove(df),
    "box_stats": lambda df, k, g, x, y: outliers.box_stats(df, x, [g], y),
    "trim": lambda df, k, g, x, y: trimming.trim_until_stable(df, x).remaining,
    "one_hot": lambda df, k, g, x, y: OneHotEncoder.fit(df, [g]).transform(df),
    "split": lambda df, k, g, x, y: sampling.exact_split(df, [k]).test,
    "sample_join": lambda df, k, g, x, y: sampling.sample_join(
        df, df.select(col(g), col(k).alias("other")), [g], 5, (k, "other")
    ),
    "pearson": lambda df, k, g, x, y: correlation.pearson_test(df, x, y, [g]),
    "trends": lambda df, k, g, x, y: correlation.trend_by_feature(df, [k, x], y),
    "correlations": lambda df, k, g, x, y: correlation.correlation_matrix(df, [x, y]),
    "t_test": lambda df, k, g, x, y: means.t_test_against_overall(df, x, [g], y),
    "anova": lambda df, k, g, x, y: means.one_way_anova(df, [x], [g, y]),
    "bootstrap": lambda df, k, g, x, y: bootstrap.bootstrap_mean_intervals(
        df, x, [g], y
    ),
    "kmeans": lambda df, k, g, x, y: kmeans.fit_kmeans(df, [x, y], 2, [k]).model.assign(
        df
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_results_are_independent_of_column_names_and_types(spark, name):
    def collect_numeric_results(table_spec):
        column_names, (x_type, y_type) = table_spec
        df = spark.range(90, numPartitions=2).selectExpr(
            "id",
            "string(id % 3)",
            f"CAST(nullif(id * id % 31, 4) AS {x_type})",
            f"CAST(id % 7 + 1 AS {y_type})",
        )
        rows = OPERATORS[name](df.toDF(*column_names), *column_names).collect()
        return sorted(
            float(value) for row in rows for value in row if isinstance(value, Number)
        )

    with settings(spark, {HOT_KEY_ROWS_CONF: 20}), ThreadPoolExecutor() as pool:
        baseline, *variants = pool.map(collect_numeric_results, TABLES)
    assert baseline
    assert variants == [pytest.approx(baseline)] * len(variants)
