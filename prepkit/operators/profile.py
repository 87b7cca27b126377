"""Table profiling. The number of scans is independent of the number of columns."""

from collections.abc import Sequence
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    count_if,
    desc,
    isnull,
    lit,
    stddev_samp,
)

from prepkit.functions.columns import (
    numeric_columns,
    columns_except,
    array_lookup,
    quote_all,
    text_columns,
)
from prepkit.functions.pooling import pooled_mean, pooled_std
from prepkit.operators.binning import EqualWidthBins
from prepkit.operators.joins import GroupFacts
from prepkit.operators.missing import (
    FillCounts,
    complete_cases,
    count_non_null_by_column,
    normalize_missing,
    values_present,
)
from prepkit.operators.quantiles import column_quantiles, column_quartiles_and_moments
from prepkit.operators.ranking import number_rows
from prepkit.operators.reshape import (
    reindex_by_columns,
    unpivot_categorical_columns,
    unpivot_numeric_columns,
    union_tables,
)
from prepkit.workspace import local_table, materialize, side_by_side

_PROFILE_SCHEMA = "section string, column_name string, item string, value double"
_MISSING_COUNT_SQL = "num_rows - non_null"
# Force std to 0 for constant columns; merging partial aggregates can introduce rounding error.
_STD_SQL = "if(n > 1 AND min_value = max_value, 0D, std) AS std"


def head(df: DataFrame, keys: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows ordered by ``keys``."""
    return df.orderBy(*quote_all(keys)).limit(n)


def table_shape(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``num_rows`` and ``num_columns`` for the table, or for each group in ``by``."""
    num_columns = lit(len(columns_except(df, by))).alias("num_columns")
    return df.groupBy(*quote_all(by)).agg(count("*").alias("num_rows"), num_columns)


def schema_info(df: DataFrame) -> DataFrame:
    """Return each column's zero-based ``position``, ``data_type`` and ``non_null`` count."""
    data_type = array_lookup([dtype for _, dtype in df.dtypes], "position").alias(
        "data_type"
    )
    return count_non_null_by_column(df, df.columns).select(
        "column_name", "position", data_type, "non_null"
    )


def nulls_by_column(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the count and percentage of missing values in each non-key column."""
    return count_non_null_by_column(df, columns_except(df, keys)).selectExpr(
        "column_name",
        f"{_MISSING_COUNT_SQL} AS num_rows_missing",
        f"try_divide(100D * ({_MISSING_COUNT_SQL}), num_rows) AS percent_rows_missing",
    )


def nulls_by_row(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count rows by their number of missing values, excluding the ``keys`` columns."""
    columns = columns_except(df, keys)
    return (
        df.groupBy(
            (len(columns) - values_present(df, columns)).alias("num_cols_missing")
        )
        .count()
        .selectExpr(
            "num_cols_missing",
            f"try_divide(100D * num_cols_missing, {len(columns)}) AS percent_cols_missing",
            "count AS num_rows",
        )
    )


def null_rate_by_group(
    df: DataFrame, by: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Return the row count, missing count and missing fraction for each group and column."""
    columns = columns_except(df, [*keys, *by])
    return count_non_null_by_column(complete_cases(df, by), columns, by).selectExpr(
        *quote_all(by),
        "column_name",
        "num_rows",
        f"{_MISSING_COUNT_SQL} AS num_missing",
        f"({_MISSING_COUNT_SQL}) / num_rows AS fraction_missing",
    )


def column_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute counts, mean, sample standard deviation, min and max per column in one scan."""
    moments_df = (
        unpivot_numeric_columns(df, columns)
        .groupBy("position")
        .agg(
            count("value").alias("n"),
            count_if(isnull("value")).alias("num_missing"),
            avg("value").alias("mean"),
            stddev_samp("value").alias("std"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    return _moments_report(
        reindex_by_columns(moments_df, columns, zero=["n", "num_missing"])
    )


def pool_column_moments(parts: DataFrame) -> DataFrame:
    """Merge a union of partial :func:`column_moments` results into whole-table statistics."""
    n, mean = col("n"), col("mean")
    pooled_df = parts.groupBy("column_name").agg(
        F.sum(n).alias("n"),
        F.sum("num_missing").alias("num_missing"),
        pooled_mean(n, mean).alias("mean"),
        pooled_std(n, mean, col("std")).alias("std"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )
    return _moments_report(pooled_df)


def _moments_report(moments_df: DataFrame) -> DataFrame:
    return moments_df.selectExpr(
        "column_name", "n", "num_missing", "mean", _STD_SQL, "min_value", "max_value"
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per column."""
    stats_df = column_quartiles_and_moments(df, columns)
    return reindex_by_columns(stats_df, columns, zero=["n"]).selectExpr(
        "column_name",
        "n",
        "mean",
        _STD_SQL,
        "min_value",
        "q1",
        "median",
        "q3",
        "max_value",
    )


def estimate_percentiles(
    df: DataFrame, columns: Sequence[str], percents: Sequence[int], rank_error: float
) -> DataFrame:
    """Return approximate percentiles, with one row per column and ``percent``.

    Each estimate is one of the column's ``n`` values, within ``rank_error`` of the target rank.
    """
    probabilities = {f"p{percent}": percent / 100 for percent in percents}
    quantiles_df = column_quantiles(df, columns, probabilities, rank_error)
    map_entries_sql = ", ".join(f"{percent}, p{percent}" for percent in percents)
    return (
        reindex_by_columns(quantiles_df, columns, zero=["n"])
        .selectExpr(
            "column_name",
            "n",
            f"explode(map({map_entries_sql})) AS (percent, estimate)",
        )
        .select("column_name", "percent", "n", "estimate")
    )


def _value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        unpivot_categorical_columns(
            normalize_missing(df.selectExpr(*quote_all(columns))), columns
        )
        .where("value IS NOT NULL")
        .groupBy("column_name", "value")
        .agg(count("*").alias("num_rows"))
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``num_rows`` and frequency rank (``position``) per column and distinct ``value``.

    Ties are broken in code point order. High-cardinality columns are supported.
    """
    counts_df = materialize(_value_counts(df, columns))
    order = [desc("num_rows"), asc("value")]
    return number_rows(counts_df, ["column_name"], order).drop("group_rows")


def summarize(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Profile all columns except ``keys`` as ``(section, column_name, item, value)`` rows.

    The sections are ``info``, ``nulls_by_col``, ``nulls_by_row`` (under the column name ``*``),
    ``describe`` and ``bins`` for numeric columns, and ``value_counts`` for text columns. Missing
    value counts and quartiles are computed concurrently.
    """
    numeric_cols = numeric_columns(df, keys)
    text_cols = text_columns(df, keys)
    section_builders = [lambda: _missing_sections(df, columns_except(df, keys))]
    if numeric_cols:
        section_builders.append(lambda: _numeric_sections(df, numeric_cols))
    sections = side_by_side(df.sparkSession, call, section_builders)
    if text_cols:
        sections.append(
            _to_profile_section(_value_counts(df, text_cols), "value_counts", "value")
        )
    return union_tables(*sections).select("section", "column_name", "item", "value")


def _missing_sections(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build the ``info``, ``nulls_by_col`` and ``nulls_by_row`` sections.

    Grouping column counts by row completeness gives per-column and per-row results in one scan.
    """
    counts_by_completeness = FillCounts.fit_by(df, columns, values_present(df, columns))
    num_rows = sum(counts.rows for counts in counts_by_completeness.values())
    records = [
        ("nulls_by_row", "*", str(len(columns) - num_present), counts.rows)
        for num_present, counts in counts_by_completeness.items()
    ]
    for name in columns:
        num_missing = num_rows - sum(
            counts.filled[name] for counts in counts_by_completeness.values()
        )
        records += [
            ("info", name, "non_null", num_rows - num_missing),
            ("nulls_by_col", name, "num", num_missing),
            (
                "nulls_by_col",
                name,
                "percent",
                100 * num_missing / num_rows if num_rows else None,
            ),
        ]
    return local_table(df.sparkSession, records, _PROFILE_SCHEMA)


def _numeric_sections(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build the ``describe`` and ``bins`` sections, reusing each min and max to avoid a scan."""
    stats_df = GroupFacts.compute(describe(df, columns), ["column_name"]).table
    bounds = (
        stats_df.where("n > 0")
        .select("column_name", "min_value", "max_value")
        .collect()
    )
    bins = EqualWidthBins(
        {name: (low, high) for name, low, high in bounds}, 10, "right"
    )
    describe_section_df = stats_df.selectExpr(
        "'describe' AS section",
        "column_name",
        """stack(8,
            'count', double(n), 'mean', mean, 'std', std,
            'min', min_value, 'q1', q1, 'median', median, 'q3', q3, 'max', max_value
        ) AS (item, value)""",
    )
    return describe_section_df.union(
        _to_profile_section(bins.counts(df), "bins", "bin")
    )


def _to_profile_section(
    counts_df: DataFrame, section: str, item_column: str
) -> DataFrame:
    return counts_df.selectExpr(
        f"'{section}' AS section",
        "column_name",
        f"string({item_column}) AS item",
        "double(num_rows) AS value",
    )
