"""Finding, filling and dropping missing values. Empty strings are not missing by default."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct

from prepkit.functions.columns import (
    with_optimizer_barrier,
    float_columns,
    columns_except,
    array_lookup,
    quote,
    quote_all,
    text_columns,
)

# Default minimum fraction of non-missing values needed to keep a column, and then a row.
MIN_COLUMN_FILL_RATE = 0.6
MIN_ROW_FILL_RATE = 0.75


def required_count(fraction: float, total: int) -> int:
    """Return ``fraction`` of ``total`` in exact decimal arithmetic, rounding half to even."""
    return round(Fraction(str(fraction)) * total)


def _nan_to_null_sql(df: DataFrame, columns: Iterable[str]) -> list[str]:
    float_names = set(float_columns(df))
    return [
        f"nanvl({quote(name)}, NULL)" if name in float_names else quote(name)
        for name in columns
    ]


def _join_balanced(terms: list[str], operator: str) -> str:
    """Combine terms pairwise, keeping the expression tree shallow for thousands of columns."""
    while len(terms) > 1:
        pairs = [terms[i : i + 2] for i in range(0, len(terms), 2)]
        terms = ["(" + f" {operator} ".join(pair) + ")" for pair in pairs]
    return terms[0]


def normalize_missing(df: DataFrame, *, empty_text: bool = False) -> DataFrame:
    """Convert NaN, and optionally empty strings, to null. Spark orders NaN above all numbers."""
    string_names = text_columns(df) if empty_text else []
    if not string_names and not float_columns(df):
        return df
    exprs = dict(zip(df.columns, _nan_to_null_sql(df, df.columns)))
    exprs.update({name: f"nullif({quote(name)}, '')" for name in string_names})
    return df.selectExpr(*(f"{expr} AS {quote(name)}" for name, expr in exprs.items()))


def values_present(df: DataFrame, columns: Sequence[str]) -> Column:
    """Count the non-missing values among ``columns`` in each row."""
    # Sum as doubles to avoid an overflow check on every addition.
    flags = [f"double({expr} IS NOT NULL)" for expr in _nan_to_null_sql(df, columns)]
    return F.expr(f"int({_join_balanced(flags or ['0'], '+')})")


def _non_null_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    counts_sql = ", ".join(f"count({expr})" for expr in _nan_to_null_sql(df, columns))
    return df.groupBy(*quote_all(by)).agg(
        F.count("*").alias("num_rows"),
        F.expr(f"CAST(array({counts_sql}) AS array<bigint>) AS filled"),
    )


def count_non_null_by_column(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``position``, ``column_name``, ``num_rows`` and ``non_null`` per group and column."""
    counts_df = _non_null_counts(df, columns, by).selectExpr(
        *quote_all(by), "num_rows", "posexplode(filled) AS (position, non_null)"
    )
    return counts_df.withColumn("column_name", array_lookup(columns, "position"))


@dataclass(frozen=True)
class FillCounts:
    """A table's row count and the number of non-missing values in each column."""

    rows: int
    filled: Mapping[str, int]

    @classmethod
    def fit(cls, df: DataFrame, keys: Sequence[str] = ()) -> "FillCounts":
        """Count non-missing values in every column except ``keys``, in one scan."""
        columns = columns_except(df, keys)
        num_rows, counts = _non_null_counts(df, columns).first()
        return cls(num_rows, dict(zip(columns, counts)))

    @classmethod
    def fit_by(
        cls, df: DataFrame, columns: Sequence[str], group_key: Column
    ) -> dict[object, "FillCounts"]:
        """Return the counts per value of ``group_key``, which must have low, fixed cardinality."""
        counts_df = _non_null_counts(
            df.withColumn("_kind", with_optimizer_barrier(group_key)),
            columns,
            ["_kind"],
        )
        return {
            key: cls(num_rows, dict(zip(columns, counts)))
            for key, num_rows, counts in counts_df.collect()
        }

    def dense_columns(self, min_fill_rate: float = MIN_COLUMN_FILL_RATE) -> list[str]:
        """Return the columns that meet ``min_fill_rate``, in schema order."""
        min_count = required_count(min_fill_rate, self.rows)
        return [name for name, count in self.filled.items() if count >= min_count]


def is_dense_row(
    df: DataFrame, columns: Sequence[str], min_fill_rate: float = MIN_ROW_FILL_RATE
) -> Column:
    """Return whether each row meets ``min_fill_rate`` across ``columns``."""
    return values_present(df, columns) >= required_count(min_fill_rate, len(columns))


def is_complete_row(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return whether each row has no missing values in ``columns``."""
    return is_dense_row(df, columns, 1.0)


def fill_constants(df: DataFrame, fill_values: Mapping[str, float | str]) -> DataFrame:
    """Replace missing values with a constant per column; columns not in ``df`` are skipped."""
    replacements = {
        quote(name): value for name, value in fill_values.items() if name in df.columns
    }
    return df.fillna(replacements) if replacements else df


def complete_cases(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the rows with no missing values in ``columns`` (all columns by default)."""
    # Plain null predicates, unlike ``dropna``, can be pushed down past joins and into the scan.
    columns, float_names = df.columns if columns is None else columns, set(
        float_columns(df)
    )
    predicates = [f"{name} IS NOT NULL" for name in quote_all(columns)]
    predicates += [
        f"NOT isnan({quote(name)})" for name in columns if name in float_names
    ]
    return df.where(_join_balanced(predicates, "AND")) if predicates else df


def drop_sparse_columns(
    df: DataFrame, min_fill_rate: float = MIN_COLUMN_FILL_RATE, keys: Sequence[str] = ()
) -> DataFrame:
    """Keep ``keys`` and the columns that meet ``min_fill_rate``."""
    return df.drop(
        *columns_except(
            df, [*keys, *FillCounts.fit(df, keys).dense_columns(min_fill_rate)]
        )
    )


def drop_sparse_rows(
    df: DataFrame,
    min_fill_rate: float = MIN_ROW_FILL_RATE,
    keys: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Keep the rows that meet ``min_fill_rate`` across all columns except ``keys``.

    If given, ``count_as`` names an extra column holding each row's non-missing count.
    """
    columns = columns_except(df, keys)
    counted_df = df.withColumn(
        "_present", with_optimizer_barrier(values_present(df, columns))
    )
    dense_df = counted_df.where(
        f"_present >= {required_count(min_fill_rate, len(columns))}"
    )
    return (
        dense_df.withColumnRenamed("_present", count_as)
        if count_as
        else dense_df.drop("_present")
    )


@dataclass(frozen=True)
class DenseSubset:
    """The result of :func:`drop_sparse`. ``rows`` still includes the sparse columns."""

    rows: DataFrame
    dense_columns: Sequence[str]
    sparse_columns: Sequence[str]

    @property
    def table(self) -> DataFrame:
        """The retained rows with only the retained columns, in their original order."""
        return self.rows.drop(*self.sparse_columns, "_present")

    def tables(self) -> dict[str, DataFrame]:
        """Return the cleaned table, keyed by output name."""
        return {"cleaned": self.table}

    def report(self, *columns: str) -> DataFrame:
        """Select ``columns`` of the retained rows, with ``values_present`` and ``columns_kept``."""
        return self.rows.select(
            *quote_all(columns),
            col("_present").alias("values_present"),
            lit(len(self.dense_columns)).alias("columns_kept"),
        )


def drop_sparse(
    df: DataFrame,
    column_share: float = MIN_COLUMN_FILL_RATE,
    row_share: float = MIN_ROW_FILL_RATE,
    keys: Sequence[str] = (),
) -> DenseSubset:
    """Drop columns that are sparse over all rows, then rows sparse in the remaining columns."""
    pruned_df = drop_sparse_columns(df, column_share, keys)
    sparse_columns = columns_except(df, pruned_df.columns)
    dense_rows_df = drop_sparse_rows(
        df, row_share, [*keys, *sparse_columns], count_as="_present"
    )
    return DenseSubset(dense_rows_df, columns_except(pruned_df, keys), sparse_columns)


def threshold_sweep(
    df: DataFrame, percents: Sequence[int], row_share: float = MIN_ROW_FILL_RATE
) -> DataFrame:
    """Report what :func:`drop_sparse` would keep at each column threshold, in two scans total."""
    counts = FillCounts.fit(df)
    summaries = []
    for percent in percents:
        dense_columns = counts.dense_columns(percent / 100)
        summaries.append(
            struct(
                lit(percent).alias("required_percent"),
                lit(len(dense_columns)).alias("columns_kept"),
                count_if(is_dense_row(df, dense_columns, row_share)).alias("rows_kept"),
                count_if(is_complete_row(df, dense_columns)).alias("complete_rows"),
                lit(",".join(sorted(columns_except(df, dense_columns)))).alias(
                    "dropped_columns"
                ),
            )
        )
    return df.agg(array(*summaries).alias("outcomes")).select(inline("outcomes"))
