"""The customer job: export, profile, measure outliers, clean, split, encode and scale."""

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from prepkit.functions.columns import text_columns
from prepkit.functions.draws import DEFAULT_SEED
from prepkit.operators.encoding import MAX_INDICATORS, OneHotEncoder
from prepkit.operators.missing import drop_sparse
from prepkit.operators.outliers import EXCESS_SUFFIX, Fences, describe_excesses
from prepkit.operators.profile import head, summarize
from prepkit.operators.scaling import SCALED_SUFFIX, scaled_names
from prepkit.plans.delivery import write_result
from prepkit.plans.exports import export_customers
from prepkit.plans.model_data import ModelData
from prepkit.sources.catalog import CUSTOMERS, SCHEMAS, read_table

KEY_COLUMN = "customer_id"
NUMERIC_COLUMNS = ("age", "income", "spend_score")
CATEGORICAL_COLUMNS = ("gender", "segment")
# Minimum fraction of non-missing values required to keep a column.
CUSTOMER_COLUMN_FILL_THRESHOLD = 0.5

_EXCESS_COLUMNS = tuple(name + EXCESS_SUFFIX for name in NUMERIC_COLUMNS)
_OVERVIEW_TYPES = {
    **{name: SCHEMAS[CUSTOMERS][name] for name in (KEY_COLUMN, *NUMERIC_COLUMNS)},
    **dict.fromkeys(_EXCESS_COLUMNS, "double"),
    "split": "string",
    **dict.fromkeys(scaled_names([*NUMERIC_COLUMNS, *_EXCESS_COLUMNS]), "double"),
    **{f"{name}_indicator": "string" for name in CATEGORICAL_COLUMNS},
}


def with_upper_excess(customers: DataFrame) -> DataFrame:
    """Add the amount by which each numeric column exceeds its upper outlier fence."""
    return Fences.fit(customers, NUMERIC_COLUMNS).add_upper_excess(customers)


def _encode_categories(encoder: OneHotEncoder, rows: DataFrame) -> DataFrame:
    """One-hot encode ``rows``, or name the active indicators if there are too many levels."""
    within_limit = encoder.width <= MAX_INDICATORS
    return encoder.transform(rows) if within_limit else encoder.name_indicators(rows)


@dataclass(frozen=True)
class CustomerData:
    """All customers with their outlier ``excesses``, and the cleaned customers as model ``data``."""

    excesses: DataFrame
    data: ModelData

    @cached_property
    def encoder(self) -> OneHotEncoder:
        """The one-hot encoder fitted on the string columns of the training set."""
        train = self.data.split.train
        return OneHotEncoder.fit(train, text_columns(train))

    def overview(self) -> DataFrame:
        """Return one row per retained customer, with a fixed schema.

        Columns dropped during cleaning are null. Each categorical column is represented by the
        name of its active indicator instead of one 0/1 column per level.
        """
        df = self.encoder.name_indicators(self.data.side_by_side())
        dropped_columns = [name for name in _OVERVIEW_TYPES if name not in df.columns]
        null_columns = {
            name: lit(None).cast(_OVERVIEW_TYPES[name]) for name in dropped_columns
        }
        return df.withColumns(null_columns).selectExpr(*_OVERVIEW_TYPES)

    def tables(self) -> dict[str, DataFrame]:
        """Return the profile, excess statistics, and one-hot encoded raw and scaled splits."""
        encode = partial(_encode_categories, self.encoder)
        return {
            **self.data.tables(),
            **self.data.split.transform(encode).tables(),
            **self.data.scaled().transform(encode).sets(SCALED_SUFFIX),
            "levels": self.encoder.levels.table,
            "head": head(self.data.full, [KEY_COLUMN]),
            "excess_statistics": describe_excesses(self.excesses),
        }


def run_customer_job(
    spark: SparkSession,
    data_dir: str,
    export_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> CustomerData:
    """Export, clean, split and scale the customers.

    Category levels and scaling ranges are fitted on the training set only.
    """
    export_customers(spark, data_dir, export_dir)
    customers = read_table(spark, data_dir, CUSTOMERS)
    excesses = with_upper_excess(customers)
    cleaned = drop_sparse(
        excesses, CUSTOMER_COLUMN_FILL_THRESHOLD, keys=[KEY_COLUMN]
    ).table
    return CustomerData(
        excesses, ModelData.build(customers, cleaned, KEY_COLUMN, seed=seed)
    )


def wrangle_customers(
    spark: SparkSession,
    data_dir: str,
    tables_dir: str | None = None,
    export_dir: str | None = None,
) -> DataFrame:
    """Return each retained customer's excesses, split, scaled features and active indicators.

    Writes the profile, excess statistics, six split tables and their shapes to ``tables_dir``.
    """
    return write_result(
        run_customer_job(spark, data_dir, export_dir), tables_dir
    ).overview()


def summarize_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full profile of the customer table."""
    return summarize(read_table(spark, data_dir, CUSTOMERS), keys=[KEY_COLUMN])


def first_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five customers with the lowest IDs as a preview of the table."""
    return head(read_table(spark, data_dir, CUSTOMERS), [KEY_COLUMN])


def upper_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how far customers exceed the upper outlier fence of each numeric column."""
    return describe_excesses(
        with_upper_excess(read_table(spark, data_dir, CUSTOMERS, NUMERIC_COLUMNS))
    )


@dataclass(frozen=True)
class EncodedCustomers:
    """The customers and a one-hot encoder fitted on all their category levels."""

    customers: DataFrame
    encoder: OneHotEncoder

    def active_indicators(self) -> DataFrame:
        """Return the active indicator and its level index per customer and categorical column."""
        return self.encoder.active_indicators(self.customers, [KEY_COLUMN])

    def tables(self) -> dict[str, DataFrame]:
        """Return the wide table with a 0/1 column per level, the levels, and the sparse form."""
        return {
            "indicators": _encode_categories(self.encoder, self.customers),
            "levels": self.encoder.levels.table,
            "active_indicators": self.active_indicators(),
        }


def run_customer_encoding(spark: SparkSession, data_dir: str) -> EncodedCustomers:
    """One-hot encode the categorical columns of all customers."""
    customers = read_table(spark, data_dir, CUSTOMERS)
    return EncodedCustomers(
        customers, OneHotEncoder.fit(customers, CATEGORICAL_COLUMNS)
    )


def one_hot_customers(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Return the customers' one-hot encoding in sparse form, which has a fixed schema.

    Also writes the wide table, with a 0/1 column per level, to ``tables_dir``.
    """
    return write_result(
        run_customer_encoding(spark, data_dir), tables_dir
    ).active_indicators()
