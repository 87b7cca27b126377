"""Reports on price estimate error across all sales, without cleaning or outlier removal.

Each report covers all sales joined to property records on ``parcelid``, including duplicates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from prepkit.functions.features import interval_label
from prepkit.operators.bootstrap import bootstrap_mean_intervals
from prepkit.operators.correlation import (
    correlation_matrix,
    pearson_test,
    trend_by_feature,
    trend_lines,
)
from prepkit.operators.means import (
    mean_intervals,
    one_way_anova,
    t_test_against_overall,
)
from prepkit.operators.outliers import box_stats
from prepkit.operators.sampling import CHART_SAMPLE_SIZE, sample_join, scatter_points
from prepkit.plans.homes import (
    AGE_BANDS,
    ERROR_COLUMNS,
    MAIN_NUMERIC_COLUMNS,
    with_error_columns,
)
from prepkit.plans.sale_pairs import (
    WEIGHT_COLUMN,
    errors_by_county,
    read_home_records,
    build_weighted_pairs,
    read_sales_with_error,
)
from prepkit.sources.catalog import TRANSACTIONS, read_table
from prepkit.workspace import materialize

# The pool count is 1 wherever it is non-null, so its correlations are undefined.
_HOME_NUMERIC_COLUMNS = tuple(
    name for name in MAIN_NUMERIC_COLUMNS if name != "poolcnt"
)
_FEATURES = (
    *(name for name in _HOME_NUMERIC_COLUMNS if name != "yearbuilt"),
    "age",
    "logerror",
)
_FACTOR_COLUMNS = (
    "fips",
    "regionidzip",
    "bedroomcnt",
    "heatingorsystemtypeid",
    "airconditioningtypeid",
)
_FACET_COLUMNS = ("county", "error_sign")


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of features and errors, including sales with a null error."""
    sales = read_table(spark, data_dir, TRANSACTIONS, ["parcelid", "logerror"])
    pairs = build_weighted_pairs(
        spark, data_dir, _HOME_NUMERIC_COLUMNS, sales.where("parcelid IS NOT NULL")
    )
    return correlation_matrix(pairs, [*_FEATURES, "abs_error"], WEIGHT_COLUMN)


def age_error_correlation_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the Pearson correlation between home age and absolute error per zip code."""
    pairs = build_weighted_pairs(
        spark, data_dir, ["regionidzip", "yearbuilt"], complete=True
    )
    return pearson_test(pairs, "age", "abs_error", ["regionidzip"], WEIGHT_COLUMN)


def anova_error_by_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test if signed and absolute error differ by county, zip code, bedrooms, heating or cooling."""
    pairs = build_weighted_pairs(spark, data_dir, _FACTOR_COLUMNS)
    return one_way_anova(
        pairs, ["logerror", "abs_error"], _FACTOR_COLUMNS, WEIGHT_COLUMN
    )


def zip_error_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each zip code's mean error is significantly above or below the overall mean."""
    pairs = build_weighted_pairs(spark, data_dir, ["regionidzip"])
    return t_test_against_overall(pairs, "logerror", ["regionidzip"], WEIGHT_COLUMN)


def error_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean absolute error by home age band and error sign."""
    pairs = build_weighted_pairs(spark, data_dir, ["yearbuilt"])
    binned = pairs.withColumn("age_band", interval_label(col("age"), AGE_BANDS))
    return mean_intervals(
        binned, "abs_error", ["age_band", "error_sign"], WEIGHT_COLUMN
    )


def error_by_county_bedrooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean absolute error by county, bedroom count and error sign."""
    pairs = build_weighted_pairs(spark, data_dir, ["fips", "bedroomcnt"])
    renamed = pairs.withColumnRenamed("bedroomcnt", "bedrooms")
    return mean_intervals(
        renamed, "abs_error", ["county", "bedrooms", "error_sign"], WEIGHT_COLUMN
    )


def error_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of absolute error per county and error sign."""
    errors = materialize(errors_by_county(spark, data_dir))
    return box_stats(errors, "abs_error", _FACET_COLUMNS, WEIGHT_COLUMN)


def bootstrap_error_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for mean absolute error per county and error sign."""
    errors = errors_by_county(spark, data_dir)
    return bootstrap_mean_intervals(errors, "abs_error", _FACET_COLUMNS, WEIGHT_COLUMN)


def error_trend_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a trend line of absolute error against each feature."""
    pairs = build_weighted_pairs(spark, data_dir, _HOME_NUMERIC_COLUMNS)
    return trend_by_feature(pairs, _FEATURES, "abs_error", WEIGHT_COLUMN)


def age_trend_by_county_sign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a trend line of absolute error against home age, per county and error sign."""
    pairs = build_weighted_pairs(spark, data_dir, ["fips", "yearbuilt"])
    return trend_lines(pairs, "age", "abs_error", _FACET_COLUMNS, WEIGHT_COLUMN)


def error_scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 1,000 random sales for scatter plots of absolute error against each feature."""
    sales = read_sales_with_error(spark, data_dir, "transaction_id").distinct()
    homes = read_home_records(spark, data_dir, ["id", *_HOME_NUMERIC_COLUMNS])
    keys = ("transaction_id", "id")
    pairs = with_error_columns(
        sample_join(sales, homes, ["parcelid"], CHART_SAMPLE_SIZE, keys)
    )
    return scatter_points(pairs, _FEATURES, keys, ERROR_COLUMNS)
