"""Exploratory analysis and significance tests of price estimate error in the prepared homes."""

from dataclasses import dataclass
from functools import cached_property
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from prepkit.functions.columns import numeric_columns
from prepkit.functions.draws import DEFAULT_SEED
from prepkit.functions.features import interval_label
from prepkit.functions.pooling import pooled_mean
from prepkit.operators.binning import histograms
from prepkit.operators.correlation import (
    correlation_matrix,
    pearson_test,
    trend_by_feature,
    trend_lines,
)
from prepkit.operators.means import mean_intervals, one_way_anova
from prepkit.operators.missing import complete_cases
from prepkit.operators.outliers import Fences, box_stats
from prepkit.operators.profile import value_counts
from prepkit.operators.reshape import unpivot_categorical_columns, reindex_by_keys
from prepkit.operators.sampling import CHART_SAMPLE_SIZE, sample_rows, scatter_points
from prepkit.plans.delivery import write_result, write_tables
from prepkit.plans.homes import AGE_BANDS, COUNTIES, ERROR_COLUMNS, with_error_columns
from prepkit.plans.wrangling import (
    CATEGORICAL_COLUMNS,
    KEY_COLUMNS,
    prepare_properties,
    split_homes,
)
from prepkit.workspace import local_table, side_by_side


def with_age_band(homes: DataFrame) -> DataFrame:
    """Add ``age_band``, which is null for an age outside all bands."""
    return homes.withColumn("age_band", interval_label(col("age"), AGE_BANDS))


@dataclass(frozen=True)
class Exploration:
    """Exploratory analysis of ``homes``, which contains only complete cases.

    Counts, histograms and hypothesis tests use all rows. The other tables use :attr:`trimmed`,
    so that a few outliers do not dominate a chart.
    """

    homes: DataFrame

    @property
    def measures(self) -> list[str]:
        """The numeric columns to analyze.

        Excludes ``poolcnt``: pools are so rare that every home with one would be an outlier.
        """
        return numeric_columns(self.homes, exclude=["id", "poolcnt"])

    @cached_property
    def fences(self) -> Fences:
        """The outlier fences fitted on :attr:`measures`."""
        return Fences.fit(self.homes, self.measures)

    @cached_property
    def trimmed(self) -> DataFrame:
        """The homes with no outlier in any measure, with ``abs_error`` and ``error_sign`` added."""
        return with_error_columns(self.fences.remove(self.homes))

    def outliers_removed(self) -> DataFrame:
        """Return one row with the total number of homes and the number removed as outliers."""
        return self.fences.tally(self.homes)

    def correlations(self) -> DataFrame:
        """Compute the correlation matrix of the measures and absolute error."""
        return correlation_matrix(self.trimmed, [*self.measures, "abs_error"])

    def error_by(self, *columns: str) -> DataFrame:
        """Compute mean absolute error and its 95% confidence interval, grouped by ``columns``."""
        return mean_intervals(with_age_band(self.trimmed), "abs_error", columns)

    def error_by_category(self) -> DataFrame:
        """Compute mean absolute error and its 95% confidence interval per categorical value."""
        unpivoted = unpivot_categorical_columns(
            self.trimmed, CATEGORICAL_COLUMNS, keep=["abs_error"]
        )
        return mean_intervals(unpivoted, "abs_error", ["column_name", "value"])

    def error_by_county_sign_size(self) -> DataFrame:
        """Compute mean absolute error by county, sign and home size, with the all-county mean."""
        join_keys = ["error_sign", "home_size"]
        county_means = self.error_by("county", *join_keys)
        pooled_means = county_means.groupBy(*join_keys).agg(
            pooled_mean(col("n"), col("mean_abs_error")).alias("all_counties_mean")
        )
        return county_means.join(pooled_means, join_keys).select(
            "county",
            *join_keys,
            "n",
            "mean_abs_error",
            "all_counties_mean",
            "overall_mean"
        )

    def hypothesis_tests(self) -> DataFrame:
        """Run five tests: age-error correlation in each county, and ANOVAs of error by county."""
        homes = with_error_columns(self.homes)
        counties = local_table(
            homes.sparkSession, zip(COUNTIES.values()), "county string"
        )
        age_correlations = reindex_by_keys(
            pearson_test(homes, "age", "abs_error", ["county"]),
            counties,
            ["county"],
            zero=["n"],
        )
        county_anova = one_way_anova(homes, ["abs_error", "logerror"], ["county"])
        result_columns = ["p_value", "reject_null"]
        return (
            age_correlations.select(lit("pearson"), "county", "n", "r", *result_columns)
            .union(
                county_anova.select(
                    lit("anova"), "measure", "n", "f_statistic", *result_columns
                )
            )
            .toDF("test", "subject", "n", "statistic", *result_columns)
        )

    def error_size_by_sign(self) -> DataFrame:
        """Run a one-way ANOVA of absolute error by error sign, equivalent to a pooled t-test."""
        return one_way_anova(
            with_error_columns(self.homes), ["abs_error"], ["error_sign"]
        )

    def scatter_sample(self) -> DataFrame:
        """Return a reproducible sample for scatter plots of error against each measure."""
        sample = sample_rows(self.trimmed, CHART_SAMPLE_SIZE, KEY_COLUMNS)
        return scatter_points(sample, self.measures, KEY_COLUMNS, ERROR_COLUMNS)

    def distributions_and_trends(self) -> dict[str, DataFrame]:
        """Return the trimmed homes and the data for all charts except those of group means."""
        homes = self.homes
        trimmed = self.trimmed
        facets = ["county", "error_sign"]
        # Most of these eagerly compute statistics from the data, so run them concurrently.
        builders = {
            "category_counts": lambda: value_counts(homes, CATEGORICAL_COLUMNS),
            "histograms": lambda: histograms(
                homes, numeric_columns(homes, exclude=["id"])
            ),
            "outliers_removed": self.outliers_removed,
            "correlations": self.correlations,
            "feature_trends": lambda: trend_by_feature(
                trimmed, self.measures, "abs_error"
            ),
            "scatter_points": self.scatter_sample,
            "age_trends": lambda: trend_lines(trimmed, "age", "abs_error", facets),
            "error_boxes": lambda: box_stats(trimmed, "abs_error", facets),
        }
        tables = side_by_side(homes.sparkSession, call, builders.values())
        return {"trimmed": trimmed, **dict(zip(builders, tables))}

    def tables(self) -> dict[str, DataFrame]:
        """Return the tables for all charts and hypothesis tests in the analysis."""
        return {
            **self.distributions_and_trends(),
            "error_by_category": self.error_by_category(),
            "error_by_age_band": self.error_by("age_band", "error_sign"),
            "error_by_home_size": self.error_by("home_size", "error_sign"),
            "error_by_county_bedrooms": self.error_by(
                "county", "bedrooms", "error_sign"
            ),
            "error_by_county_sign_size": self.error_by_county_sign_size(),
            "hypothesis_tests": self.hypothesis_tests(),
        }


def run_exploration(
    spark: SparkSession,
    data_dir: str,
    train_only: bool = False,
    seed: int = DEFAULT_SEED,
) -> Exploration:
    """Prepare the homes once and return an :class:`Exploration` of the complete cases.

    With ``train_only``, only the property job's training set is used, so its validation and test
    sets stay held out.
    """
    homes = prepare_properties(spark, data_dir)
    return Exploration(
        split_homes(homes, seed).train if train_only else complete_cases(homes)
    )


def trim_prepared_properties(
    spark: SparkSession,
    data_dir: str,
    tables_dir: str | None = None,
    train_only: bool = False,
) -> DataFrame:
    """Return the exploration set: prepared complete cases without outliers, with error columns.

    Writes the total number of homes and the number removed to ``tables_dir``.
    """
    exploration = run_exploration(spark, data_dir, train_only)
    write_tables({"outliers_removed": exploration.outliers_removed()}, tables_dir)
    return exploration.trimmed


def explore_valuation_error(
    spark: SparkSession,
    data_dir: str,
    tables_dir: str | None = None,
    train_only: bool = False,
) -> DataFrame:
    """Return the results of the exploration's five hypothesis tests.

    Writes the results and the data for all charts to ``tables_dir``.
    """
    return write_result(
        run_exploration(spark, data_dir, train_only), tables_dir
    ).hypothesis_tests()


def error_by_category(
    spark: SparkSession, data_dir: str, train_only: bool = False
) -> DataFrame:
    """Compute mean absolute error in the exploration set by county, cooling, heating and home size."""
    return run_exploration(spark, data_dir, train_only).error_by_category()


def error_by_county_sign_size(
    spark: SparkSession, data_dir: str, train_only: bool = False
) -> DataFrame:
    """Compute mean absolute error in the exploration set by county, error sign and home size."""
    return run_exploration(spark, data_dir, train_only).error_by_county_sign_size()


def error_by_home_size(
    spark: SparkSession, data_dir: str, train_only: bool = False
) -> DataFrame:
    """Compute mean absolute error in the exploration set by home size and error sign."""
    return run_exploration(spark, data_dir, train_only).error_by(
        "home_size", "error_sign"
    )


def exploration_correlations(
    spark: SparkSession, data_dir: str, train_only: bool = False
) -> DataFrame:
    """Compute the correlation matrix of the exploration set, including derived features."""
    return run_exploration(spark, data_dir, train_only).correlations()


def error_size_by_sign(
    spark: SparkSession, data_dir: str, train_only: bool = False
) -> DataFrame:
    """Test whether overestimates and underestimates differ in mean absolute error."""
    return run_exploration(spark, data_dir, train_only).error_size_by_sign()
