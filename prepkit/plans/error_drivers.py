"""Multiple regression of estimate error on candidate drivers, and hypothesis tests of its sign."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr, lit

from prepkit.functions.draws import DEFAULT_SEED
from prepkit.operators.association import chi_square_test, welch_test
from prepkit.operators.missing import complete_cases
from prepkit.operators.regression import GroupedLinearModel
from prepkit.operators.reshape import reindex_by_keys
from prepkit.operators.sampling import SPLITS, Split
from prepkit.plans.delivery import write_result
from prepkit.plans.homes import COUNTIES, with_error_columns
from prepkit.plans.wrangling import KEY_COLUMNS, prepare_properties, split_homes
from prepkit.workspace import local_table, materialize

DRIVER_COLUMNS = ("age", "bathrooms", "tax_per_sqft", "val_per_sqft")
_ALL_COUNTIES = "all"
_TEST_RESULT_COLUMNS = ("statistic", "df", "p_value", "reject_null")


@dataclass(frozen=True)
class ErrorModel:
    """The ``split`` homes, and a ``model`` of absolute error fitted on the training set only."""

    split: Split
    model: GroupedLinearModel

    def predictions(self) -> DataFrame:
        """Return each home with its prediction, residual and baseline (the training mean)."""
        return self.model.predict(self.split.rows).select(
            *KEY_COLUMNS,
            "split",
            "abs_error",
            "predicted",
            (col("abs_error") - col("predicted")).alias("residual"),
            lit(self.model.mean).cast("double").alias("baseline"),
        )

    def accuracy(self) -> DataFrame:
        """Compute the RMSE of the model and of the mean baseline for each split."""
        by_split = self.predictions().groupBy("split")
        metrics = by_split.agg(
            expr("count(*) AS num_rows"),
            expr("count(predicted) AS num_predicted"),
            expr("sqrt(avg(pow(residual, 2))) AS model_rmse"),
            expr("sqrt(avg(pow(abs_error - baseline, 2))) AS baseline_rmse"),
        )
        splits = local_table(metrics.sparkSession, zip(SPLITS), "split string")
        return reindex_by_keys(
            metrics, splits, ["split"], zero=["num_rows", "num_predicted"]
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the model coefficients and the evaluation metrics for each split."""
        return {"coefficients": self.model.to_table(), "accuracy": self.accuracy()}


def run_error_model(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> ErrorModel:
    """Regress absolute error on the drivers in the training set, with an intercept per county."""
    split = split_homes(prepare_properties(spark, data_dir), seed).transform(
        with_error_columns
    )
    return ErrorModel(
        split,
        GroupedLinearModel.fit(split.train, "abs_error", DRIVER_COLUMNS, "county"),
    )


def model_error_drivers(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Return the absolute error, linear model prediction and mean baseline for each complete case.

    Writes the coefficients and each split's model and baseline RMSE to ``tables_dir``.
    """
    return write_result(run_error_model(spark, data_dir), tables_dir).predictions()


def error_sign_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether error sign is associated with error size or home size, overall and per county.

    Rows with subject ``abs_error`` hold Welch's t-test (positive minus negative), and those with
    ``home_size`` hold Pearson's chi-square test. Both use all complete cases, and are null where
    undefined.
    """
    homes = with_error_columns(complete_cases(prepare_properties(spark, data_dir)))
    homes = homes.withColumn("scope", explode(array(lit(_ALL_COUNTIES), "county")))
    scopes = local_table(
        spark, zip([_ALL_COUNTIES, *COUNTIES.values()]), "scope string"
    )
    t_tests = welch_test(
        homes, "abs_error", "error_sign", ("positive", "negative"), ["scope"]
    )
    t_tests = reindex_by_keys(
        t_tests, scopes, ["scope"], zero=["n_positive", "n_negative"]
    )
    t_tests = materialize(t_tests)
    chi2_tests = chi_square_test(homes, "error_sign", "home_size", ["scope"])
    chi2_tests = t_tests.drop(*_TEST_RESULT_COLUMNS).join(chi2_tests, "scope", "left")

    def format_results(tests: DataFrame, subject: str) -> DataFrame:
        sample_stats = ["n_positive", "n_negative", "mean_positive", "mean_negative"]
        return tests.select(
            "scope", lit(subject).alias("subject"), *sample_stats, *_TEST_RESULT_COLUMNS
        )

    return format_results(t_tests, "abs_error").union(
        format_results(chi2_tests, "home_size")
    )
