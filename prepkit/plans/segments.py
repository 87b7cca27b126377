"""Customer segmentation by age, income and spending score, and the effect of feature scaling."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from prepkit.functions.draws import DEFAULT_SEED
from prepkit.operators.kmeans import KMeansModel, fit_kmeans, fit_kmeans_sweep
from prepkit.operators.means import group_means
from prepkit.operators.missing import complete_cases, is_complete_row
from prepkit.operators.scaling import MinMaxScaler, scaled_names
from prepkit.plans.customers import KEY_COLUMN, NUMERIC_COLUMNS
from prepkit.plans.delivery import write_result
from prepkit.sources.catalog import CUSTOMERS, read_table

NUM_SEGMENTS = 5
_SCALED_COLUMNS = scaled_names(NUMERIC_COLUMNS)


def _scale_customers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, MinMaxScaler]:
    """Fit and apply a min-max scaler on complete rows; other rows get null scaled features."""
    customers_df = read_table(
        spark, data_dir, CUSTOMERS, [KEY_COLUMN, *NUMERIC_COLUMNS]
    )
    scaler = MinMaxScaler.fit(
        complete_cases(customers_df, NUMERIC_COLUMNS), NUMERIC_COLUMNS
    )
    is_complete = is_complete_row(customers_df, NUMERIC_COLUMNS)
    masked_columns = {name: when(is_complete, col(name)) for name in _SCALED_COLUMNS}
    return scaler.transform(customers_df).withColumns(masked_columns), scaler


@dataclass(frozen=True)
class Segmentation:
    """The customers, their feature scaler, and the k-means model fitted on the scaled features."""

    customers: DataFrame
    scaler: MinMaxScaler
    model: KMeansModel

    def assignments(self) -> DataFrame:
        """Return each customer's scaled features, cluster and distance, or nulls if incomplete."""
        return self.model.assign(self.customers).select(
            KEY_COLUMN, *_SCALED_COLUMNS, "cluster", "distance"
        )

    def profile(self) -> DataFrame:
        """Return each segment's size and its mean age, income and spending score, unscaled."""
        return group_means(
            self.model.assign(self.customers), NUMERIC_COLUMNS, ["cluster"]
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the assignments, the segment profiles, and the scaler and centroids for reuse."""
        spark = self.customers.sparkSession
        return {
            "assignments": self.assignments(),
            "profile": self.profile(),
            "scaler": self.scaler.to_table(spark),
            "centroids": self.model.to_table(spark),
        }


def run_segmentation(
    spark: SparkSession, data_dir: str, k: int = NUM_SEGMENTS, seed: int = DEFAULT_SEED
) -> Segmentation:
    """Cluster the customers into ``k`` segments using their scaled features."""
    customers_df, scaler = _scale_customers(spark, data_dir)
    return Segmentation(
        customers_df,
        scaler,
        fit_kmeans(customers_df, _SCALED_COLUMNS, k, [KEY_COLUMN], seed).model,
    )


def segment_customers(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Return each customer's segment assignment.

    If ``tables_dir`` is set, write the assignments, centroids, scaler and segment profiles there.
    """
    return write_result(run_segmentation(spark, data_dir), tables_dir).assignments()


def customer_segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and feature means of each customer segment."""
    return run_segmentation(spark, data_dir).profile()


@dataclass(frozen=True)
class ScalingComparison:
    """The ``cluster_raw`` and ``cluster_scaled`` assignments of customers with all features."""

    assignments: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """Return the assignments, a contingency table of the two clusterings, and cluster means."""
        grouped = self.assignments.groupBy("cluster_raw", "cluster_scaled")
        return {
            "assignments": self.assignments,
            "overlap": grouped.agg(count("*").alias("num_customers")),
            "raw_profile": group_means(
                self.assignments, NUMERIC_COLUMNS, ["cluster_raw"]
            ),
            "scaled_profile": group_means(
                self.assignments, NUMERIC_COLUMNS, ["cluster_scaled"]
            ),
        }


def run_scaling_comparison(
    spark: SparkSession, data_dir: str, k: int = NUM_SEGMENTS, seed: int = DEFAULT_SEED
) -> ScalingComparison:
    """Cluster the customers on raw and on scaled features. Without scaling, income dominates."""
    customers_df = complete_cases(_scale_customers(spark, data_dir)[0], NUMERIC_COLUMNS)
    raw_fit, scaled_fit = fit_kmeans_sweep(
        customers_df, [(NUMERIC_COLUMNS, k), (_SCALED_COLUMNS, k)], [KEY_COLUMN], seed
    )
    cluster_columns = {
        "cluster_raw": raw_fit.model.cluster(),
        "cluster_scaled": scaled_fit.model.cluster(),
    }
    return ScalingComparison(
        customers_df.withColumns(cluster_columns).drop(*_SCALED_COLUMNS)
    )


def kmeans_scaling_effect(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Return the raw and scaled cluster assignments of each customer with no missing features.

    If ``tables_dir`` is set, write the assignments, contingency table and cluster means there.
    """
    return write_result(run_scaling_comparison(spark, data_dir), tables_dir).assignments
