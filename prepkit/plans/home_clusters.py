"""K-means clustering of properties by location and age."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from prepkit.functions.draws import DEFAULT_SEED
from prepkit.operators.kmeans import KMeansModel, fit_kmeans
from prepkit.operators.missing import complete_cases
from prepkit.operators.sampling import Split, exact_split
from prepkit.operators.scaling import MinMaxScaler, scaled_names
from prepkit.plans.delivery import write_result
from prepkit.plans.homes import home_age
from prepkit.plans.sale_pairs import error_by_home_group
from prepkit.sources.catalog import PROPERTIES, read_table

_LOCATION_COLUMNS = ("latitude", "longitude")
_HOLDOUT_FEATURES = (*_LOCATION_COLUMNS, "age")


@dataclass(frozen=True)
class HoldoutClusters:
    """A train/validate/test split, with a scaler and k-means model fitted on the train set only."""

    split: Split
    scaler: MinMaxScaler
    model: KMeansModel

    def assignments(self) -> DataFrame:
        """Return each home's split, scaled features, cluster and distance to the centroid."""
        assigned_df = self.model.assign(self.scaler.transform(self.split.rows))
        return assigned_df.select(
            "id", "split", *self.model.features, "cluster", "distance"
        )

    def fit_by_split(self) -> DataFrame:
        """Return the home count and mean squared distance to the centroid per split and cluster.

        Much larger distances on the holdout sets than on the train set indicate overfitting.
        """
        return (
            self.assignments()
            .groupBy("split", "cluster")
            .agg(
                count("*").alias("size"),
                expr("avg(distance * distance) AS mean_inertia"),
            )
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the assignments, fit metrics per split, and the scaler and centroids for reuse."""
        spark = self.split.rows.sparkSession
        return {
            "assignments": self.assignments(),
            "fit_by_split": self.fit_by_split(),
            "scaler": self.scaler.to_table(spark),
            "centroids": self.model.to_table(spark),
        }


def run_holdout_clustering(
    spark: SparkSession, data_dir: str, k: int = 3, seed: int = DEFAULT_SEED
) -> HoldoutClusters:
    """Split the homes with a known location and age, and fit k-means on the train set only."""
    properties_df = read_table(
        spark, data_dir, PROPERTIES, ["id", *_LOCATION_COLUMNS, "yearbuilt"]
    )
    split = exact_split(
        complete_cases(properties_df).withColumn("age", home_age()), ["id"], seed
    )
    scaler = MinMaxScaler.fit(split.train, _HOLDOUT_FEATURES)
    train_df = scaler.transform(split.train)
    fit_result = fit_kmeans(train_df, scaled_names(_HOLDOUT_FEATURES), k, ["id"], seed)
    return HoldoutClusters(split, scaler, fit_result.model)


def cluster_properties_holdout(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Assign the train, validate and test homes to clusters using a model fitted on train.

    If ``tables_dir`` is set, write the assignments there, with the scaler and centroids for reuse.
    """
    return write_result(
        run_holdout_clustering(spark, data_dir), tables_dir
    ).assignments()


def holdout_cluster_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well the clusters fitted on train generalize to the validate and test sets."""
    return run_holdout_clustering(spark, data_dir).fit_by_split()


def error_by_location_cluster(
    spark: SparkSession, data_dir: str, k: int = 6, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Group the homes into ``k`` location clusters and aggregate the estimate error per cluster."""
    properties_df = read_table(
        spark, data_dir, PROPERTIES, ["id", "parcelid", *_LOCATION_COLUMNS]
    )
    geocoded_df = complete_cases(properties_df, _LOCATION_COLUMNS)
    model = fit_kmeans(geocoded_df, _LOCATION_COLUMNS, k, ["id"], seed).model
    errors_df = error_by_home_group(
        spark, data_dir, model.assign(geocoded_df), "cluster"
    )
    return errors_df.withColumns(model.centroid_columns(col("cluster"))).select(
        "cluster",
        *model.centroid_names(),
        "num_properties",
        "n",
        "mean_logerror",
        "mean_abs_error"
    )
