"""K-means clustering of flower measurements, evaluated against the known species labels."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lower

from prepkit.functions.draws import DEFAULT_SEED
from prepkit.operators.binning import bin_scatter_points, pair_density
from prepkit.operators.kmeans import (
    KMeansFit,
    assign_each,
    elbow_table,
    fit_from_labels,
    fit_kmeans,
    fit_kmeans_sweep,
    rank_feature_pairs,
)
from prepkit.operators.sampling import CHART_SAMPLE_SIZE, sample_rows
from prepkit.plans.delivery import write_result
from prepkit.sources.catalog import FLOWERS, read_table

KEY_COLUMN = "flower_id"
NUMERIC_COLUMNS = ("sepal_length", "sepal_width", "petal_length", "petal_width")
FEATURES = ("sepal_length", "petal_width")
NUM_CLUSTERS = 3
ELBOW_K_VALUES = range(2, 12)
_EXTENDED_FEATURES = (*FEATURES, "petal_length")
_EXTENDED_K_VALUES = (2, 3)


@dataclass(frozen=True)
class FlowerStudy:
    """Builds the clustering study's tables. Models are fitted lazily, on unscaled features."""

    flowers: DataFrame
    seed: int = DEFAULT_SEED

    @cached_property
    def fit(self) -> KMeansFit:
        """The main model: three clusters on two features, fitted without the species labels."""
        return fit_kmeans(self.flowers, FEATURES, NUM_CLUSTERS, [KEY_COLUMN], self.seed)

    def assignments(self) -> DataFrame:
        """Return each flower with its cluster and that cluster's centroid."""
        df = self.flowers.select(KEY_COLUMN, *FEATURES, "species")
        return self.fit.model.assign(df).drop("distance")

    def scatter_points(self) -> DataFrame:
        """Return a reproducible sample of the clustered flowers, small enough to plot."""
        clustered = self.assignments().where("cluster IS NOT NULL")
        return sample_rows(clustered, CHART_SAMPLE_SIZE, [KEY_COLUMN], self.seed)

    def scatter_cells(self) -> DataFrame:
        """Bin all clustered flowers on a 100x100 grid, one point per cluster, species and cell."""
        model = self.fit.model
        clustered = self.flowers.withColumn("cluster", model.cluster())
        cells = bin_scatter_points(clustered, *FEATURES, by=["cluster", "species"])
        x, y = model.centroid_columns(col("cluster")).values()
        cells = cells.withColumnRenamed("num_rows", "num_flowers")
        return cells.withColumns({"centroid_x": x, "centroid_y": y})

    def centroids(self) -> DataFrame:
        """Return each cluster's centroid, size, feature means and inertia."""
        return self.fit.summary(self.flowers.sparkSession)

    def cluster_vs_species(self) -> DataFrame:
        """Count flowers by cluster and species, without normalizing the species labels."""
        return (
            self.assignments()
            .groupBy("cluster", "species", *self.fit.model.centroid_names())
            .agg(count("cluster").alias("num_flowers"))
            .where("num_flowers > 0")
        )

    def elbow(self) -> DataFrame:
        """Return the clusters and inertia for each k from 2 to 11."""
        return elbow_table(
            self.flowers.sparkSession, self._sweep(FEATURES, ELBOW_K_VALUES)
        )

    def wider_assignments(self) -> DataFrame:
        """Return each flower's cluster for k = 2 and k = 3, with petal length as a third feature."""
        models = {
            k: fit.model
            for k, fit in self._sweep(_EXTENDED_FEATURES, _EXTENDED_K_VALUES).items()
        }
        return assign_each(self.flowers, models).drop(*NUMERIC_COLUMNS, "species")

    def tables(self) -> dict[str, DataFrame]:
        """Return the tables for all charts in the study."""
        return {
            "pair_density": pair_density(self.flowers, NUMERIC_COLUMNS),
            "assignments": self.assignments(),
            "scatter_points": self.scatter_points(),
            "centroids": self.centroids(),
            "cluster_vs_species": self.cluster_vs_species(),
            "elbow": self.elbow(),
            "wider_assignments": self.wider_assignments(),
        }

    def _sweep(
        self, features: Sequence[str], k_values: Sequence[int]
    ) -> dict[int, KMeansFit]:
        fits = fit_kmeans_sweep(
            self.flowers, [(features, k) for k in k_values], [KEY_COLUMN], self.seed
        )
        return dict(zip(k_values, fits))


def run_flower_study(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> FlowerStudy:
    """Read the flower table and return its clustering study."""
    return FlowerStudy(read_table(spark, data_dir, FLOWERS), seed)


def cluster_flowers(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Assign each flower to the nearest of three centroids.

    Writes all study tables, including pairwise distributions and the elbow curve, to ``tables_dir``.
    """
    return write_result(run_flower_study(spark, data_dir), tables_dir).assignments()


def flower_cluster_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 1,000 flowers with cluster, centroid and species, to plot clusters against species."""
    return run_flower_study(spark, data_dir).scatter_points()


def cluster_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all flowers binned for plotting by cluster and species, with the centroids."""
    return run_flower_study(spark, data_dir).scatter_cells()


def flower_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centroid, size, feature means and inertia of each of the three clusters."""
    return run_flower_study(spark, data_dir).centroids()


def cluster_vs_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contingency table of learned clusters and known species."""
    return run_flower_study(spark, data_dir).cluster_vs_species()


def kmeans_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inertia curve for manually choosing k with the elbow method."""
    return run_flower_study(spark, data_dir).elbow()


def kmeans_multi_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flower's cluster assignments for two values of k, using three features."""
    return run_flower_study(spark, data_dir).wider_assignments()


def flower_pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the joint distribution of each pair of numeric columns as a 5x5 histogram."""
    return pair_density(
        read_table(spark, data_dir, FLOWERS, NUMERIC_COLUMNS), NUMERIC_COLUMNS
    )


def choose_features_and_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all feature pairs, each with its best k. The top-ranked pair is recommended."""
    return rank_feature_pairs(
        read_table(spark, data_dir, FLOWERS), NUMERIC_COLUMNS, [KEY_COLUMN]
    )


def kmeans_from_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means with centroids initialized from the known species' means (case-insensitive).

    The clusters predict the species of unlabelled flowers. A ``cluster`` that differs from its
    ``label`` suggests that the flower is mislabelled.
    """
    flowers = read_table(spark, data_dir, FLOWERS).withColumn("label", lower("species"))
    return fit_from_labels(flowers, NUMERIC_COLUMNS, "label").select(
        KEY_COLUMN, "label", "cluster", "distance"
    )
