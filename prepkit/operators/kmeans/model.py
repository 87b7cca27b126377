"""Fitted k-means models: cluster assignment, persistence and summaries."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    expr,
    get,
    inline,
    lit,
    sqrt,
    struct,
)

from prepkit.functions import kernels
from prepkit.functions.columns import (
    with_optimizer_barrier,
    double_sql,
    measure,
    array_lookup,
    quote,
    quote_all,
)
from prepkit.workspace import local_table

_CENTROID_PREFIX = "centroid_"
# Up to this many coordinates in total, distances are inlined as one SQL expression per centroid.
_MAX_INLINE_TERMS = 256


@dataclass(frozen=True, eq=False)
class KMeansModel:
    """A k-means model with one row of ``centroids`` per cluster; the row index is the cluster ID.

    Assignment is a column expression, so it also works on streaming DataFrames. A row with a
    missing feature gets null, and ties go to the lower cluster ID.
    """

    features: tuple[str, ...]
    centroids: np.ndarray

    def cluster(self) -> Column:
        """Return the cluster ID of each row's nearest centroid."""
        if self.centroids.size > _MAX_INLINE_TERMS:
            assign_udf = arrow_udf(kernels.make_cluster_assigner(self.centroids), "int")
            return assign_udf(struct(*map(measure, self.features)))
        distances = self._squared_distances_sql()
        return expr(
            f"int(array_position({distances}, nanvl(array_min({distances}), NULL)) - 1)"
        )

    def squared_distance(self, cluster: Column | None = None) -> Column:
        """Return the squared distance to the nearest centroid, or to that of ``cluster``."""
        if self.centroids.size > _MAX_INLINE_TERMS:
            centroid = self.centroid_columns(
                self.cluster() if cluster is None else cluster
            )
            return sum(
                (measure(x) - coord) ** 2
                for x, coord in zip(self.features, centroid.values())
            )
        distances = self._squared_distances_sql()
        if cluster is None:
            return expr(f"nanvl(array_min({distances}), NULL)")
        return get(expr(distances), cluster)

    def centroid_names(self) -> list[str]:
        """Return the ``centroid_<feature>`` column name for each feature."""
        return [_CENTROID_PREFIX + name for name in self.features]

    def centroid_columns(self, cluster: Column) -> dict[str, Column]:
        """Return the centroid coordinates of ``cluster``, keyed by :meth:`centroid_names`."""
        named_coords = zip(self.centroid_names(), self.centroids.T.tolist())
        return {
            name: array_lookup(coords, cluster, "double")
            for name, coords in named_coords
        }

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``cluster``, the coordinates of its centroid, and the ``distance`` to it."""
        distance = sqrt(self.squared_distance())
        return df.withColumn(
            "cluster", with_optimizer_barrier(self.cluster())
        ).withColumns({**self.centroid_columns(col("cluster")), "distance": distance})

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the centroids as a DataFrame to store and later load with :meth:`from_table`."""
        rows = [
            (cluster, *centroid)
            for cluster, centroid in enumerate(self.centroids.tolist())
        ]
        return local_table(
            spark, rows, f"cluster int, {_double_fields_ddl(self.centroid_names())}"
        )

    @classmethod
    def from_table(cls, centroids_df: DataFrame) -> "KMeansModel":
        """Load a model from the output of :meth:`to_table`."""
        features = tuple(
            name.removeprefix(_CENTROID_PREFIX) for name in centroids_df.columns[1:]
        )
        centroids = np.array([row[1:] for row in sorted(centroids_df.collect())])
        return cls(features, centroids.reshape(-1, len(features)))

    def _squared_distances_sql(self) -> str:
        def build_distance_sql(centroid: np.ndarray) -> str:
            operands = zip(quote_all(self.features), map(double_sql, centroid))
            return " + ".join(
                f"({x} - {coord}) * ({x} - {coord})" for x, coord in operands
            )

        return f"array({', '.join(map(build_distance_sql, self.centroids)) or double_sql(None)})"


@dataclass(frozen=True, eq=False)
class KMeansFit:
    """A model and its per-cluster statistics from one scan."""

    model: KMeansModel
    sizes: np.ndarray
    means: np.ndarray
    inertias: np.ndarray
    # Number of rows that changed cluster since the previous model, if one was given.
    reassigned: int = 0

    @property
    def inertia(self) -> float:
        """The sum of squared distances from all rows to their centroids."""
        return float(self.inertias.sum())

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return each cluster's centroid, ``size``, ``mean_<feature>`` and ``inertia``."""
        cluster_stats = (self.model.centroids, self.sizes, self.means, self.inertias)
        rows = [
            (cluster, *centroid, size, *mean, inertia)
            for cluster, (centroid, size, mean, inertia) in enumerate(
                zip(*cluster_stats)
            )
        ]
        centroid_ddl = _double_fields_ddl(self.model.centroid_names())
        mean_ddl = _double_fields_ddl([f"mean_{name}" for name in self.model.features])
        return local_table(
            spark,
            rows,
            f"cluster int, {centroid_ddl}, size bigint, {mean_ddl}, inertia double",
        )


def elbow_table(spark: SparkSession, fits: Mapping[int, KMeansFit]) -> DataFrame:
    """Return centroid and ``size`` per ``k`` and cluster, with the fit's ``n`` and ``inertia``."""
    rows = [
        (k, cluster, *fit.model.centroids[cluster], fit.sizes.sum(), size, fit.inertia)
        for k, fit in fits.items()
        for cluster, size in enumerate(fit.sizes)
    ]
    centroid_ddl = _double_fields_ddl(next(iter(fits.values())).model.centroid_names())
    return local_table(
        spark,
        rows,
        f"k int, cluster int, {centroid_ddl}, n bigint, size bigint, inertia double",
    )


def assign_each(df: DataFrame, models: Mapping[int, KMeansModel]) -> DataFrame:
    """Return each row once per ``k``, with its ``cluster`` and centroid under that model."""
    cluster_columns = {f"_cluster_{k}": model.cluster() for k, model in models.items()}
    assignments = []
    for (k, model), cluster in zip(models.items(), map(col, cluster_columns)):
        fields = {"k": lit(k), "cluster": cluster, **model.centroid_columns(cluster)}
        assignments.append(
            struct(*(value.alias(name) for name, value in fields.items()))
        )
    return (
        df.withColumns(cluster_columns)
        .select("*", inline(array(*assignments)))
        .drop(*cluster_columns)
    )


def _double_fields_ddl(names: list[str]) -> str:
    return ", ".join(f"{quote(name)} double" for name in names)
