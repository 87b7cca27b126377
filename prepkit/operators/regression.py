"""Fixed-effects least squares: one intercept per group, with slopes shared by all groups.

Centring each group on its own means eliminates the intercepts. One scan computes per-group means
and covariances, Spark pools them, and only a small linear system is left to solve on the driver.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, lit

from prepkit.functions.columns import (
    col,
    double_sql,
    unique_column_name,
    measure,
    quote_all,
)
from prepkit.functions.pooling import pooled_mean
from prepkit.operators.joins import GroupFacts
from prepkit.operators.missing import complete_cases
from prepkit.workspace import local_table, materialize

# A correlation matrix eigenvalue below this means the features are collinear up to rounding error.
_COLLINEARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class GroupedLinearModel:
    """Linear model with per-group ``intercepts``, unscaled ``slopes`` and the target's ``mean``.

    Constant features have no slope. If the solution is not unique, all coefficients are null.
    """

    intercepts: GroupFacts
    slopes: Mapping[str, float | None]
    mean: float | None

    @classmethod
    def fit(
        cls, df: DataFrame, target: str, features: Sequence[str], group_column: str
    ) -> "GroupedLinearModel":
        """Fit unregularized ordinary least squares on rows with no missing model columns."""
        columns = [*features, target]
        moments_df = materialize(
            _group_moments(
                complete_cases(df, [group_column, *columns]), columns, group_column
            )
        )
        scatter, has_variance, target_mean = _pool_group_moments(
            moments_df, len(columns)
        )
        feature_indices = np.flatnonzero(has_variance[:-1])
        slopes = dict(
            zip(
                feature_indices,
                _solve_slopes(
                    scatter[np.ix_(feature_indices, feature_indices)],
                    scatter[feature_indices, -1],
                ),
            )
        )
        feature_contribution = _weighted_sum(
            {f"mean_{i}": slope for i, slope in slopes.items()}
        )
        intercepts_df = moments_df.select(
            "key", F.col(f"mean_{len(features)}") - feature_contribution
        )
        return cls(
            GroupFacts.compute(
                intercepts_df.toDF(group_column, unique_column_name(df, "intercept")),
                [group_column],
            ),
            {features[i]: slope for i, slope in slopes.items()},
            target_mean,
        )

    def predict(self, df: DataFrame, output_column: str = "predicted") -> DataFrame:
        """Add a prediction column, which is null for an unseen group or a missing feature."""
        intercept_column = unique_column_name(df, "intercept")
        joined_df = self.intercepts.renamed(intercept_column).attach_to(df, "left")
        joined_df = joined_df.select(*quote_all(df.columns), intercept_column)
        return joined_df.withColumn(
            output_column, col(intercept_column) + _weighted_sum(self.slopes)
        ).drop(intercept_column)

    def to_table(self) -> DataFrame:
        """Return one ``coefficient`` per ``term``: the group intercepts and the feature slopes."""
        intercepts_df = self.intercepts.table.toDF("key", "coefficient")
        slope_rows = [("slope", name, slope) for name, slope in self.slopes.items()]
        schema = "kind string, term string, coefficient double"
        return local_table(intercepts_df.sparkSession, slope_rows, schema).union(
            intercepts_df.selectExpr("'intercept'", "string(key)", "coefficient")
        )


def _weighted_sum(weights: Mapping[str, float | None]) -> Column:
    terms = (
        measure(name) * expr(double_sql(weight)) for name, weight in weights.items()
    )
    return sum(terms, lit(0.0))


def _group_moments(
    df: DataFrame, columns: Sequence[str], group_column: str
) -> DataFrame:
    """Compute ``n``, means, bounds and covariances per group ``key``, named by column position."""
    positions = range(len(columns))
    agg_exprs = ["count(*) AS n"]
    for i in positions:
        agg_exprs += [
            f"avg(x{i}) AS mean_{i}",
            f"min(x{i}) AS low_{i}",
            f"max(x{i}) AS high_{i}",
        ]
    for i, j in combinations_with_replacement(positions, 2):
        both_vary_sql = f"min(x{i}) < max(x{i}) AND min(x{j}) < max(x{j})"
        agg_exprs.append(
            f"if({both_vary_sql}, covar_pop(x{i}, x{j}), 0D) AS covariance_{i}_{j}"
        )
    values_df = df.select(col(group_column), *map(measure, columns))
    values_df = values_df.toDF("key", *(f"x{i}" for i in positions))
    return values_df.groupBy("key").agg(*map(expr, agg_exprs))


def _pool_group_moments(
    moments_df: DataFrame, num_columns: int
) -> tuple[np.ndarray, list[bool], float | None]:
    """Return the within-group scatter matrix, non-constant column flags and last column's mean."""
    pairs = combinations_with_replacement(range(num_columns), 2)
    cross_products, has_variance, target_mean = moments_df.agg(
        array(*(expr(f"nvl(sum(n * covariance_{i}_{j}), 0D)") for i, j in pairs)),
        array(
            *(
                expr(f"nvl(min(low_{i}) < max(high_{i}), false)")
                for i in range(num_columns)
            )
        ),
        pooled_mean(F.col("n"), F.col(f"mean_{num_columns - 1}")),
    ).first()
    scatter = np.zeros((num_columns, num_columns))
    scatter[np.triu_indices(num_columns)] = scatter.T[np.triu_indices(num_columns)] = (
        cross_products
    )
    return scatter, has_variance, target_mean


def _solve_slopes(
    scatter: np.ndarray, target_cross_products: np.ndarray
) -> list[float | None]:
    """Solve for the slopes using the correlation matrix, so feature scale does not matter."""
    scale = np.sqrt(np.diag(scatter))
    if scale.all():
        correlations = scatter / np.outer(scale, scale)
        if (np.linalg.eigvalsh(correlations) > _COLLINEARITY_TOLERANCE).all():
            return (
                np.linalg.solve(correlations, target_cross_products / scale) / scale
            ).tolist()
    return [None] * len(scale)
