"""Exploratory analysis on the train set only, so no holdout data leaks into its statistics."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from prepkit.functions.columns import with_optimizer_barrier
from prepkit.functions.draws import DEFAULT_SEED
from prepkit.functions.features import map_codes
from prepkit.operators.joins import GroupFacts
from prepkit.operators.sampling import Split
from prepkit.plans.delivery import write_result
from prepkit.plans.exploration import Exploration, with_age_band
from prepkit.plans.homes import COUNTIES, with_error_columns
from prepkit.plans.wrangling import KEY_COLUMNS, prepare_properties, split_homes
from prepkit.workspace import materialize, side_by_side

# Group-by keys for each mean absolute error column.
GROUPINGS = {
    "county_mean": ("county",),
    "aircon_mean": ("aircon",),
    "heating_mean": ("heating",),
    "size_mean": ("home_size",),
    "size_sign_mean": ("home_size", "error_sign"),
    "bedrooms_mean": ("county", "bedrooms", "error_sign"),
    "county_size_mean": ("county", "home_size", "error_sign"),
    "age_mean": ("age_band", "error_sign"),
}


@dataclass(frozen=True)
class TrainExploration:
    """A ``split`` of the homes and the exploratory analysis (``study``) of its train set."""

    split: Split
    study: Exploration

    @cached_property
    def means(self) -> dict[str, GroupFacts]:
        """The count, mean absolute error and 95% CI for each grouping of the trimmed train set."""

        def compute_group_stats(group_keys: Sequence[str]) -> GroupFacts:
            return GroupFacts.compute(self.study.error_by(*group_keys), group_keys)

        spark = self.study.trimmed.sparkSession
        return dict(
            zip(GROUPINGS, side_by_side(spark, compute_group_stats, GROUPINGS.values()))
        )

    @cached_property
    def tests(self) -> DataFrame:
        """The results of the five hypothesis tests on the untrimmed train set."""
        return materialize(self.study.hypothesis_tests())

    def findings_per_home(self) -> DataFrame:
        """Return each home with its group means (if explored) and test statistics (if in train)."""
        is_train = col("split") == "train"
        is_explored = col("explored")
        homes_df = with_age_band(with_error_columns(self.split.rows))
        is_train_inlier = is_train & ~self.study.fences.is_outlier()
        homes_df = homes_df.withColumn(
            "explored", with_optimizer_barrier(is_train_inlier)
        )
        for name, group_stats in self.means.items():
            extra_columns = ["overall_mean"] if name == "county_mean" else []
            group_mean = col("mean_abs_error").alias(name)
            homes_df = group_stats.select(group_mean, *extra_columns).attach_to(
                homes_df, "left"
            )
        stats_by_subject = dict(self.tests.select("subject", "statistic").collect())
        stat_columns = {
            "age_r": map_codes(
                col("county"),
                {name: stats_by_subject[name] for name in COUNTIES.values()},
            ),
            "f_abs_error": lit(stats_by_subject["abs_error"]),
            "f_logerror": lit(stats_by_subject["logerror"]),
        }
        return homes_df.select(
            *KEY_COLUMNS,
            "split",
            is_explored,
            *(
                when(is_explored, col(name)).alias(name)
                for name in ("overall_mean", *GROUPINGS)
            ),
            *(
                when(is_train, stat.cast("double")).alias(name)
                for name, stat in stat_columns.items()
            ),
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the distributions, trends, group means and hypothesis test results."""
        mean_tables = {
            f"{name}s": group_stats.table for name, group_stats in self.means.items()
        }
        return {
            **self.study.distributions_and_trends(),
            **mean_tables,
            "hypothesis_tests": self.tests,
        }


def run_train_exploration(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> TrainExploration:
    """Split the prepared homes the same way as the property job, and analyze the train set."""
    split = split_homes(prepare_properties(spark, data_dir), seed)
    return TrainExploration(split, Exploration(split.train))


def explore_train_split(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Return each complete home with its split and the statistics computed on the train set.

    A home is ``explored`` if it is in the train set and within the fences fitted on that set. If
    ``tables_dir`` is set, write those homes and the data for every chart and test there.
    """
    return write_result(
        run_train_exploration(spark, data_dir), tables_dir
    ).findings_per_home()
