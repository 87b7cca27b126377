"""Apply the property job's fitted preprocessing to a later year's homes without refitting."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from prepkit.functions.columns import with_optimizer_barrier
from prepkit.functions.draws import DEFAULT_SEED
from prepkit.operators.missing import (
    complete_cases,
    fill_constants,
    is_complete_row,
    is_dense_row,
)
from prepkit.operators.reshape import reindex_by_keys
from prepkit.operators.scaling import MinMaxScaler
from prepkit.plans import wrangling
from prepkit.plans.acquisition import select_homes
from prepkit.plans.delivery import write_result
from prepkit.plans.homes import DEFAULT_FILLS, SALE_YEAR
from prepkit.plans.model_data import ModelData
from prepkit.sources.snapshot import Snapshot
from prepkit.workspace import local_table, scratch_folder, materialize_parquet

STATUSES = ("sparse", "no_rooms", "incomplete", "ready")
_PREPROCESSING_PARAMS_SCHEMA = """
    kept_columns array<string>, area_quartiles array<double>,
    scaler array<struct<column_name: string, min_value: double, max_value: double>>"""


@dataclass(frozen=True)
class HomeRecipe:
    """The preprocessing parameters fitted by the property job."""

    kept_columns: Sequence[str]
    area_quartiles: Sequence[float | None]
    scaler: MinMaxScaler

    @classmethod
    def fit(cls, raw_df: DataFrame, seed: int = DEFAULT_SEED) -> "HomeRecipe":
        """Fit the parameters by running the property job's preprocessing steps on ``raw_df``."""
        cleaned = wrangling.clean_homes(raw_df)
        homes_df, quartiles = wrangling.prepare_homes_with_quartiles(cleaned.table)
        scaler = ModelData.build(
            homes_df, complete_cases(homes_df), "id", ["logerror"], seed
        ).scaler
        return cls(list(cleaned.dense_columns), list(quartiles), scaler)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the parameters to a single-row DataFrame that :meth:`from_table` can load."""
        ranges = [(name, *bounds) for name, bounds in self.scaler.ranges.items()]
        row = self.kept_columns, self.area_quartiles, ranges
        return local_table(spark, [row], _PREPROCESSING_PARAMS_SCHEMA)

    @classmethod
    def from_table(cls, params_df: DataFrame) -> "HomeRecipe":
        """Load the parameters from a DataFrame produced by :meth:`to_table`."""
        kept_columns, area_quartiles, ranges = params_df.first()
        scaler = MinMaxScaler({name: (low, high) for name, low, high in ranges})
        return cls(kept_columns, area_quartiles, scaler)

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        """Return one row per distinct home and error, with the analysis columns and a ``status``.

        No home is filtered out. The status names the first filter of the property job that the
        home fails, or is ``ready`` if it passes them all.
        """
        filled_df = fill_constants(raw_df, DEFAULT_FILLS)
        flagged_df = filled_df.withColumn(
            "is_dense", is_dense_row(filled_df, self.kept_columns)
        )
        home_size = wrangling.home_size(self.area_quartiles)
        homes_df = wrangling.with_features(flagged_df).withColumn(
            "home_size", home_size
        )
        homes_df = homes_df.select(*wrangling.PREPARED_COLUMNS, "is_dense").distinct()
        status = (
            when(~col("is_dense"), "sparse")
            .when(~wrangling.has_rooms().eqNullSafe(True), "no_rooms")
            .when(~is_complete_row(homes_df, wrangling.PREPARED_COLUMNS), "incomplete")
            .otherwise("ready")
        )
        return homes_df.withColumn("status", with_optimizer_barrier(status)).drop(
            "is_dense"
        )


@dataclass(frozen=True)
class NewSales:
    """Preprocessed ``homes`` and the saved parameters (``recipe``) that were applied to them."""

    homes: DataFrame
    recipe: HomeRecipe

    def homes_per_status(self) -> DataFrame:
        """Count the homes per status, including statuses with a count of zero."""
        statuses_df = local_table(
            self.homes.sparkSession, zip(STATUSES), "status string"
        )
        counts_df = self.homes.groupBy("status").agg(count("*").alias("num_homes"))
        return reindex_by_keys(counts_df, statuses_df, ["status"], zero=["num_homes"])

    def tables(self) -> dict[str, DataFrame]:
        """Return the ready homes (unscaled and scaled), status counts and fitted parameters."""
        ready_df = self.homes.where("status = 'ready'").drop("status")
        return {
            "ready": ready_df,
            "ready_scaled": self.recipe.scaler.transform(ready_df, suffix=""),
            "homes_per_status": self.homes_per_status(),
            "recipe": self.recipe.to_table(ready_df.sparkSession),
        }


def run_new_sales_job(
    spark: SparkSession,
    data_dir: str,
    recipe_dir: str | None = None,
    year: int = SALE_YEAR + 1,
) -> NewSales:
    """Preprocess the homes last sold in ``year`` using the parameters saved in ``recipe_dir``.

    If none are saved there, first fit them on the homes last sold in ``SALE_YEAR`` and save them.
    """

    def fit_recipe() -> DataFrame:
        return HomeRecipe.fit(select_homes(spark, data_dir)).to_table(spark)

    snapshot = Snapshot(
        spark,
        recipe_dir or scratch_folder(spark, "home-recipe"),
        _PREPROCESSING_PARAMS_SCHEMA,
    )
    recipe = HomeRecipe.from_table(snapshot.read_through(fit_recipe))
    return NewSales(
        materialize_parquet(
            recipe.prepare(select_homes(spark, data_dir, year)), "new-homes"
        ),
        recipe,
    )


def prepare_new_sales(
    spark: SparkSession,
    data_dir: str,
    tables_dir: str | None = None,
    recipe_dir: str | None = None,
) -> DataFrame:
    """Return the homes last sold in ``SALE_YEAR + 1``, with status and raw and scaled features.

    If ``tables_dir`` is set, write the ready homes (unscaled and scaled) and status counts there.
    """
    result = write_result(run_new_sales_job(spark, data_dir, recipe_dir), tables_dir)
    return result.recipe.scaler.transform(result.homes)
