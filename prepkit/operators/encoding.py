"""One-hot encoding, as a named 0/1 column for every level or in sparse form."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import create_map, lit

from prepkit.functions.columns import col, columns_except, quote_all
from prepkit.operators.joins import GroupFacts
from prepkit.operators.ranking import number_rows
from prepkit.operators.reshape import unpivot_categorical_columns
from prepkit.workspace import with_case_sensitive_session, local_table, materialize

MAX_INDICATORS = 10_000


@dataclass(frozen=True)
class OneHotEncoder:
    """One-hot encoder for string columns. Keeps every level, sorted by code point.

    ``levels`` holds ``column_name``, ``value``, its zero-based ``position``, and its ``indicator``
    name, ``<column>_<value>``. Missing values and values not seen during fitting set no
    indicator.
    """

    levels: GroupFacts
    sizes: Mapping[str, int]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "OneHotEncoder":
        """Learn the levels in one scan."""
        if columns:
            values_df = materialize(
                unpivot_categorical_columns(df, columns).dropna().distinct()
            )
        else:
            values_df = local_table(
                df.sparkSession, [], "column_name string, value string"
            )
        levels_df = number_rows(
            values_df, ["column_name"], [F.col("value")]
        ).selectExpr(
            "column_name",
            "value",
            "int(position - 1) AS position",
            "concat(column_name, '_', value) AS indicator",
        )
        levels = GroupFacts.compute(levels_df, ["column_name", "value"])
        sizes = dict(levels.table.groupBy("column_name").count().collect())
        return cls(levels, {name: sizes.get(name, 0) for name in columns})

    @property
    def width(self) -> int:
        """The total number of indicator columns."""
        return sum(self.sizes.values())

    def active_indicators(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the sparse form of :meth:`transform`: one row per key and fitted column."""
        size_map = create_map(
            *(lit(item) for entry in self.sizes.items() for item in entry)
        )
        return self.levels.attach_to(
            unpivot_categorical_columns(df, list(self.sizes), keys), "left"
        ).select(
            *quote_all(keys),
            F.col("column_name").alias("source_column"),
            "indicator",
            "position",
            size_map[F.col("column_name")].alias("num_levels"),
        )

    def name_indicators(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_indicator`` for each fitted column, naming its active indicator."""
        return self._look_up(
            df, "indicator", [f"{column}_indicator" for column in self.sizes]
        )

    def transform(
        self, df: DataFrame, max_indicators: int = MAX_INDICATORS
    ) -> DataFrame:
        """Replace the fitted columns with indicators, raising if they exceed ``max_indicators``.

        If two names differ only in case, the result uses a case-sensitive session, and files
        written from it must also be read with one. Duplicate names get a numeric suffix.
        """
        if self.width > max_indicators:
            raise ValueError(
                f"{', '.join(self.sizes)} would need over {max_indicators} indicator columns; "
                "use active_indicators or name_indicators instead"
            )
        indicator_names = {
            (row[0], row[2]): row[3] for row in self.levels.table.collect()
        }
        passthrough_cols = columns_except(df, self.sizes)
        position_cols = [f"_place_{n}" for n in range(len(self.sizes))]
        names, indicator_exprs = list(passthrough_cols), []
        for position_col, (column, size) in zip(position_cols, self.sizes.items()):
            names += [indicator_names[column, position] for position in range(size)]
            indicator_exprs += [
                f"int({position_col} <=> {position})" for position in range(size)
            ]
        encoded_df = self._look_up(df, "position", position_cols).selectExpr(
            *quote_all(passthrough_cols), *indicator_exprs
        )
        names = _make_names_unique(names)
        has_case_collision = len({name.casefold() for name in names}) < len(names)
        return (
            with_case_sensitive_session(encoded_df)
            if has_case_collision
            else encoded_df
        ).toDF(*names)

    def _look_up(
        self, df: DataFrame, field: str, output_cols: Sequence[str]
    ) -> DataFrame:
        """Join ``field`` from ``levels`` for each fitted column, named by ``output_cols``."""
        for column, output_col in zip(self.sizes, output_cols):
            levels_df = self.levels.table.where(F.col("column_name") == column).select(
                "value", field
            )
            lookup = replace(
                self.levels, table=levels_df.toDF("_level", output_col), by=("_level",)
            )
            df = lookup.attach_to(
                df.withColumn("_level", col(column).cast("string")), "left"
            )
        return df.drop("_level")


def _make_names_unique(names: Sequence[str]) -> list[str]:
    reserved, used = set(names), {}
    for name in names:
        if name in used:
            name = next(
                f"{name}_{n}" for n in count(2) if f"{name}_{n}" not in reserved
            )
            reserved.add(name)
        used[name] = None
    return list(used)
