"""A merge-on-read Parquet table that applies each batch of changes exactly once."""

import math
import re
from collections.abc import Callable
from dataclasses import dataclass
from typing import ClassVar, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from prepkit.sources import files
from prepkit.sources.snapshot import Snapshot
from prepkit.workspace import local_table

_PART_NAME_PATTERN = re.compile(r"(?P<last>\d{12})-since-(?P<first>\d+)")
_PART_GROUP_NAME_PATTERN = re.compile(r"from-(?P<first>\d{12})")


class _Part(NamedTuple):
    """A committed part holding the resolved rows of batches ``first`` through ``last``."""

    first: int
    last: int
    path: str


@dataclass(frozen=True)
class MergeTable:
    """A persisted table whose content is ``resolve`` applied to all rows merged into it.

    ``resolve`` reduces rows to their current state, such as the latest per key or totals per group,
    and must give the same result when applied incrementally. By default rows are simply appended.

    Each batch writes only its own changes as a new part, and parts are resolved at read time. Once
    there are ``max_parts``, the next batch compacts the newest small parts into its own, so merge
    cost scales with the changes rather than the table size. Each part is a :class:`Snapshot`, so an
    interrupted write is safe. Superseded parts stay readable and are never deleted. Files are
    sorted by ``sorted_by``, so that a filter on that column can skip most of their Parquet
    pages.

    After the first ``shelf_batches`` batch IDs, parts are grouped into one subdirectory per
    ``shelf_batches`` IDs. Only subdirectories with an active part are listed, so a long-running
    stream does not list its entire history.
    """

    spark: SparkSession
    folder: str
    schema: str
    resolve: Callable[[DataFrame], DataFrame] = lambda df: df
    max_parts: int = 16
    sorted_by: str | None = None
    shelf_batches: ClassVar[int] = 256

    def has(self, batch_id: int) -> bool:
        """Return whether ``batch_id`` has already been merged."""
        return any(part.last == batch_id for part in self._parts(as_of=batch_id))

    def merge(self, df: DataFrame, batch_id: int, *, rewrite: bool = False) -> None:
        """Merge ``df`` as batch ``batch_id``. This is a no-op if the batch was already merged.

        ``rewrite`` compacts the whole table into one part, which is worthwhile for a large batch.
        """
        parts = self._parts()
        if batch_id <= (parts[0].last if parts else -1):
            if self.has(batch_id):
                return
            raise ValueError(
                f"batch numbers must rise from 0, but {batch_id} comes too late"
            )
        parts_to_compact = parts if rewrite else self._to_absorb(parts)
        if parts_to_compact:
            df = self._scan(parts_to_compact).unionByName(df)
        part_name = f"{batch_id:012d}-since-{parts_to_compact[-1].first if parts_to_compact else batch_id}"
        part_df = self.resolve(df)
        part_df = (
            part_df.sortWithinPartitions(self.sorted_by) if self.sorted_by else part_df
        )
        Snapshot(self.spark, f"{self._shelf(batch_id)}/{part_name}").write(part_df)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the current table, or its state as of batch ``as_of``."""
        parts = self._parts(as_of)
        return self.resolve(self._scan(parts)) if len(parts) > 1 else self._scan(parts)

    def _shelf(self, batch_id: int) -> str:
        first_batch_id = batch_id - batch_id % self.shelf_batches
        return (
            f"{self.folder}/from-{first_batch_id:012d}"
            if first_batch_id
            else self.folder
        )

    def _parts(self, as_of: int | None = None) -> list[_Part]:
        """Return the committed parts that make up the table, newest first."""

        def list_entries(folder: str) -> list[tuple[str, str]]:
            return [
                (name, f"{folder}/{name}")
                for name in files.list_names(self.spark, folder)
            ]

        parts = []
        max_batch_id = math.inf if as_of is None else as_of
        pending_entries = list_entries(self.folder)
        while pending_entries:
            name, folder = pending_entries.pop()
            if (group_match := _PART_GROUP_NAME_PATTERN.fullmatch(name)) and int(
                group_match["first"]
            ) <= max_batch_id:
                pending_entries += list_entries(folder)
            elif (part_match := _PART_NAME_PATTERN.fullmatch(name)) and int(
                part_match["last"]
            ) <= max_batch_id:
                if path := Snapshot(self.spark, folder).complete_path():
                    parts.append(
                        _Part(int(part_match["first"]), int(part_match["last"]), path)
                    )
                    max_batch_id = parts[-1].first - 1
        return parts

    def _to_absorb(self, parts: list[_Part]) -> list[_Part]:
        """Select the parts to compact once ``max_parts`` is reached.

        Takes enough of the newest parts to stay within the limit, then keeps adding older ones
        until the next is larger than all the selected parts combined.
        """
        if len(parts) < self.max_parts:
            return []
        sizes = [files.size_in_bytes(self.spark, part.path) for part in parts]
        num_to_compact = len(parts) - self.max_parts + 1
        while num_to_compact < len(parts) and sizes[num_to_compact] <= sum(
            sizes[:num_to_compact]
        ):
            num_to_compact += 1
        return parts[:num_to_compact]

    def _scan(self, parts: list[_Part]) -> DataFrame:
        if not parts:
            return local_table(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(part.path for part in parts)
        )
