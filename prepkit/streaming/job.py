"""Write a stream to an output table with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from prepkit.sources.merge_table import MergeTable


@dataclass(frozen=True)
class StreamJob:
    """A configured stream ``writer`` and a ``read`` function for its output table."""

    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    @classmethod
    def appending(cls, stream_df: DataFrame, state_dir: str) -> "StreamJob":
        """Build a job that appends to Parquet. The sink's metadata log hides uncommitted writes."""
        spark = stream_df.sparkSession
        output_dir = table_folder(state_dir)
        writer = (
            _build_writer(stream_df, state_dir)
            .format("parquet")
            .option("path", output_dir)
        )
        return cls(
            writer, lambda: spark.read.schema(stream_df.schema).parquet(output_dir)
        )

    @classmethod
    def merging(
        cls,
        stream_df: DataFrame,
        state_dir: str,
        table: MergeTable,
        compute_changes: Callable[[DataFrame, int], DataFrame],
    ) -> "StreamJob":
        """Build a job that merges ``compute_changes(batch_df, batch_id)`` into ``table`` per batch.

        On restart, Spark may replay the last micro-batch with the same ID. The write is idempotent
        because the table applies each batch ID only once.
        """

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not table.has(batch_id):
                table.merge(compute_changes(batch_df, batch_id), batch_id)

        return cls(
            _build_writer(stream_df, state_dir).foreachBatch(merge_batch), table.read
        )

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start the query, polling for new files at the given trigger interval until stopped."""
        return self.writer.trigger(processingTime=interval).start()

    def catch_up(self) -> DataFrame:
        """Process all files that have arrived since the last run, and return the output table."""
        self.writer.trigger(availableNow=True).start().awaitTermination()
        return self.read()


def table_folder(state_dir: str) -> str:
    """Return the directory of a job's output table."""
    return f"{state_dir}/table"


def _build_writer(stream_df: DataFrame, state_dir: str) -> DataStreamWriter:
    return stream_df.writeStream.option("checkpointLocation", f"{state_dir}/checkpoint")
