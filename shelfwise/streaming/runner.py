"""Shared streaming utilities: checkpointing, exactly-once sinks and triggers.

No job uses a watermark, because late rows must never be dropped. State therefore grows with the
number of distinct keys and is kept on disk; see :data:`shelfwise.session.RUNTIME_DEFAULTS`.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfwise.sources.scratch import scratch_path, scratch_scope
from shelfwise.sources.stored_table import VersionedTable


@dataclass(frozen=True)
class StreamJob:
    """A streaming query that is ready to start or resume from its checkpoint.

    Attributes:
        result: Reads the current contents of the job's output table.
    """

    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start the query with a processing-time trigger that fires every ``interval``."""
        return self.writer.trigger(processingTime=interval).start()

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the output table."""
        self.writer.trigger(availableNow=True).start().awaitTermination()
        return self.result()


def apply_batches(
    stream: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    table: VersionedTable,
    path: str,
    output_mode: str = "append",
) -> StreamJob:
    """Create a job that calls ``batch_fn`` with each micro-batch and the table version to commit.

    The batch is staged to Parquet first, so ``batch_fn`` can reread it without rerunning stateful
    operators. Its joins also get adaptive query execution, which is disabled for stateful streams.
    """
    spark = stream.sparkSession

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            staging_path = scratch_path(spark, "batch")
            batch.write.parquet(staging_path)
            batch_fn(
                spark.read.schema(batch.schema).parquet(staging_path), batch_id + 1
            )

    return StreamJob(
        _create_stream_writer(stream, path)
        .outputMode(output_mode)
        .foreachBatch(process_batch),
        table.read,
    )


def append_to_files(stream: DataFrame, path: str) -> StreamJob:
    """Create a job that appends the stream to a Parquet table with the exactly-once file sink."""
    table_path = f"{path}/table"
    writer = (
        _create_stream_writer(stream, path).format("parquet").option("path", table_path)
    )
    return StreamJob(
        writer,
        lambda: stream.sparkSession.read.schema(stream.schema).parquet(table_path),
    )


def _create_stream_writer(stream: DataFrame, path: str) -> DataStreamWriter:
    return stream.writeStream.option("checkpointLocation", f"{path}/checkpoint")
