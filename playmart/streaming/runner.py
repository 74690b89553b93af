"""Exactly-once delivery of micro-batches to warehouse tables.

These jobs must not drop late events, so they cannot use a watermark and Spark's state store would grow without
bound. They keep their state in the stored table instead. Spark replays at most the last batch after a restart,
and since that batch keeps its load id, the warehouse skips any writes that were already committed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

# Maximum input bytes per micro-batch when processing a backlog.
DEFAULT_BATCH_BYTES = 256 * 2**30

# By default Spark ignores new files over a week older than the newest one seen. A million years disables that limit.
_MAX_FILE_AGE = "365000000d"


def file_stream(
    spark: SparkSession, batch_bytes: int = DEFAULT_BATCH_BYTES
) -> DataStreamReader:
    """Return a reader that picks up new files of any age, oldest first. Every batch includes at least one file."""
    return spark.readStream.option("maxBytesPerTrigger", batch_bytes).option(
        "maxFileAge", _MAX_FILE_AGE
    )


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and a handler that is called with each micro-batch and its load id.

    Apply filters and projections to the stream: Spark cannot push them down to the file scan from within a batch.
    """

    stream: DataFrame
    apply_batch: Callable[[DataFrame, str], object]
    output_mode: str = "append"

    def start(self, checkpoint_dir: str, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute', or with `availableNow` if none is given."""
        apply_batch = self.apply_batch

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query id is stored in the checkpoint, so it is stable across restarts and unique per stream.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            apply_batch(batch_df, f"stream-{query_id}-{batch_id}")

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.stream.writeStream.outputMode(self.output_mode).foreachBatch(
            process_batch
        )
        return writer.trigger(**trigger).start(checkpointLocation=checkpoint_dir)

    def catch_up(self, checkpoint_dir: str) -> None:
        """Process all input that has arrived since the last checkpoint, then return."""
        self.start(checkpoint_dir).awaitTermination()
