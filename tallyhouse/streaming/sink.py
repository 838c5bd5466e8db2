"""Streaming sinks that commit micro-batches to tables.

Landed rows can arrive years late and must never be dropped, so no watermark could safely evict state.
Jobs therefore store their state in tables alongside their output rather than on the executors.
Each micro-batch is a single commit, and each job's update is idempotent, so a micro-batch that Spark
replays after a restart is handled like any other duplicate input.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.storage.commits import Snapshot
from tallyhouse.storage.files import Folder
from tallyhouse.storage.scratch import work_folder

CHECKPOINT_DIR = "_progress"

# Starts a job, given its input stream, the catalog and its output directory.
StreamJob = Callable[[DataFrame, DataFrame, str], StreamingQuery]


def for_each_batch(
    stream_df: DataFrame,
    output_dir: str,
    handler: Callable[[DataFrame], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that calls ``handler`` on each micro-batch and checkpoints under ``output_dir``.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs indefinitely; otherwise it stops
    after processing all available data.
    """

    def process_with_cleanup(batch_df: DataFrame, _: int) -> None:
        with work_folder(batch_df.sparkSession):
            handler(batch_df)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_with_cleanup)
        .option(
            "checkpointLocation",
            Folder(stream_df.sparkSession, output_dir).uri(CHECKPOINT_DIR),
        )
        .trigger(**trigger)
        .start()
    )


def stream_into_tables(
    stream_df: DataFrame,
    output_dir: str,
    apply_batch: Callable[[Snapshot, DataFrame], Snapshot],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that passes the latest snapshot and each micro-batch to ``apply_batch`` and commits the result."""
    return for_each_batch(
        stream_df,
        output_dir,
        lambda batch_df: apply_batch(
            Snapshot.open(batch_df.sparkSession, output_dir), batch_df
        ).commit(),
        interval,
    )
