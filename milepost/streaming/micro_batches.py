"""Helpers for running a streaming query until it has processed all available input."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from milepost.sources import storage

BatchProcessor = Callable[[DataFrame, int], None]


def resolve_checkpoint_path(
    spark: SparkSession, output_paths: Sequence[str], checkpoint_path: str | None
) -> str:
    """Return ``checkpoint_path``, defaulting to a sibling folder of the first output.

    Fails if the checkpoint is new but an output already exists, because batch ids would restart at 0 and
    collide with those of the earlier stream.
    """
    checkpoint_path = checkpoint_path or storage.get_sibling_path(
        output_paths[0], "checkpoint"
    )
    if not storage.exists(spark, checkpoint_path):
        storage.require_new_paths(spark, output_paths)
    return checkpoint_path


@contextmanager
def running(
    stream: DataFrame, checkpoint_path: str, process: BatchProcessor, **trigger
) -> Iterator[StreamingQuery]:
    """Start a query that calls ``process(batch_df, batch_id)`` for each micro-batch, and stop it on exit.

    After a restart, an interrupted batch is replayed with the same id and rows. A ValueError from ``process``
    is re-raised directly rather than wrapped in a StreamingQueryException.
    """
    validation_errors = []

    def process_and_capture_errors(batch_df: DataFrame, batch_id: int) -> None:
        try:
            process(batch_df, batch_id)
        except ValueError as error:
            validation_errors.append(error)
            raise

    writer = stream.writeStream.outputMode("append").foreachBatch(
        process_and_capture_errors
    )
    query = (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )
    try:
        yield query
    except StreamingQueryException:
        if validation_errors:
            raise validation_errors[0] from None
        raise
    finally:
        query.stop()


def process_available(
    stream: DataFrame, checkpoint_path: str, process: BatchProcessor
) -> None:
    """Run ``process`` on all input available since the last checkpoint, then return. See :func:`running`."""
    with running(stream, checkpoint_path, process, availableNow=True) as query:
        query.awaitTermination()
