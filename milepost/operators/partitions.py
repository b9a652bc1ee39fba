"""Shuffle partition sizing by row count, to bound the amount of data that each task sorts or groups."""

from math import ceil

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000
MAX_ROWS_PER_TASK = 3_000_000
# Above this partition count, Spark buffers shuffle output and may spill, so rows per task are increased first.
MAX_UNBUFFERED_TASKS = 200


def estimate_partition_count(
    df: DataFrame, weight: int = 1, n_rows: int | None = None
) -> int:
    """Estimate the partition count for ``df``, where each row uses about as much memory as ``weight`` reports.

    Unless ``n_rows`` is given, this triggers a count, so ``df`` should be cheap to read. Adaptive query execution is
    not enough: it uses compressed size, which is small for reports, and never splits an aggregation's input.
    """
    n_rows = (df.count() if n_rows is None else n_rows) * weight
    preferred = min(ceil(n_rows / ROWS_PER_TASK), MAX_UNBUFFERED_TASKS)
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        preferred,
        ceil(n_rows / MAX_ROWS_PER_TASK),
    )
