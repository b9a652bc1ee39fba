"""Sessionization of time series into maximal runs, without sorting an entire series in one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions.arithmetic import floor_to
from milepost.schema import HOUR

Aggregate = Callable[[Column], Column]


def find_runs(
    points: DataFrame,
    keys: Sequence[str],
    *,
    max_gap_s: int,
    time: str = "time_s",
    ends: Sequence[str] = (),
    continues: Callable[[Column, Column], Column] | None = None,
    measures: Mapping[str, tuple[Aggregate, Column]] | None = None,
    block_s: int = HOUR,
) -> DataFrame:
    """Return one row per maximal run of consecutive points with the same key and gaps of at most ``max_gap_s``.

    ``points`` must have at most one row per key and time. The output contains ``keys``, ``n_points``, and the
    structs ``first`` and ``last``, which hold the time and ``ends`` columns of the run's endpoints.

    ``continues(previous, current)`` receives such structs for two adjacent points and returns false to split the run.
    ``measures`` maps additional output columns to an aggregate function and its input. The function must be able to
    merge its own partial results, like sum, min and max.

    Runs are first found within blocks of ``block_s`` seconds, which bounds each window partition even for hot
    keys. Only the first and last partial run of each block are then considered for merging across blocks.
    """
    fields = (time, *ends)
    measures = {"n_points": (F.sum, F.lit(1)), **(measures or {})}

    def merge_adjacent(
        df: DataFrame,
        partition_by: Sequence[str],
        can_merge: Column,
        *,
        is_partial: bool,
    ) -> DataFrame:
        """Merge adjacent rows into runs per partition. Rows are partial runs if ``is_partial``, otherwise points."""
        first_prefix, last_prefix = ("first.", "last.") if is_partial else ("", "")
        window = Window.partitionBy(*partition_by).orderBy(time)
        previous = F.struct(
            *(F.lag(last_prefix + name).over(window).alias(name) for name in fields)
        )
        extends_run = can_merge & (F.try_subtract(time, previous[time]) <= max_gap_s)
        if continues:
            extends_run &= continues(
                previous, F.struct(*(first_prefix + name for name in fields))
            )
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        flagged = df.withColumn("starts_run", F.when(extends_run, 0).otherwise(1))
        numbered = flagged.withColumn(
            "run_no", F.sum("starts_run").over(running_window)
        )
        # Aggregate the endpoints field by field, because aggregating structs would disable whole-stage codegen.
        return numbered.groupBy(*partition_by, "run_no").agg(
            F.min(time).alias(time),
            F.struct(
                *(F.min_by(first_prefix + name, time).alias(name) for name in fields)
            ).alias("first"),
            F.struct(
                *(F.max_by(last_prefix + name, time).alias(name) for name in fields)
            ).alias("last"),
            *(
                agg_fn(F.col(name) if is_partial else value).alias(name)
                for name, (agg_fn, value) in measures.items()
            ),
        )

    block_keys = [*keys, "block"]
    partials = merge_adjacent(
        points.withColumn("block", floor_to(time, block_s)),
        block_keys,
        F.lit(True),
        is_partial=False,
    )

    is_first_in_block = F.col("run_no") == 1
    is_last_in_block = F.col("run_no") == F.max("run_no").over(
        Window.partitionBy(*block_keys)
    )
    # Runs in the interior of a block are already complete, so each gets its own group and passes through unchanged.
    partials = partials.withColumn(
        "inner_start", F.when(~is_first_in_block & ~is_last_in_block, F.col(time))
    )
    runs = merge_adjacent(
        partials, [*keys, "inner_start"], is_first_in_block, is_partial=True
    )
    return runs.select(*keys, "first", "last", *measures)
