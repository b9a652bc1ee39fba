"""Running aggregates over long time series, without sorting an entire series in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from milepost.functions.arithmetic import int_div
from milepost.schema import HOUR


def _preceding_rows_window(
    partition_by: Sequence[str], order_by: Column | str
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rangeBetween(Window.unboundedPreceding, -1)
    )


def with_preceding_aggregates(
    series: DataFrame,
    keys: Sequence[str],
    time: str,
    *,
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
    block_s: int = HOUR,
) -> DataFrame:
    """Add running sums and maxima over the strictly earlier rows with the same key.

    ``sums`` and ``maxima`` map output column names to input column names. If there are no earlier rows, a sum is 0
    and a maximum is null.

    Rows are aggregated within blocks of ``block_s`` seconds, so ``series`` should be pre-aggregated to a few rows per
    key and second. The carry-over from earlier blocks is computed from one row per block and joined back. This reads
    ``series`` twice, so materialize it first if it is expensive. The exception is a plain aggregation where only
    maxima of its grouping keys are needed: Spark then computes the block maxima directly from the aggregation's input.
    """
    sums, maxima = sums or {}, maxima or {}
    aggregates = {name: (F.sum, column) for name, column in sums.items()}
    aggregates |= {name: (F.max, column) for name, column in maxima.items()}
    block_keys = [*keys, "block"]
    with_blocks = series.withColumn("block", int_div(time, F.lit(block_s)))

    block_window = _preceding_rows_window(block_keys, F.col(time) % block_s)
    within_block = with_blocks.withColumns(
        {
            name: agg_fn(column).over(block_window)
            for name, (agg_fn, column) in aggregates.items()
        }
    )
    carry_over = with_blocks.groupBy(*block_keys).agg(
        *(
            agg_fn(agg_fn(column))
            .over(_preceding_rows_window(keys, "block"))
            .alias(f"carried_{name}")
            for name, (agg_fn, column) in aggregates.items()
        )
    )
    return within_block.join(carry_over, block_keys).select(
        *series.columns,
        *(
            (F.zeroifnull(name) + F.zeroifnull(f"carried_{name}")).alias(name)
            for name in sums
        ),
        *(F.greatest(name, f"carried_{name}").alias(name) for name in maxima),
    )
