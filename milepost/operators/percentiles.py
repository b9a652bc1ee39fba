"""Exact integer percentiles, computed from a histogram instead of collecting all values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def compute_exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, permilles: Mapping[str, int]
) -> DataFrame:
    """Compute the count (``n_values``), sum (``total``) and each percentile in ``permilles`` per key.

    Percentiles use the nearest-rank method: the smallest value whose cumulative frequency reaches the given permille.
    The histogram has one row per key and distinct value, regardless of the input row count.
    """
    histogram = df.groupBy(*keys, value_col).agg(F.count("*").alias("n"))
    window = Window.partitionBy(*keys).orderBy(value_col)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = histogram.withColumns(
        {"n_so_far": F.sum("n").over(window), "n_all": F.sum("n").over(full_window)}
    )
    return cumulative.groupBy(*keys).agg(
        F.sum("n").alias("n_values"),
        F.sum(F.col(value_col) * F.col("n")).alias("total"),
        *(
            F.min(
                F.when(
                    F.col("n_so_far") * 1000 >= F.col("n_all") * permille,
                    F.col(value_col),
                )
            ).alias(name)
            for name, permille in permilles.items()
        ),
    )
