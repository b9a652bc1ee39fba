"""Point-in-interval range join, implemented as an equi-join on buckets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.operators.joins import join_lookup

# Bucket width grows by a factor of 2**7 per tier, and an interval spans at most 2**7 buckets.
TIER_BITS = 7


def _bucket(col_name: str, bits: Column) -> Column:
    return F.call_function("shiftright", F.col(col_name).cast("long"), bits)


def join_intervals(
    df: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    *,
    at: str,
    first: str,
    last: str,
    bucket_bits: int,
    salt_by: str | None = None,
) -> DataFrame:
    """Join each row of a batch or stream to every interval with the same key that contains its ``at`` value.

    The ``first`` and ``last`` columns are inclusive bounds; intervals with reversed or null bounds match nothing.
    Each interval is exploded into the buckets of width ``2**bucket_bits`` that it overlaps. Intervals that would
    span too many use a tier of wider buckets, so any length is supported. A row probes only the tiers used by its
    own key, so a long interval adds no cost for other keys. If the join requires a shuffle, rows are salted by
    the ``salt_by`` column, which defaults to ``at``.
    """
    salt_by = salt_by or at

    def fits_tier(bits: Column) -> Column:
        return F.try_subtract(_bucket(last, bits), _bucket(first, bits)) < 2**TIER_BITS

    tiers = F.sequence(F.lit(bucket_bits), F.lit(63), F.lit(TIER_BITS))
    tier = F.col("tier")
    bucketed_intervals = (
        intervals.filter(F.col(first) <= F.col(last))
        .withColumn("tier", F.filter(tiers, fits_tier)[0])
        .withColumn(
            "bucket", F.explode(F.sequence(_bucket(first, tier), _bucket(last, tier)))
        )
    )
    # A key has at most ten tiers.
    tiers_in_use = bucketed_intervals.groupBy(*keys).agg(
        F.collect_set("tier").alias("tiers")
    )
    if keys:
        probes = join_lookup(df, tiers_in_use, keys, salt_by=salt_by)
    else:
        probes = df.withColumn(
            "tiers", F.lit(tiers_in_use.first().tiers).cast("array<int>")
        )
    probes = (
        probes.withColumn("tier", F.explode("tiers"))
        .withColumn("bucket", _bucket(at, tier))
        .drop("tiers")
    )
    candidates = join_lookup(
        probes, bucketed_intervals, ["bucket", "tier", *keys], salt_by=salt_by
    )
    return candidates.filter(F.col(at).between(F.col(first), F.col(last))).drop(
        "tier", "bucket"
    )
