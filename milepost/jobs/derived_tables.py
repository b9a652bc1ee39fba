"""Jobs that write derived tables for downstream queries. Each job returns the table it wrote."""

from collections.abc import Collection
from math import sqrt

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from milepost.analytics import repairs
from milepost.analytics.trips import find_trips
from milepost.analytics.vehicles import sample_vehicles
from milepost.analytics.volumes import sketch_vehicles
from milepost.functions.arithmetic import floor_to
from milepost.operators.aggregates import hourly_speeds
from milepost.schema import HOUR
from milepost.sources import storage
from milepost.sources.tables import (
    rebalance_partitions,
    read_table,
    replace_partitions,
    replacing,
    write_table,
)

# A vehicle with a stuck clock can send any number of reports with one timestamp. This many or more cause task skew.
CROWDED_SECOND_REPORTS = 50_000
# A hot key of that size is still detectable with this sampling fraction and number of hash buckets.
WATCHED_SHARE, N_BUCKETS = 0.01, 128


def store_vehicle_speeds(
    reports: DataFrame, table_path: str, hours: Collection[int] | None = None
) -> DataFrame:
    """Write the hourly average speed per vehicle and segment, partitioned by ``hour_start``.

    Only the computed partitions are overwritten. ``hours`` limits a rerun to the given hour start times.
    Each of those partitions is overwritten even if it no longer has any reports.
    """
    if hours is not None:
        if not hours or any(hour % HOUR for hour in hours):
            raise ValueError(
                f"hours must be one or more multiples of {HOUR}, not {sorted(hours)}"
            )
        # The range predicate enables file skipping, which the exact predicate does not.
        in_range = F.col("time_s").between(min(hours), max(hours) + HOUR - 1)
        reports = reports.filter(in_range & floor_to("time_s", HOUR).isin(*hours))
    speeds = hourly_speeds(reports, by=["seg"])
    with replacing(
        reports.sparkSession, table_path, (f"hour_start={hour}" for hour in hours or ())
    ):
        replace_partitions(
            rebalance_partitions(speeds, ["hour_start"]), table_path, ["hour_start"]
        )
    return read_table(reports.sparkSession, table_path, speeds.schema)


def write_repaired_feed(df: DataFrame, output_path: str) -> DataFrame:
    """Atomically write the ``quarantine`` and ``reports`` tables to a new directory and return ``reports``.

    ``quarantine`` contains the invalid rows with their rejection ``reason``. ``reports`` contains the deduplicated
    valid rows, plus interpolated rows for missing reports, flagged by ``is_filled``.
    """
    spark = df.sparkSession
    valid_reports = df.filter(repairs.rejection_reason().isNull())
    with storage.published_at_once(spark, output_path) as staging_path:
        is_skewed = (
            _quarantine_and_measure_skew(df, f"{staging_path}/quarantine")
            >= CROWDED_SECOND_REPORTS
        )
        deduped = repairs.deduplicate_reports(
            valid_reports, crowded=is_skewed
        ).withColumn("is_filled", F.lit(False))
        if is_skewed:
            deduped.write.parquet(f"{staging_path}/reports")
            interpolated = repairs.interpolate_missing_reports(
                read_table(spark, f"{staging_path}/reports", deduped.schema)
            )
            interpolated.withColumn("is_filled", F.lit(True)).write.mode(
                "append"
            ).parquet(f"{staging_path}/reports")
        else:
            # A single write lets both sides of the union share one scan and one shuffle by vehicle id and timestamp.
            interpolated = repairs.interpolate_missing_reports(
                valid_reports, crowded=False
            ).withColumn("is_filled", F.lit(True))
            write_table(deduped.unionByName(interpolated), f"{staging_path}/reports")
    return read_table(spark, f"{output_path}/reports", deduped.schema)


def write_trips(reports: DataFrame, table_path: str) -> DataFrame:
    """Write all trips to a new table."""
    return _write_and_reload(find_trips(reports), table_path)


def write_vehicle_sketches(reports: DataFrame, table_path: str) -> DataFrame:
    """Write a new table of hourly sketches for estimating distinct vehicle counts over any time range."""
    return _write_and_reload(sketch_vehicles(reports), table_path)


def write_vehicle_sample(
    df: DataFrame, table_path: str, fraction: float, seed: int = 0
) -> DataFrame:
    """Write all rows for a random sample of vehicles to a new table with the same columns as the input."""
    return _write_and_reload(sample_vehicles(df, fraction, seed), table_path)


def _quarantine_and_measure_skew(df: DataFrame, table_path: str) -> float:
    """Quarantine the invalid rows and estimate the shuffle skew of the valid rows in the same scan.

    Sampled valid rows are hashed into buckets by vehicle id and timestamp. Return the estimated number of reports
    in the largest bucket in excess of what random variation would explain.
    """
    validated = df.withColumn("reason", repairs.rejection_reason())
    invalid_or_sampled = validated.filter(
        F.isnotnull("reason") | (F.rand(seed=0) < WATCHED_SHARE)
    )
    bucket = F.when(F.isnull("reason"), F.pmod(F.xxhash64("time_s", "vid"), N_BUCKETS))
    bucket_counts = F.call_function("approx_top_k", bucket, F.lit(N_BUCKETS + 1))
    observation = Observation()
    write_table(
        invalid_or_sampled.observe(observation, bucket_counts.alias("tally")).dropna(
            subset="reason"
        ),
        table_path,
    )

    bucket_sizes = [
        size for bucket_id, size in observation.get["tally"] if bucket_id is not None
    ]
    mean_size = sum(bucket_sizes) / N_BUCKETS
    noise_threshold = mean_size + 4 * sqrt(mean_size)
    return (max([noise_threshold, *bucket_sizes]) - noise_threshold) / WATCHED_SHARE


def _write_and_reload(df: DataFrame, table_path: str) -> DataFrame:
    write_table(df, table_path)
    return read_table(df.sparkSession, table_path, df.schema)
