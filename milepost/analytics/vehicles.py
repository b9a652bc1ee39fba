"""Vehicle id analytics: inspection checks, shared id detection and vehicle sampling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions.arithmetic import subtract_as_long, floor_to
from milepost.functions.predicates import is_implausible_distance
from milepost.operators.tracks import build_track_points
from milepost.schema import HOUR


def clean_checks(checks: DataFrame) -> DataFrame:
    """Trim and lowercase the vehicle class, and drop inspection checks without a vehicle id or class."""
    cleaned = checks.select(
        "vid", "checked_s", F.lower(F.trim("vehicle_class")).alias("vehicle_class")
    )
    return cleaned.filter(F.isnotnull("vid") & (F.col("vehicle_class") != ""))


def find_cloned_ids(reports: DataFrame, min_jumps: int = 3) -> DataFrame:
    """Return the ids with repeated implausible position jumps, which indicate that several vehicles use them.

    Jumps are counted within each hour of a track, then across hours using one summary row per hour.
    """

    def get_jump_time(
        from_s: Column, from_seg: Column, to_s: str, to_seg: str
    ) -> Column:
        return F.when(
            is_implausible_distance(
                subtract_as_long(to_seg, from_seg), F.try_subtract(to_s, from_s)
            ),
            F.col(to_s),
        )

    hour_window = Window.partitionBy("vid", "hour_start").orderBy("time_s")
    hourly_stats = (
        build_track_points(reports)
        .withColumn("hour_start", floor_to("time_s", HOUR))
        .withColumn(
            "jump_s",
            get_jump_time(
                F.lag("time_s").over(hour_window),
                F.lag("seg").over(hour_window),
                "time_s",
                "seg",
            ),
        )
        .groupBy("vid", "hour_start")
        .agg(
            F.count("*").alias("n_points"),
            F.count("jump_s").alias("n_jumps"),
            F.min("jump_s").alias("first_jump_s"),
            F.max("jump_s").alias("last_jump_s"),
            F.min("time_s").alias("start_s"),
            F.min_by("seg", "time_s").alias("start_seg"),
            F.max("time_s").alias("end_s"),
            F.max_by("seg", "time_s").alias("end_seg"),
        )
    )
    vehicle_window = Window.partitionBy("vid").orderBy("start_s")
    boundary_jump_s = get_jump_time(
        F.lag("end_s").over(vehicle_window),
        F.lag("end_seg").over(vehicle_window),
        "start_s",
        "start_seg",
    )
    vehicle_stats = (
        hourly_stats.withColumn("jump_s", boundary_jump_s)
        .groupBy("vid")
        .agg(
            F.sum("n_points").alias("n_points"),
            (F.sum("n_jumps") + F.count("jump_s")).alias("n_jumps"),
            F.min(F.least("first_jump_s", "jump_s")).alias("first_jump_s"),
            F.max(F.greatest("last_jump_s", "jump_s")).alias("last_jump_s"),
        )
    )
    return vehicle_stats.filter(F.col("n_jumps") >= min_jumps)


def find_frequent_ids(rows: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the ids that account for more than ``min_share`` of rows with a non-null id, such as factory defaults.

    Counts are exact. Only one column is read, and partial aggregation reduces a hot key to one row per task.
    """
    non_null_ids = rows.select("vid").filter(F.isnotnull("vid"))
    n_rows = non_null_ids.select(F.count("*")).scalar()
    counts = non_null_ids.groupBy("vid").agg(F.count("*").alias("n_reports"))
    return counts.filter(F.col("n_reports") > n_rows * min_share)


def sample_vehicles(rows: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Return all rows for a random sample of vehicles.

    Sampling hashes the id and the seed, so it is deterministic across deliveries and retries.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must be between 0 and 1, not {fraction}")
    sample_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed).cast("long"), "vid"), 32)
    return rows.filter(F.isnotnull("vid") & (sample_hash < int(fraction * 2**32)))
