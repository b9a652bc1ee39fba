"""Windowed aggregations for the exit-lane, speeding and segment reports.

"First" and "last" are determined by column values rather than arrival order, so results do not depend on input
partitioning. Every aggregation is partially computed before the shuffle, so a hot key, such as a busy hour or an
ID shared by many vehicles, shuffles only one row per task and window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.arithmetic import truncated_mean
from milepost.functions.text import format_id_list
from milepost.operators.windows import group_by_window
from milepost.schema import HOUR


def time_xway_sort_key(window_s: Column | int) -> Column:
    """Return a numeric sort key that orders a window's reports by time and then by expressway.

    A numeric key allows hash aggregation, whereas a struct key would make Spark sort all reports.
    """
    offset_s = F.pmod("time_s", window_s)
    if isinstance(window_s, Column) or window_s > 2**31:
        offset_s = offset_s.cast("decimal(19, 0)")
    return offset_s * 2**32 + F.col("xway")


def hourly_lane_counts(reports: DataFrame) -> DataFrame:
    """Count reports per hour and lane across all expressways, keeping the first report's time and expressway."""
    counts = group_by_window(reports, HOUR, "lane").agg(
        F.min(F.struct("time_s", "vid", "xway")).alias("first"),
        F.count("*").alias("n_reports"),
    )
    return counts.select("first.time_s", "first.xway", "lane", "n_reports")


def passages(
    reports: DataFrame, window_s: Column | int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each vehicle's average speed per window, keeping its first report's time and expressway."""
    averages = group_by_window(reports, window_s, *by, "vid").agg(
        F.min("time_s").alias("time_s"),
        F.min_by("xway", time_xway_sort_key(window_s)).alias("xway"),
        truncated_mean("spd").alias("avg_spd"),
    )
    return averages.select(*by, "window_start", "vid", "time_s", "xway", "avg_spd")


def is_speeding(speed_limit: Column | int) -> Column:
    """Check whether the truncated average exceeds the limit. A mean of 60.5 is not speeding at a limit of 60."""
    return F.col("avg_spd") > speed_limit


def aggregate_speeders(
    vehicle_passages: DataFrame, speed_limit: Column | int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the earliest time, count and IDs of speeding vehicles per window and expressway.

    The report format requires the IDs in a single field. Only these IDs are collected: the input is already
    aggregated per vehicle, and vehicles within the limit are filtered out first.
    """
    speeders = vehicle_passages.filter(is_speeding(speed_limit))
    return speeders.groupBy(*by, "window_start", "xway").agg(
        F.min("time_s").alias("time_s"),
        F.count("*").alias("n_vehicles"),
        format_id_list(F.collect_list("vid")).alias("vids"),
    )


def hourly_speeds(reports: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each vehicle's average speed per hour, keeping its last report's time and expressway."""
    averages = group_by_window(reports, HOUR, *by, "vid").agg(
        F.max_by("xway", time_xway_sort_key(HOUR)).alias("xway"),
        F.max("time_s").alias("last_time_s"),
        F.count("*").alias("n_reports"),
        truncated_mean("spd").alias("avg_spd"),
    )
    hour_start = F.col("window_start").alias("hour_start")
    return averages.select(
        hour_start, *by, "vid", "xway", "last_time_s", "n_reports", "avg_spd"
    )


def fastest_per_expressway(speeds: DataFrame) -> DataFrame:
    """Return the vehicle with the highest average speed per hour and expressway, breaking ties by smallest ID."""
    return speeds.groupBy("hour_start", "xway").agg(
        F.min(F.struct(-F.col("avg_spd"), "vid"))["vid"].alias("vid"),
        F.max("avg_spd").alias("avg_spd"),
    )
