"""Speed enforcement beyond the standard report: evidence, repeat offenders, alternative limits and multiple zones."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.analytics.vehicles import clean_checks
from milepost.functions.arithmetic import subtract_as_long, int_div, slot_number
from milepost.functions.predicates import is_eastbound
from milepost.operators.aggregates import is_speeding, passages, aggregate_speeders
from milepost.operators.intervals import join_intervals
from milepost.operators.joins import prefilter
from milepost.operators.running import with_preceding_aggregates
from milepost.operators.runs import find_runs
from milepost.operators.tracks import build_track_points
from milepost.operators.windows import group_by_window
from milepost.reports import SpeedZone
from milepost.schema import FEET_PER_MILE, HOUR, MAX_REPORT_GAP_S
from milepost.sources.scratch import materialize

ZONE_SETTINGS = ("start_seg", "end_seg", "speed_limit", "window_s")
UNKNOWN_CLASS = "unknown"


def collect_evidence(reports: DataFrame, zone: SpeedZone) -> DataFrame:
    """Return the supporting metrics for the speeding report, one row per speeding vehicle and window."""
    per_expressway = group_by_window(
        reports.filter(zone.selection()), zone.window_s, "vid", "xway"
    ).agg(
        F.min("time_s").alias("first_s"),
        F.max("time_s").alias("last_s"),
        F.count("*").alias("n"),
        F.sum("spd").alias("spd_sum"),
        F.max("spd").alias("top_spd"),
    )
    evidence = per_expressway.groupBy("window_start", "vid").agg(
        F.min(F.struct("first_s", "xway"))["xway"].alias("xway"),
        F.min("first_s").alias("first_time_s"),
        F.max("last_s").alias("last_time_s"),
        F.sum("n").alias("n_reports"),
        F.count("*").alias("n_xways"),
        int_div(F.sum("spd_sum"), F.sum("n")).alias("avg_spd"),
        F.max("top_spd").alias("max_spd"),
    )
    return evidence.filter(is_speeding(zone.speed_limit))


def find_repeat_speeders(
    reports: DataFrame, zone: SpeedZone, min_offences: int = 2
) -> DataFrame:
    """Return the vehicles that speed in at least ``min_offences`` windows."""
    offence_window_start = F.when(is_speeding(zone.speed_limit), F.col("window_start"))
    vehicle_stats = (
        zone.passages(reports)
        .groupBy("vid")
        .agg(
            F.count("*").alias("n_passages"),
            F.count_if(is_speeding(zone.speed_limit)).alias("n_speeding"),
            F.min(offence_window_start).alias("first_window_start"),
            F.max(offence_window_start).alias("last_window_start"),
            F.max("avg_spd").alias("top_avg_spd"),
        )
    )
    return vehicle_stats.filter(F.col("n_speeding") >= min_offences)


def sweep_limits(
    reports: DataFrame, zone: SpeedZone, limits: Sequence[int] = range(40, 101, 5)
) -> DataFrame:
    """Count the speeding passages and vehicles per expressway for each candidate speed limit."""
    # Keep the limits in wide format until the final step, so adding limits does not add shuffled rows.
    vehicle_counts = (
        zone.passages(reports)
        .groupBy("xway", "vid")
        .agg(
            F.count("*").alias("n"),
            F.array(*(F.count_if(is_speeding(limit)) for limit in limits)).alias(
                "over"
            ),
        )
    )
    limit_stats = (
        F.struct(
            F.lit(limit).alias("speed_limit"),
            F.sum("n").alias("n_passages"),
            F.sum(F.col("over")[index]).alias("n_speeding"),
            F.count_if(F.col("over")[index] > 0).alias("n_vehicles"),
        )
        for index, limit in enumerate(limits)
    )
    return (
        vehicle_counts.groupBy("xway")
        .agg(F.array(*limit_stats).alias("outcomes"))
        .select("xway", F.inline("outcomes"))
    )


def validate_zones(zones: DataFrame) -> DataFrame:
    """Add ``problem`` to a table of zones: 'missing_setting', 'window_not_positive', or null if usable."""
    is_incomplete = reduce(operator.or_, map(F.isnull, ZONE_SETTINGS))
    problem = F.when(is_incomplete, "missing_setting").when(
        F.col("window_s") < 1, "window_not_positive"
    )
    return zones.withColumn("problem", problem)


def speeders_by_zone(reports: DataFrame, zones: DataFrame) -> DataFrame:
    """Build the speeding report for every valid zone in a single pass over the reports."""
    valid_zones = (
        validate_zones(zones)
        .filter(F.isnull("problem"))
        .select("zone_id", *ZONE_SETTINGS)
    )
    eastbound = reports.filter(is_eastbound())
    zone_reports = join_intervals(
        eastbound,
        valid_zones,
        [],
        at="seg",
        first="start_seg",
        last="end_seg",
        bucket_bits=0,
        salt_by="time_s",
    )
    zone_passages = passages(
        zone_reports, F.col("window_s"), by=["zone_id", "speed_limit"]
    )
    return aggregate_speeders(zone_passages, F.col("speed_limit"), by=["zone_id"])


def measure_section_speeds(reports: DataFrame, zone: SpeedZone) -> DataFrame:
    """Return each zone crossing with its reported speed and the speed derived from distance and time.

    A crossing ends when the vehicle reports from outside the zone or from another expressway, or stops reporting.
    A report that splits a crossing falls in the same short time block as a report from the zone, so nearly all
    other blocks are filtered out before any report is shuffled. The few that remain do not affect the result.
    """
    bucketed = reports.withColumn("block", slot_number("time_s", MAX_REPORT_GAP_S))
    candidates = prefilter(
        bucketed, bucketed.filter(zone.selection()), ["vid", "block"]
    )
    points = build_track_points(candidates).withColumn(
        "crossed_xway", F.when(zone.selection(), F.col("xway"))
    )
    runs = find_runs(
        points,
        ["vid"],
        max_gap_s=MAX_REPORT_GAP_S,
        ends=["crossed_xway", "pos"],
        continues=lambda prev, curr: prev.crossed_xway.eqNullSafe(curr.crossed_xway),
        measures={"spd_sum": (F.sum, F.col("spd"))},
    )
    distance_ft = subtract_as_long("last.pos", "first.pos")
    section_spd = int_div(
        distance_ft * HOUR,
        subtract_as_long("last.time_s", "first.time_s") * FEET_PER_MILE,
    )
    return runs.filter(
        F.isnotnull("first.crossed_xway") & (F.col("n_points") >= 2)
    ).select(
        "vid",
        F.col("first.time_s").alias("start_s"),
        F.col("last.time_s").alias("end_s"),
        F.col("first.crossed_xway").alias("xway"),
        distance_ft.alias("distance_ft"),
        section_spd.alias("section_spd"),
        int_div("spd_sum", "n_points").alias("reported_spd"),
        (section_spd > zone.speed_limit).alias("is_speeding"),
    )


def find_speeding_episodes(
    reports: DataFrame, speed_limit: int, min_reports: int = 4
) -> DataFrame:
    """Find runs of consecutive reports above the speed limit, regardless of zone or window boundaries."""
    runs = find_runs(
        build_track_points(reports).withColumn("is_fast", F.col("spd") > speed_limit),
        ["vid"],
        max_gap_s=MAX_REPORT_GAP_S,
        ends=["is_fast", "xway", "seg"],
        continues=lambda prev, curr: prev.is_fast == curr.is_fast,
        measures={"spd_sum": (F.sum, F.col("spd")), "max_spd": (F.max, F.col("spd"))},
    )
    return runs.filter(
        F.col("first.is_fast") & (F.col("n_points") >= min_reports)
    ).select(
        "vid",
        F.col("first.time_s").alias("start_s"),
        F.col("last.time_s").alias("end_s"),
        "first.xway",
        F.col("first.seg").alias("start_seg"),
        F.col("n_points").alias("n_reports"),
        "max_spd",
        int_div("spd_sum", "n_points").alias("avg_spd"),
    )


def speeding_by_class(
    reports: DataFrame, checks: DataFrame, zone: SpeedZone
) -> DataFrame:
    """Count passages and speeders by vehicle class, using the latest check as of the start of each passage.

    The as-of join unions checks and passages into one timeline per vehicle and forward-fills the latest check.
    This avoids joining each passage to every check of its vehicle.
    """
    valid_checks = clean_checks(checks).withColumnRenamed("checked_s", "time_s")
    timeline = (
        zone.passages(reports)
        .unionByName(valid_checks, allowMissingColumns=True)
        .groupBy("vid", "time_s")
        .agg(
            F.max("avg_spd").alias("avg_spd"),
            F.min(
                F.when(
                    F.isnotnull("vehicle_class"), F.struct("time_s", "vehicle_class")
                )
            ).alias("check"),
        )
    )
    forward_filled = with_preceding_aggregates(
        materialize(timeline), ["vid"], "time_s", maxima={"earlier_check": "check"}
    )
    vehicle_class = F.coalesce(
        "check.vehicle_class", "earlier_check.vehicle_class", F.lit(UNKNOWN_CLASS)
    )
    speeder_vid = F.when(is_speeding(zone.speed_limit), F.col("vid"))
    return (
        forward_filled.filter(F.isnotnull("avg_spd"))
        .groupBy(vehicle_class.alias("vehicle_class"))
        .agg(
            F.count("*").alias("n_passages"),
            F.count(speeder_vid).alias("n_speeding"),
            F.count_distinct(speeder_vid).alias("n_speeders"),
        )
    )
