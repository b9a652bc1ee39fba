"""Trip, route and driving behaviour analytics derived from vehicle tracks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.arithmetic import subtract_as_long, int_div
from milepost.functions.predicates import in_travel_lane
from milepost.operators.cells import SEGMENT_KEYS
from milepost.operators.percentiles import compute_exact_percentiles
from milepost.operators.runs import find_runs
from milepost.operators.tracks import build_track_points, build_track_steps
from milepost.schema import (
    ENTRY_LANE,
    EXIT_LANE,
    MAX_REPORT_GAP_S,
    REPORT_INTERVAL_S,
    TRAVEL_LANES,
)

# Session timeout: after this long without a report, a vehicle is assumed to have left the road.
MAX_TRIP_GAP_S = 300


def sessionize_trips(reports: DataFrame) -> DataFrame:
    """Return one row per trip, with its ``first`` and ``last`` report and an ``is_complete`` flag.

    A trip starts when a vehicle changes into the entry lane or reappears after the session timeout. A complete
    trip starts in the entry lane and ends in the exit lane.
    """
    runs = find_runs(
        build_track_points(reports),
        ["vid"],
        max_gap_s=MAX_TRIP_GAP_S,
        ends=["spd", "xway", "lane", "dir", "seg"],
        continues=lambda prev, curr: (curr.lane != ENTRY_LANE)
        | (prev.lane == ENTRY_LANE),
        measures={"spd_sum": (F.sum, F.col("spd"))},
    )
    return runs.withColumn(
        "is_complete",
        (F.col("first.lane") == ENTRY_LANE) & (F.col("last.lane") == EXIT_LANE),
    )


def find_trips(reports: DataFrame) -> DataFrame:
    """Return each trip with its start and end time and location. Each track point belongs to exactly one trip."""
    return sessionize_trips(reports).select(
        "vid",
        F.col("first.time_s").alias("start_s"),
        F.col("first.xway").alias("start_xway"),
        F.col("first.seg").alias("start_seg"),
        F.col("last.time_s").alias("end_s"),
        F.col("last.xway").alias("end_xway"),
        F.col("last.seg").alias("end_seg"),
        F.col("n_points").alias("n_reports"),
        int_div("spd_sum", "n_points").alias("avg_spd"),
        "is_complete",
    )


def tabulate_routes(trips: DataFrame) -> DataFrame:
    """Count complete trips per origin-destination pair, with their mean and 95th-percentile duration."""
    route_keys = ["start_xway", "start_seg", "end_xway", "end_seg"]
    durations = trips.filter("is_complete").withColumn(
        "duration_s", F.col("end_s") - F.col("start_s")
    )
    return compute_exact_percentiles(
        durations, route_keys, "duration_s", {"p95_duration_s": 950}
    ).select(
        *route_keys,
        F.col("n_values").alias("n_trips"),
        int_div("total", "n_values").alias("avg_duration_s"),
        "p95_duration_s",
    )


def count_transfers(reports: DataFrame, max_segments: int = 2) -> DataFrame:
    """Count transfers between expressways by destination segment.

    Reports more than ``max_segments`` apart are treated as different vehicles that share an id.
    """
    transfers = build_track_steps(build_track_points(reports), MAX_REPORT_GAP_S).filter(
        (F.col("xway") != F.col("prev_xway"))
        & (F.abs(subtract_as_long("seg", "prev_seg")) <= max_segments)
    )
    junctions = transfers.groupBy(
        F.col("prev_xway").alias("from_xway"), F.col("xway").alias("to_xway"), "seg"
    )
    return junctions.agg(
        F.count("*").alias("n_transfers"), F.count_distinct("vid").alias("n_vehicles")
    )


def count_manoeuvres(reports: DataFrame, hard_brake_mph: int = 20) -> DataFrame:
    """Count lane changes and hard-braking events between consecutive travel-lane reports, per segment."""
    steps = build_track_steps(build_track_points(reports), REPORT_INTERVAL_S).filter(
        (F.col("xway") == F.col("prev_xway"))
        & (F.col("dir") == F.col("prev_dir"))
        & in_travel_lane()
        & F.col("prev_lane").isin(*TRAVEL_LANES)
        & (F.abs(subtract_as_long("seg", "prev_seg")) <= 1)
    )
    is_lane_change = F.col("lane") != F.col("prev_lane")
    is_hard_brake = subtract_as_long("prev_spd", "spd") >= hard_brake_mph
    return steps.groupBy(*SEGMENT_KEYS).agg(
        F.count("*").alias("n_steps"),
        F.count_if(is_lane_change).alias("n_lane_changes"),
        F.count_if(is_hard_brake).alias("n_hard_brakes"),
        (F.count_if(is_lane_change | is_hard_brake) / F.count("*")).alias(
            "manoeuvre_share"
        ),
    )
