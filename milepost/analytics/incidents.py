"""Detect stopped vehicles and accidents, and analyse traffic approaching logged incidents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.arithmetic import truncated_mean
from milepost.functions.predicates import (
    has_known_direction,
    in_exit_lane,
    in_travel_lane,
)
from milepost.operators.cells import CARRIAGEWAY_KEYS, SEGMENT_KEYS, direction_sign
from milepost.operators.intervals import join_intervals
from milepost.operators.running import with_preceding_aggregates
from milepost.operators.runs import find_runs
from milepost.schema import FEET_PER_MILE, MAX_REPORT_GAP_S
from milepost.sources.scratch import materialize

LOCATION_KEYS = (*CARRIAGEWAY_KEYS, "lane", "pos")

# A vehicle counts as stopped after this many zero-speed reports at the same location.
MIN_STOP_REPORTS = 4

# The approach to an incident covers its own segment and this many upstream segments.
APPROACH_SEGMENTS = 4
# Assumed duration of an incident with no logged end time.
DEFAULT_INCIDENT_S = 1800
# The interval join uses buckets of 2**11 seconds, roughly the duration of an incident.
INCIDENT_BUCKET_BITS = 11


def standstills(reports: DataFrame) -> DataFrame:
    """Return the vehicle id, location and time of each zero-speed report in a travel lane."""
    return reports.filter((F.col("spd") == 0) & in_travel_lane()).select(
        "vid", *LOCATION_KEYS, "time_s"
    )


def find_stops(stationary_reports: DataFrame) -> DataFrame:
    """Group :func:`standstills` into stops. ``alert_s`` is the time a stop reached ``MIN_STOP_REPORTS`` reports."""

    def collect_earliest_times(times_col: str) -> Column:
        return F.slice(
            F.sort_array(F.flatten(F.collect_list(times_col))), 1, MIN_STOP_REPORTS
        )

    runs = find_runs(
        stationary_reports.select("vid", *LOCATION_KEYS, "time_s").distinct(),
        ["vid", *LOCATION_KEYS],
        max_gap_s=MAX_REPORT_GAP_S,
        measures={"first_times": (collect_earliest_times, F.array("time_s"))},
    )
    return runs.filter(F.col("n_points") >= MIN_STOP_REPORTS).select(
        "vid",
        *LOCATION_KEYS,
        F.col("first.time_s").alias("start_s"),
        F.col("last.time_s").alias("end_s"),
        F.array_max("first_times").alias("alert_s"),
        F.col("n_points").alias("n_times"),
    )


def detect_accidents(reports: DataFrame) -> DataFrame:
    """Return the maximal periods in which at least two vehicles were stopped at the same location.

    A sweep line over stop start and end events avoids pairwise comparison. One vehicle's stops at a location cannot
    overlap, so a running sum gives the number of stopped vehicles. Accidents are numbered sequentially, and the
    sequence numbers at a stop's start and end give the range of accidents that it was involved in.
    """
    stops = materialize(
        find_stops(standstills(reports)).select(
            "vid", *LOCATION_KEYS, "start_s", "end_s"
        )
    )
    stop_events = stops.selectExpr(
        "*", "stack(2, start_s, true, end_s, false) AS (time_s, is_start)"
    )

    count_deltas = stop_events.groupBy(*LOCATION_KEYS, "time_s").agg(
        F.count_if("is_start").alias("n_arriving"),
        F.sum(F.when(F.col("is_start"), 1).otherwise(-1)).alias("change"),
    )
    n_before = F.col("n_before")
    is_accident = n_before + F.col("n_arriving") >= 2
    boundary_flags = with_preceding_aggregates(
        count_deltas, LOCATION_KEYS, "time_s", sums={"n_before": "change"}
    ).select(
        *LOCATION_KEYS,
        "time_s",
        (is_accident & (n_before < 2)).cast("int").alias("begins"),
        (is_accident & (n_before + F.col("change") < 2)).cast("int").alias("ends"),
    )
    counters = {"n_begun": "begins", "n_ended": "ends"}
    running_counts = with_preceding_aggregates(
        materialize(boundary_flags), LOCATION_KEYS, "time_s", sums=counters
    )
    latest_no = F.col("n_begun") + F.col("begins")
    next_to_end_no = F.col("n_ended") + 1

    accidents = (
        running_counts.filter(F.col("begins") + F.col("ends") > 0)
        .groupBy(*LOCATION_KEYS, latest_no.alias("accident_no"))
        .agg(F.min("time_s").alias("start_s"), F.max("time_s").alias("end_s"))
    )
    vehicle_counts = (
        stop_events.join(running_counts, [*LOCATION_KEYS, "time_s"])
        .groupBy("vid", *LOCATION_KEYS, "start_s")
        .agg(F.min(next_to_end_no).alias("first_no"), F.max(latest_no).alias("last_no"))
        .filter(F.col("first_no") <= F.col("last_no"))
        .withColumn("accident_no", F.explode(F.sequence("first_no", "last_no")))
        .groupBy(*LOCATION_KEYS, "accident_no")
        .agg(F.count_distinct("vid").alias("n_vehicles"))
    )
    return accidents.join(vehicle_counts, [*LOCATION_KEYS, "accident_no"]).drop(
        "accident_no"
    )


def get_located_incidents(incident_log: DataFrame) -> DataFrame:
    """Return the distinct logged incidents that have a known location."""
    has_location = F.isnotnull("xway") & F.isnotnull("seg") & has_known_direction()
    return (
        incident_log.filter(has_location)
        .select("incident_id", *SEGMENT_KEYS, "start_s", "end_s")
        .distinct()
    )


def _join_periods(df: DataFrame, periods: DataFrame, at: str) -> DataFrame:
    """Interval-join rows to periods on the same segment where ``at`` is between ``first_s`` and ``last_s``."""
    return join_intervals(
        df,
        periods,
        SEGMENT_KEYS,
        at=at,
        first="first_s",
        last="last_s",
        bucket_bits=INCIDENT_BUCKET_BITS,
    )


def match_accidents_to_log(
    accidents: DataFrame, incident_log: DataFrame, max_delay_s: int = 900
) -> DataFrame:
    """Return each detected accident with the id of its earliest matching log entry and the logging delay.

    Both are null for unmatched accidents. An entry matches accidents that start while it is open or up to
    ``max_delay_s`` earlier. Matching tolerates a location that is off by one segment and a missing or invalid end time.
    """
    accidents = materialize(accidents)
    seg = F.col("seg").cast("long")
    start_s = F.col("start_s")
    log_entries = get_located_incidents(incident_log).select(
        *CARRIAGEWAY_KEYS,
        F.explode(F.sequence(seg - 1, seg + 1)).alias("seg"),
        (start_s - max_delay_s).alias("first_s"),
        F.when(F.col("end_s") > start_s, F.col("end_s"))
        .otherwise(start_s + DEFAULT_INCIDENT_S)
        .alias("last_s"),
        F.struct("start_s", "incident_id").alias("entry"),
    )
    matches = _join_periods(
        accidents.withColumn("seg", F.floor(F.col("pos") / FEET_PER_MILE)),
        log_entries,
        at="start_s",
    )
    first_entry = F.min("entry")
    return (
        matches.unionByName(accidents, allowMissingColumns=True)
        .groupBy(*accidents.columns)
        .agg(
            first_entry.incident_id.alias("incident_id"),
            (first_entry.start_s - start_s).alias("logged_after_s"),
        )
    )


def _join_approach_reports(
    reports: DataFrame, incidents: DataFrame, from_s: Column, until_s: Column
) -> DataFrame:
    """Join each incident to the reports on its approach segments in [from_s, until_s), adding ``segments_away``."""
    segments = incidents.withColumn(
        "segments_away", F.explode(F.lit(list(range(APPROACH_SEGMENTS + 1))))
    )
    approaches = segments.withColumns(
        {
            "seg": F.col("seg") - direction_sign() * F.col("segments_away"),
            "first_s": from_s,
            "last_s": until_s - 1,
        }
    )
    return _join_periods(reports, approaches, at="time_s")


def measure_impact(
    reports: DataFrame, incident_log: DataFrame, lookback_s: int = 1800
) -> DataFrame:
    """Compare approaching traffic during each cleared incident with the ``lookback_s`` seconds before it."""
    incidents = get_located_incidents(incident_log).filter(
        F.col("end_s") > F.col("start_s")
    )
    approach_reports = _join_approach_reports(
        reports, incidents, F.col("start_s") - lookback_s, F.col("end_s")
    )
    is_during = F.col("time_s") >= F.col("start_s")
    # Add a null-padded row per incident so that incidents with no matching reports stay in the result.
    return (
        approach_reports.unionByName(incidents, allowMissingColumns=True)
        .groupBy("incident_id")
        .agg(
            F.count_if(~is_during).alias("n_before"),
            F.count_if(is_during).alias("n_during"),
            truncated_mean(F.when(~is_during, F.col("spd"))).alias("spd_before"),
            truncated_mean(F.when(is_during, F.col("spd"))).alias("spd_during"),
            F.count_distinct(F.when(is_during, F.col("vid"))).alias("n_vehicles"),
        )
    )


def find_approaching_reports(reports: DataFrame, incident_log: DataFrame) -> DataFrame:
    """Join batch or streaming reports to the active incidents that each vehicle is approaching.

    Vehicles in the exit lane are excluded because they are leaving the road.
    """
    end_s = F.coalesce("end_s", F.col("start_s") + DEFAULT_INCIDENT_S)
    return _join_approach_reports(
        reports.filter(~in_exit_lane()),
        get_located_incidents(incident_log),
        F.col("start_s"),
        end_s,
    )
