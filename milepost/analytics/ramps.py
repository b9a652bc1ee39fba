"""Traffic on entry and exit ramps. A ramp is the entry or exit lane of one segment."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions.arithmetic import floor_to, slot_number, slot_start
from milepost.functions.predicates import in_entry_lane, in_exit_lane
from milepost.operators.cells import CARRIAGEWAY_KEYS, SEGMENT_KEYS
from milepost.schema import FIVE_MINUTES, HOUR, QUARTER_HOUR


def count_exits(reports: DataFrame) -> DataFrame:
    """Count reports and distinct vehicles per exit ramp and hour."""
    ramp_hours = reports.filter(in_exit_lane()).groupBy(
        floor_to("time_s", HOUR).alias("hour_start"), *SEGMENT_KEYS
    )
    return ramp_hours.agg(
        F.count("*").alias("n_reports"), F.count_distinct("vid").alias("n_vehicles")
    )


def find_peak_hours(reports: DataFrame, step_s: int = FIVE_MINUTES) -> DataFrame:
    """Find each exit ramp's peak one-hour window by distinct vehicles, and rank the ramps within each expressway.

    Windows slide by ``step_s`` seconds, and ties go to the earliest window.
    All windows that start in the same clock hour are counted in one aggregation, so each report is exploded into
    only two rows (its own hour and the previous one) instead of one row per window.
    """
    if step_s < 1 or HOUR % step_s:
        raise ValueError(f"the step must divide an hour, which {step_s} does not")
    event_hour = slot_number("time_s", HOUR)
    exits = reports.filter(in_exit_lane()).withColumn(
        "hour", F.explode(F.array(event_hour - 1, event_hour))
    )
    offset_s = (event_hour - F.col("hour")) * HOUR + F.pmod("time_s", HOUR)
    vehicle_offsets = exits.groupBy(*SEGMENT_KEYS, "hour", "vid").agg(
        F.max(F.when(offset_s < HOUR, offset_s)).alias("last_in_hour"),
        F.min(F.when(offset_s >= HOUR, offset_s - HOUR)).alias("first_in_next"),
    )
    window_counts = (
        F.count_if(
            (F.col("last_in_hour") >= start_s) | (F.col("first_in_next") < start_s)
        )
        for start_s in range(0, HOUR, step_s)
    )
    hourly_counts = vehicle_offsets.groupBy(*SEGMENT_KEYS, "hour").agg(
        F.array(*window_counts).alias("loads")
    )
    peak_count = F.array_max("loads")
    peak_slot = (
        F.col("hour") * (HOUR // step_s) + F.array_position("loads", peak_count) - 1
    )
    peaks = hourly_counts.groupBy(*SEGMENT_KEYS).agg(
        slot_start(F.min_by(peak_slot, F.struct(-peak_count, peak_slot)), step_s).alias(
            "peak_start"
        ),
        F.max(peak_count).alias("peak_vehicles"),
    )
    return peaks.withColumn(
        "xway_rank",
        F.rank().over(Window.partitionBy("xway").orderBy(F.desc("peak_vehicles"))),
    )


def balance_flows(reports: DataFrame, slot_s: int = QUARTER_HOUR) -> DataFrame:
    """Count vehicles entering and leaving each carriageway per slot, and compute the cumulative net inflow."""
    vehicle_flags = (
        reports.filter(in_entry_lane() | in_exit_lane())
        .groupBy(
            *CARRIAGEWAY_KEYS, floor_to("time_s", slot_s).alias("slot_start"), "vid"
        )
        .agg(
            F.bool_or(in_entry_lane()).alias("entered"),
            F.bool_or(in_exit_lane()).alias("left"),
        )
    )
    slot_counts = vehicle_flags.groupBy(*CARRIAGEWAY_KEYS, "slot_start").agg(
        F.count_if("entered").alias("n_entering"), F.count_if("left").alias("n_leaving")
    )
    cumulative_window = Window.partitionBy(*CARRIAGEWAY_KEYS).orderBy("slot_start")
    return slot_counts.withColumn(
        "balance",
        F.sum(F.col("n_entering") - F.col("n_leaving")).over(cumulative_window),
    )
