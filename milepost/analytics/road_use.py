"""Vehicle miles travelled, vehicle hours travelled and hours of delay for each mile of road."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.arithmetic import int_div, slot_number, slot_start
from milepost.operators.cells import CARRIAGEWAY_KEYS, direction_sign
from milepost.operators.tracks import (
    forward_distance_ft,
    is_plausible_step,
    build_track_points,
    build_track_steps,
)
from milepost.schema import FEET_PER_MILE, FIVE_MINUTES, HOUR

FREE_FLOW_SPD = 60


def measure_road_use(
    reports: DataFrame,
    free_flow_spd: int = FREE_FLOW_SPD,
    max_gap_s: int = FIVE_MINUTES,
) -> DataFrame:
    """Compute vehicle miles, vehicle hours and delay relative to free flow, per carriageway, mile and hour.

    Speed is assumed constant between consecutive reports, and each step is split at mile and hour boundaries.
    Traffic is therefore attributed to every mile crossed, including miles with no reports.
    """
    steps = (
        build_track_steps(build_track_points(reports), max_gap_s)
        .filter(is_plausible_step())
        .withColumn("distance_ft", forward_distance_ft())
    )
    gap_s = F.col("gap_s")
    distance_ft = F.col("distance_ft")
    # Measure progress in ticks, scaled so that a second and a foot are both whole numbers and split points are exact.
    ticks_per_s = F.greatest(distance_ft, F.lit(1))
    n_ticks = gap_s * ticks_per_s

    mile_splits = _boundary_crossing_ticks(
        F.pmod(-direction_sign() * F.col("prev_pos"), FEET_PER_MILE),
        distance_ft,
        FEET_PER_MILE,
        gap_s,
    )
    hour_splits = _boundary_crossing_ticks(
        HOUR - F.pmod("prev_time_s", HOUR), gap_s, HOUR, ticks_per_s
    )
    split_points = F.sort_array(
        F.array_distinct(F.concat(F.array(F.lit(0), n_ticks), mile_splits, hour_splits))
    )
    endpoints = steps.withColumn("cuts", F.explode(F.array(split_points))).select(
        "*", F.posexplode("cuts").alias("cut_no", "last")
    )
    substeps = endpoints.filter("cut_no > 0").withColumn(
        "first", F.get("cuts", F.col("cut_no") - 1)
    )

    step_fraction = (F.col("last") - F.col("first")) / n_ticks
    midpoint_ft = F.col("prev_pos") + direction_sign() * distance_ft * (
        F.col("first") + F.col("last")
    ) / (2 * n_ticks)
    hour = slot_number(F.col("prev_time_s") + int_div("first", ticks_per_s), HOUR)
    free_flow_ft_per_hour = free_flow_spd * FEET_PER_MILE
    delay_s = (
        F.greatest(gap_s * free_flow_ft_per_hour - distance_ft * HOUR, F.lit(0))
        / free_flow_ft_per_hour
    )
    return substeps.groupBy(
        *CARRIAGEWAY_KEYS,
        F.floor(midpoint_ft / FEET_PER_MILE).cast("int").alias("mile_no"),
        slot_start(hour, HOUR).alias("hour_start"),
    ).agg(
        (F.sum(step_fraction * distance_ft) / FEET_PER_MILE).alias("vehicle_miles"),
        (F.sum(step_fraction * gap_s) / HOUR).alias("vehicle_hours"),
        (F.sum(step_fraction * delay_s) / HOUR).alias("delay_hours"),
    )


def _boundary_crossing_ticks(
    first_offset: Column, step_length: Column, spacing: int, ticks_per_unit: Column
) -> Column:
    """Return the ticks at which a step crosses boundaries that are ``spacing`` apart, starting at ``first_offset``."""
    ticks = F.sequence(
        first_offset * ticks_per_unit,
        step_length * ticks_per_unit,
        spacing * ticks_per_unit,
    )
    return F.when(first_offset <= step_length, ticks).otherwise(F.array())
