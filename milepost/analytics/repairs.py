"""Clean the feed so that invalid values, duplicates and missing reports do not bias counts and averages."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from milepost.functions.arithmetic import int_div, slot_number
from milepost.functions.predicates import (
    has_known_direction,
    has_plausible_speed,
    in_entry_lane,
    is_complete,
)
from milepost.operators.tracks import is_plausible_step, build_track_steps
from milepost.schema import (
    ENTRY_LANE,
    EXIT_LANE,
    FEET_PER_MILE,
    FIVE_MINUTES,
    N_SEGMENTS,
    READING_FIELDS,
    REPORT_FIELDS,
    REPORT_INTERVAL_S,
    TRAVEL_LANES,
)


def rejection_reason() -> Column:
    """Return the reason code of the first validation rule that a row fails, or null if the row is valid."""
    return (
        F.when(~is_complete(), "missing_field")
        .when(~has_plausible_speed(), "impossible_spd")
        .when(~F.col("lane").between(ENTRY_LANE, EXIT_LANE), "impossible_lane")
        .when(~has_known_direction(), "impossible_dir")
        .when(~F.col("seg").between(0, N_SEGMENTS - 1), "impossible_seg")
        .when(F.col("seg") != slot_number("pos", FEET_PER_MILE), "pos_outside_seg")
    )


def deduplicate_reports(reports: DataFrame, *, crowded: bool = True) -> DataFrame:
    """Keep the reading that sorts first per vehicle id, second and position. Vehicles sharing an id each keep theirs.

    Set ``crowded=False`` if skew is low enough for one task to sort all reports for an id and second. The result is the
    same, but there is no map-side aggregation, so :func:`interpolate_missing_reports` can reuse the shuffle.
    """
    if crowded:
        deduped = reports.groupBy("time_s", "vid", "pos").agg(
            F.min(F.struct(*READING_FIELDS)).alias("reading")
        )
        return deduped.select("time_s", "vid", "reading.*")
    window = _vehicle_second_window()
    is_duplicate = (F.row_number().over(window) > 1) & F.lag("pos").over(
        window
    ).eqNullSafe(F.col("pos"))
    return (
        reports.withColumn("is_repeat", is_duplicate)
        .filter(~F.col("is_repeat"))
        .select(*REPORT_FIELDS)
    )


def interpolate_missing_reports(
    reports: DataFrame, max_gap_s: int = FIVE_MINUTES, *, crowded: bool = True
) -> DataFrame:
    """Generate a report for each missed reporting interval, linearly interpolating speed and position.

    ``reports`` must be deduplicated unless ``crowded`` is False; see :func:`deduplicate_reports`. A gap is filled only
    if one vehicle could have driven it without leaving the road, and never if the id reported multiple positions at
    either endpoint.
    """
    readings = _readings_per_second(reports, crowded)
    gap_s = F.col("gap_s")
    elapsed_s = F.col("elapsed_s")
    gaps = build_track_steps(readings, max_gap_s).filter(
        (gap_s >= 2 * REPORT_INTERVAL_S)
        & is_plausible_step()
        & (F.col("prev_lane") != EXIT_LANE)
        & ~in_entry_lane()
    )

    def interpolate(name: str) -> Column:
        return int_div(
            F.col(f"prev_{name}") * (gap_s - elapsed_s) + F.col(name) * elapsed_s, gap_s
        ).cast("int")

    missing_offsets_s = F.sequence(
        F.lit(REPORT_INTERVAL_S), gap_s - 1, F.lit(REPORT_INTERVAL_S)
    )
    interpolated = gaps.withColumn(
        "elapsed_s", F.explode(missing_offsets_s)
    ).withColumns(
        {
            "time_s": F.col("prev_time_s") + elapsed_s,
            "spd": interpolate("spd"),
            "lane": F.greatest("prev_lane", F.lit(TRAVEL_LANES[0])),
            "seg": int_div(interpolate("pos"), F.lit(FEET_PER_MILE)).cast("int"),
            "pos": interpolate("pos"),
        }
    )
    return interpolated.select(*REPORT_FIELDS)


def _readings_per_second(reports: DataFrame, crowded: bool) -> DataFrame:
    """Return one row per vehicle id and second, with null reading fields if the id reported multiple positions."""
    if crowded:
        reading_cols = (
            F.when(F.count("*") == 1, F.min(name)).alias(name)
            for name in READING_FIELDS
        )
        return reports.groupBy("time_s", "vid").agg(*reading_cols)
    window = _vehicle_second_window()
    last_pos = F.last("pos").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    first_rows = reports.withColumns(
        {"row_no": F.row_number().over(window), "last_pos": last_pos}
    ).filter("row_no = 1")
    reading_cols = (
        F.when(F.col("pos") == F.col("last_pos"), F.col(name)).alias(name)
        for name in READING_FIELDS
    )
    return first_rows.select("time_s", "vid", *reading_cols)


def _vehicle_second_window() -> WindowSpec:
    """Return a window partitioned by second and vehicle id, ordered by position and then the other reading fields."""
    return Window.partitionBy("time_s", "vid").orderBy(
        "pos", *(name for name in READING_FIELDS if name != "pos")
    )
