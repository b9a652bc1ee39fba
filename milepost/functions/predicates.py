"""Conditions on position reports. They are plain comparisons, so they reach the file scan."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from milepost.schema import (
    EASTBOUND,
    ENTRY_LANE,
    EXIT_LANE,
    MIN_SECONDS_PER_MILE,
    REPORT_FIELDS,
    MAX_SPEED,
    TRAVEL_LANES,
    WESTBOUND,
)


def is_complete() -> Column:
    """None of the eight fields is missing."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in REPORT_FIELDS))


def in_entry_lane() -> Column:
    return F.col("lane") == ENTRY_LANE


def in_exit_lane() -> Column:
    return F.col("lane") == EXIT_LANE


def in_travel_lane() -> Column:
    return F.col("lane").between(TRAVEL_LANES[0], TRAVEL_LANES[-1])


def is_eastbound() -> Column:
    return F.col("dir") == EASTBOUND


def has_known_direction() -> Column:
    return F.col("dir").isin(EASTBOUND, WESTBOUND)


def has_plausible_speed() -> Column:
    return F.col("spd").between(0, MAX_SPEED)


def on_segment(segment: int) -> Column:
    return F.col("seg") == segment


def on_stretch(start_seg: int, end_seg: int) -> Column:
    """Eastbound between two segments, both included. Reversed bounds select nothing."""
    return is_eastbound() & F.col("seg").between(start_seg, end_seg)


def is_implausible_distance(segments: Column, seconds: Column) -> Column:
    """No one vehicle can move this many segments in this time. One is free: a boundary takes no time to cross."""
    return (F.abs(segments) - 1) * MIN_SECONDS_PER_MILE > seconds
