"""Definitions of the three standing reports, shared by table queries, batch jobs and streams."""

import operator
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame

from milepost.functions.predicates import in_exit_lane, on_segment, on_stretch
from milepost.operators import aggregates
from milepost.schema import HOUR

EXIT_COUNTS_SCHEMA = "time_s bigint, xway int, lane int, n_reports bigint"
SPEEDERS_SCHEMA = "time_s bigint, xway int, n_vehicles bigint, vids string"
VEHICLE_SPEEDS_SCHEMA = "vid bigint, xway int, avg_spd bigint"

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SpeedZone:
    """An eastbound segment range on every expressway, with its speed limit and averaging window."""

    speed_limit: int
    window_s: int
    start_seg: int
    end_seg: int

    def __post_init__(self) -> None:
        if self.window_s < 1:
            raise ValueError(
                f"the window must be at least one second long, not {self.window_s}"
            )

    def selection(self) -> Column:
        return on_stretch(self.start_seg, self.end_seg)

    def passages(self, reports: DataFrame) -> DataFrame:
        """Aggregate the zone's reports to one row per window and vehicle, including non-speeders."""
        return aggregates.passages(reports.filter(self.selection()), self.window_s)


@dataclass(frozen=True, eq=False)
class Report:
    """A report definition: a filter on position reports, a windowed aggregation and output transforms.

    ``summarise`` is the only stateful step when streaming. Each transform in ``outputs`` produces one
    CSV output from the aggregates of complete windows.
    """

    selection: Column
    window_s: int
    summarise: Transform
    outputs: tuple[Transform, ...]

    def over(self, reports: DataFrame) -> list[DataFrame]:
        """Compute each output from a DataFrame of complete position reports."""
        summaries = self.summarise(reports.filter(self.selection))
        return [transform(summaries) for transform in self.outputs]


def combine_report_filters(reports: Iterable[Report]) -> Column:
    return reduce(operator.or_, (report.selection for report in reports))


def exit_lane_report() -> Report:
    """Define the report of hourly exit-lane position report counts."""
    return Report(
        in_exit_lane(),
        HOUR,
        aggregates.hourly_lane_counts,
        outputs=(lambda counts: counts,),
    )


def speeding_report(zone: SpeedZone) -> Report:
    """Define the report of vehicles whose average speed exceeds the zone's limit, per window and expressway."""

    def aggregate_passages(reports: DataFrame) -> DataFrame:
        return aggregates.passages(reports, zone.window_s)

    def select_speeders(summaries: DataFrame) -> DataFrame:
        speeders = aggregates.aggregate_speeders(summaries, zone.speed_limit)
        return speeders.select("time_s", "xway", "n_vehicles", "vids")

    return Report(
        zone.selection(), zone.window_s, aggregate_passages, outputs=(select_speeders,)
    )


def segment_report(segment: int) -> Report:
    """Define a segment's report: hourly average speeds per vehicle, and the fastest per hour and expressway."""

    def select_averages(speeds: DataFrame) -> DataFrame:
        return speeds.select("vid", "xway", "avg_spd")

    def select_fastest(speeds: DataFrame) -> DataFrame:
        return select_averages(aggregates.fastest_per_expressway(speeds))

    return Report(
        on_segment(segment),
        HOUR,
        aggregates.hourly_speeds,
        outputs=(select_averages, select_fastest),
    )
