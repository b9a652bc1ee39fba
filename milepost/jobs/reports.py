"""Batch jobs that read text files and write the standard reports as CSV.

Every job validates every line. Invalid lines are written to ``quarantine_path`` (by default a sibling directory of
the first output). With ``strict``, the first invalid line fails the job instead. Duplicate and late lines are
processed like any other. If an output path already exists, the job fails before writing anything.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from milepost.operators.parsing import (
    parse_suspect_lines,
    filter_valid_reports,
    nullify_valid_raw_lines,
)
from milepost.reports import (
    Report,
    SpeedZone,
    exit_lane_report,
    segment_report,
    combine_report_filters,
    speeding_report,
)
from milepost.sources import storage
from milepost.sources.csv_reports import write_report
from milepost.sources.feed import read_lines
from milepost.sources.quarantine import quarantine_invalid_lines
from milepost.sources.scratch import cached, materialize


def run_reports(
    spark: SparkSession,
    input_path: str,
    outputs: Mapping[Report, Sequence[str]],
    *,
    quarantine_path: str | None = None,
    strict: bool = False,
) -> None:
    """Write each report to its output paths, reading the feed only once."""
    output_paths = [path for paths in outputs.values() for path in paths]
    quarantine_path = quarantine_path or storage.get_sibling_path(
        output_paths[0], "quarantine"
    )
    storage.require_new_paths(
        spark, output_paths if strict else [*output_paths, quarantine_path]
    )

    candidate_lines = parse_suspect_lines(
        read_lines(spark, input_path), also=combine_report_filters(outputs)
    )
    with cached(nullify_valid_raw_lines(candidate_lines)) as parsed:
        quarantine_invalid_lines(parsed, quarantine_path, strict=strict)
        for report, paths in outputs.items():
            summaries = report.summarise(
                filter_valid_reports(parsed).filter(report.selection)
            )
            if len(paths) > 1:
                summaries = materialize(summaries)
            for build_output, path in zip(report.outputs, paths, strict=True):
                write_report(build_output(summaries), path)


def run_exit_lane_counts(
    spark: SparkSession, input_path: str, output_path: str, **options
) -> None:
    """Write exit-lane report counts per hour. ``options`` are passed to :func:`run_reports`."""
    run_reports(spark, input_path, {exit_lane_report(): [output_path]}, **options)


def run_speeding_report(
    spark: SparkSession, input_path: str, output_path: str, zone: SpeedZone, **options
) -> None:
    """Write the zone's speeders per window and expressway. ``options`` are passed to :func:`run_reports`."""
    run_reports(spark, input_path, {speeding_report(zone): [output_path]}, **options)


def run_segment_speeds(
    spark: SparkSession,
    input_path: str,
    averages_path: str,
    fastest_path: str,
    segment: int,
    **options,
) -> None:
    """Write a segment's hourly average speed per vehicle and its fastest vehicles per expressway.

    ``options`` are passed to :func:`run_reports`.
    """
    run_reports(
        spark,
        input_path,
        {segment_report(segment): [averages_path, fastest_path]},
        **options,
    )


ALL_OUTPUT_NAMES = ("exit_counts", "speeders", "vehicle_averages", "fastest_vehicles")


def run_all_reports(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    zone: SpeedZone,
    segment: int,
    *,
    quarantine_path: str | None = None,
    strict: bool = False,
) -> None:
    """Write all four outputs to separate subdirectories in a single pass over the feed."""
    counts_path, speeders_path, averages_path, fastest_path = (
        f"{output_path}/{name}" for name in ALL_OUTPUT_NAMES
    )
    outputs = {
        exit_lane_report(): [counts_path],
        speeding_report(zone): [speeders_path],
        segment_report(segment): [averages_path, fastest_path],
    }
    quarantine_path = quarantine_path or f"{output_path}/quarantine"
    run_reports(
        spark, input_path, outputs, quarantine_path=quarantine_path, strict=strict
    )
