"""Plans that replay the stored raw feed through the batch and streaming report jobs.

Each plan exports ``report_lines`` as text files in their original deliveries, runs a job on them
exactly as it would run on a live feed, and returns the job's output.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.jobs import reports as jobs
from milepost.plans import STANDARD_SEGMENT, STANDARD_ZONE
from milepost.reports import EXIT_COUNTS_SCHEMA, SPEEDERS_SCHEMA, VEHICLE_SPEEDS_SCHEMA
from milepost.sources.csv_reports import read_report
from milepost.sources.feed import read_lines, replayed_feed
from milepost.sources.scratch import new_scratch_path
from milepost.streaming import reports as streams


def exit_lane_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exit-lane batch job and return its hourly counts."""
    output_path = f"{new_scratch_path(spark, 'exit_lane_counts_job')}/counts"
    with replayed_feed(spark, data_dir) as feed_path:
        jobs.run_exit_lane_counts(spark, feed_path, output_path)
    return read_report(spark, output_path, EXIT_COUNTS_SCHEMA)


def speeding_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the speeding batch job for the standard zone and return the speeders."""
    output_path = f"{new_scratch_path(spark, 'speeding_report_job')}/speeders"
    with replayed_feed(spark, data_dir) as feed_path:
        jobs.run_speeding_report(spark, feed_path, output_path, STANDARD_ZONE)
    return read_report(spark, output_path, SPEEDERS_SCHEMA)


def segment_speeds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job for the standard segment and return both outputs: averages (1) and fastest vehicles (2)."""
    output_dir = new_scratch_path(spark, "segment_speeds_job")
    averages_path = f"{output_dir}/averages"
    fastest_path = f"{output_dir}/fastest"
    with replayed_feed(spark, data_dir) as feed_path:
        jobs.run_segment_speeds(
            spark, feed_path, averages_path, fastest_path, STANDARD_SEGMENT
        )
    return _read_segment_outputs(spark, averages_path, fastest_path)


def all_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all reports in one batch job and return the lines of the four outputs as text."""
    output_dir = new_scratch_path(spark, "all_reports_job")
    with replayed_feed(spark, data_dir) as feed_path:
        jobs.run_all_reports(
            spark, feed_path, output_dir, STANDARD_ZONE, STANDARD_SEGMENT
        )
    return _read_all_outputs(spark, output_dir)


def exit_lane_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exit-lane stream with zero allowed lateness and return its hourly counts."""
    output_path = f"{new_scratch_path(spark, 'exit_lane_counts_stream')}/counts"
    with replayed_feed(spark, data_dir) as feed_path:
        streams.stream_exit_lane_counts(spark, feed_path, output_path)
    return read_report(spark, output_path, EXIT_COUNTS_SCHEMA)


def speeding_report_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the speeding stream for the standard zone with zero allowed lateness and return the speeders."""
    output_path = f"{new_scratch_path(spark, 'speeding_report_stream')}/speeders"
    with replayed_feed(spark, data_dir) as feed_path:
        streams.stream_speeding_report(spark, feed_path, output_path, STANDARD_ZONE)
    return read_report(spark, output_path, SPEEDERS_SCHEMA)


def segment_speeds_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream for the standard segment and return both outputs: averages (1) and fastest vehicles (2)."""
    output_dir = new_scratch_path(spark, "segment_speeds_stream")
    averages_path = f"{output_dir}/averages"
    fastest_path = f"{output_dir}/fastest"
    with replayed_feed(spark, data_dir) as feed_path:
        streams.stream_segment_speeds(
            spark, feed_path, averages_path, fastest_path, STANDARD_SEGMENT
        )
    return _read_segment_outputs(spark, averages_path, fastest_path)


def plain_feed_reports_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streams on an unpartitioned feed, which has no late data, and return the lines of the four outputs."""
    output_dir = new_scratch_path(spark, "plain_feed_reports_stream")
    counts_path, speeders_path, averages_path, fastest_path = (
        f"{output_dir}/{name}" for name in jobs.ALL_OUTPUT_NAMES
    )
    with replayed_feed(spark, data_dir, by_delivery=False) as feed_path:
        streams.stream_exit_lane_counts(spark, feed_path, counts_path)
        streams.stream_speeding_report(spark, feed_path, speeders_path, STANDARD_ZONE)
        streams.stream_segment_speeds(
            spark, feed_path, averages_path, fastest_path, STANDARD_SEGMENT
        )
    return _read_all_outputs(spark, output_dir)


def _read_all_outputs(spark: SparkSession, output_dir: str) -> DataFrame:
    outputs = (
        read_lines(spark, f"{output_dir}/{name}")
        .select(F.lit(name), "raw_line")
        .toDF("output_name", "csv_line")
        for name in jobs.ALL_OUTPUT_NAMES
    )
    return reduce(DataFrame.union, outputs)


def _read_segment_outputs(spark: SparkSession, *paths: str) -> DataFrame:
    outputs = (
        read_report(spark, path, VEHICLE_SPEEDS_SCHEMA).select(
            F.lit(output_no).alias("output_no"), "*"
        )
        for output_no, path in enumerate(paths, start=1)
    )
    return reduce(DataFrame.union, outputs)
