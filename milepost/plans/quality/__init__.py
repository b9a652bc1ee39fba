"""Data quality checks for the feed."""

from pyspark.sql import DataFrame, SparkSession

from milepost.analytics import feed_quality
from milepost.operators.parsing import parse_matching_reports
from milepost.plans import STANDARD_SEGMENT, STANDARD_ZONE
from milepost.reports import (
    exit_lane_report,
    segment_report,
    combine_report_filters,
    speeding_report,
)
from milepost.sources.tables import load_reports, load_table


def report_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit missing and out-of-range values per delivery and field, which the standing reports do not check."""
    return feed_quality.audit_fields(load_table(spark, data_dir, "position_reports"))


def repeated_report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit duplicate and conflicting reports, which inflate counts and bias averages."""
    return feed_quality.audit_duplicates(
        load_table(spark, data_dir, "position_reports")
    )


def feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over ten minutes in an expressway's reports, which suggest a receiver outage."""
    return feed_quality.find_feed_gaps(load_reports(spark, data_dir))


def lost_report_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the missing report rate per expressway and hour to identify weak receivers."""
    return feed_quality.estimate_missing_reports(load_reports(spark, data_dir))


def late_report_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late reports a stream with hourly windows would drop, for allowed lateness of zero to six hours."""
    return feed_quality.count_late_drops(load_reports(spark, data_dir))


def stream_dropped_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the valid raw lines that each of the three report streams drops with zero allowed lateness."""
    report_definitions = {
        "exit_lane_counts": exit_lane_report(),
        "speeding_report": speeding_report(STANDARD_ZONE),
        "segment_speeds": segment_report(STANDARD_SEGMENT),
    }
    lines = load_table(spark, data_dir, "report_lines")
    return feed_quality.find_dropped_reports(
        parse_matching_reports(
            lines, combine_report_filters(report_definitions.values())
        ),
        report_definitions,
    )


def event_time_disorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far out of event-time order reports arrive, per expressway and delivery."""
    return feed_quality.measure_disorder(load_reports(spark, data_dir))


def approx_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the delay between sending and receiving a report, per expressway."""
    return feed_quality.delay_percentiles(load_reports(spark, data_dir))
