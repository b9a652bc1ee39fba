"""Plans that compute the standing reports and their intermediate stages from the typed table."""

from pyspark.sql import DataFrame, SparkSession

from milepost import reports
from milepost.functions.predicates import in_exit_lane, on_segment
from milepost.operators.aggregates import hourly_speeds
from milepost.plans import STANDARD_SEGMENT, STANDARD_ZONE
from milepost.schema import REPORT_FIELDS
from milepost.sources.tables import load_reports


def exit_lane_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position reports used for the exit-lane counts."""
    return load_reports(spark, data_dir).filter(in_exit_lane()).select(*REPORT_FIELDS)


def exit_lane_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exit-lane reports per hour."""
    (counts,) = reports.exit_lane_report().over(load_reports(spark, data_dir))
    return counts


def speed_zone_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input to the speeding report: eastbound position reports in the standard zone."""
    return (
        load_reports(spark, data_dir)
        .filter(STANDARD_ZONE.selection())
        .select(*REPORT_FIELDS)
    )


def vehicle_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average speed per vehicle and window in the standard zone, including non-speeders."""
    return STANDARD_ZONE.passages(load_reports(spark, data_dir))


def speeding_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the speeders in the standard zone, per window and expressway."""
    (speeders,) = reports.speeding_report(STANDARD_ZONE).over(
        load_reports(spark, data_dir)
    )
    return speeders


def segment_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input to the segment report: all position reports on the standard segment."""
    return (
        load_reports(spark, data_dir)
        .filter(on_segment(STANDARD_SEGMENT))
        .select(*REPORT_FIELDS)
    )


def hourly_vehicle_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's hourly average speed on the standard segment, with the hour and report count."""
    return hourly_speeds(segment_reports(spark, data_dir))


def vehicle_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's hourly average speed on the standard segment. The output schema omits the hour."""
    averages, _ = reports.segment_report(STANDARD_SEGMENT).over(
        load_reports(spark, data_dir)
    )
    return averages


def fastest_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fastest vehicle on the standard segment, per hour and expressway."""
    _, fastest = reports.segment_report(STANDARD_SEGMENT).over(
        load_reports(spark, data_dir)
    )
    return fastest
