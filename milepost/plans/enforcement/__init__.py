"""Speed enforcement plans. Each uses the standard zone unless noted otherwise."""

from pyspark.sql import DataFrame, SparkSession

from milepost.analytics import speeding
from milepost.jobs import zones
from milepost.plans import STANDARD_ZONE
from milepost.sources.scratch import new_scratch_path
from milepost.sources.tables import load_reports, load_table


def speeder_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the supporting metrics for each entry in the speeding report."""
    return speeding.collect_evidence(load_reports(spark, data_dir), STANDARD_ZONE)


def repeat_speeders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles that appear in the speeding report more than once."""
    return speeding.find_repeat_speeders(load_reports(spark, data_dir), STANDARD_ZONE)


def speed_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count speeders per expressway for each candidate speed limit from 40 to 100 mph."""
    return speeding.sweep_limits(load_reports(spark, data_dir), STANDARD_ZONE)


def speeding_all_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each configured zone's speeding report to its own CSV directory and read the results back."""
    output_path = f"{new_scratch_path(spark, 'speeding_all_zones')}/speeders"
    zones.run_zone_reports(
        load_reports(spark, data_dir),
        load_table(spark, data_dir, "speed_zones"),
        output_path,
    )
    return zones.read_zone_reports(spark, output_path)


def section_speed_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each vehicle's section speed, derived from distance and time, with its reported speed."""
    return speeding.measure_section_speeds(load_reports(spark, data_dir), STANDARD_ZONE)


def speeding_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sustained speeding anywhere on the road, which tumbling windows would split or average out."""
    return speeding.find_speeding_episodes(
        load_reports(spark, data_dir), STANDARD_ZONE.speed_limit
    )


def speeding_by_vehicle_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate speeding by the vehicle class on record as of the event time."""
    vehicle_checks = load_table(spark, data_dir, "vehicle_checks")
    return speeding.speeding_by_class(
        load_reports(spark, data_dir), vehicle_checks, STANDARD_ZONE
    )
