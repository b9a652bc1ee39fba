"""Traffic volume plans for ramps and carriageways."""

from pyspark.sql import DataFrame, SparkSession

from milepost.analytics import ramps, volumes
from milepost.jobs import derived_tables
from milepost.schema import DAY, HOUR
from milepost.sources.scratch import new_scratch_path
from milepost.sources.tables import load_reports


def exit_ramp_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicles per exit ramp and hour."""
    return ramps.count_exits(load_reports(spark, data_dir))


def exit_ramp_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each exit ramp's busiest 60-minute window and rank the ramps within each expressway."""
    return ramps.find_peak_hours(load_reports(spark, data_dir))


def ramp_flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare entries and exits per carriageway and 15-minute window, with a running balance."""
    return ramps.balance_flows(load_reports(spark, data_dir))


def traffic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up volume, exits and speed by carriageway and hour, with subtotals up to the network level."""
    return volumes.rollup_traffic(load_reports(spark, data_dir))


def lane_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare volume and speed across the three travel lanes, per carriageway and hour."""
    return volumes.compare_lanes(load_reports(spark, data_dir))


def day_over_day_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each carriageway's hourly volume and speed with the same hour of the previous day."""
    return volumes.compare_days(load_reports(spark, data_dir))


def approx_distinct_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly and daily distinct vehicle counts per expressway from stored hourly sketches."""
    table_path = f"{new_scratch_path(spark, 'approx_distinct_vehicles')}/sketches"
    sketches = derived_tables.write_vehicle_sketches(
        load_reports(spark, data_dir), table_path
    )
    return volumes.estimate_vehicles(sketches, HOUR).union(
        volumes.estimate_vehicles(sketches, DAY)
    )
