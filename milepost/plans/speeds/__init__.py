"""Speed analysis plans for all road segments."""

from pyspark.sql import DataFrame, SparkSession

from milepost.analytics import speeds
from milepost.jobs import derived_tables, hourly_speeds
from milepost.plans import STANDARD_SEGMENT
from milepost.sources.scratch import new_scratch_path
from milepost.sources.tables import load_reports

# The 20-mile corridor around the busiest part of the road.
CORRIDOR_START_SEG, CORRIDOR_END_SEG = 40, 59


def vehicle_speeds_all_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly average speeds per vehicle and segment to a table partitioned by hour and return them."""
    table_path = f"{new_scratch_path(spark, 'vehicle_speeds_all_segments')}/speeds"
    return derived_tables.store_vehicle_speeds(
        load_reports(spark, data_dir), table_path
    )


def hourly_speeds_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard segment's hourly averages and fastest vehicles after upserting each delivery in order."""
    table_path = f"{new_scratch_path(spark, 'hourly_speeds_upsert')}/speeds"
    return hourly_speeds.upsert_deliveries(
        load_reports(spark, data_dir), table_path, STANDARD_SEGMENT
    )


def fastest_vehicles_all_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three fastest vehicles per hour, expressway and segment."""
    return speeds.rank_fastest(load_reports(spark, data_dir))


def segment_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median, 85th and 95th percentile of vehicle speeds per segment."""
    return speeds.speed_percentiles(load_reports(spark, data_dir))


def speed_density_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit speed as a function of traffic density for each segment."""
    return speeds.fit_speed_density(load_reports(spark, data_dir))


def corridor_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eastbound travel time through the central corridor for departures every 15 minutes."""
    return speeds.time_corridor(
        load_reports(spark, data_dir), CORRIDOR_START_SEG, CORRIDOR_END_SEG
    )
