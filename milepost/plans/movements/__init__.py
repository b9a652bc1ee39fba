"""Vehicle movement plans: trips, transfers, manoeuvres and convoys."""

from pyspark.sql import DataFrame, SparkSession

from milepost.analytics import convoys, trips
from milepost.jobs import derived_tables
from milepost.sources.scratch import new_scratch_path
from milepost.sources.tables import load_reports


def vehicle_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each vehicle's entry-to-exit trips to a table and return them."""
    table_path = f"{new_scratch_path(spark, 'vehicle_trips')}/trips"
    return derived_tables.write_trips(load_reports(spark, data_dir), table_path)


def origin_destination_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip counts and travel times for each pair of entry and exit ramps."""
    return trips.tabulate_routes(trips.find_trips(load_reports(spark, data_dir)))


def expressway_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transfers between expressways, which are not visible in per-vehicle averages."""
    return trips.count_transfers(load_reports(spark, data_dir))


def manoeuvre_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lane changes and hard braking events per segment, normalised by traffic volume."""
    return trips.count_manoeuvres(load_reports(spark, data_dir))


def convoy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find convoys: connected components of vehicles that drive close together for miles."""
    return convoys.find_convoys(load_reports(spark, data_dir))
