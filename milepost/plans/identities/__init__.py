"""Plans for detecting shared vehicle IDs and sampling by vehicle ID."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.analytics import shared_ids, vehicles
from milepost.jobs import derived_tables
from milepost.sources.scratch import new_scratch_path
from milepost.sources.tables import load_reports, load_table


def cloned_vehicle_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs whose positions imply impossible speeds, making them unreliable for speeding citations."""
    return vehicles.find_cloned_ids(load_reports(spark, data_dir))


def shared_id_track_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the reports of shared IDs into one track per physical vehicle, each with its own speed."""
    return shared_ids.split_shared_ids(load_reports(spark, data_dir))


def frequent_vehicle_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs that account for more than 0.1% of the feed, such as factory defaults."""
    return vehicles.find_frequent_ids(load_table(spark, data_dir, "position_reports"))


def vehicle_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deterministic 10% sample of vehicles and return the row count per sampled vehicle."""
    table_path = f"{new_scratch_path(spark, 'vehicle_sample')}/reports"
    sample = derived_tables.write_vehicle_sample(
        load_table(spark, data_dir, "position_reports"), table_path, 0.1
    )
    return sample.groupBy("vid").agg(F.count("*").alias("n_rows"))
