"""Congestion plans. Traffic is congested when its five-minute average speed is below 40 mph."""

from pyspark.sql import DataFrame, SparkSession

from milepost.analytics import congestion, road_use
from milepost.jobs.tolls import bill_tolls
from milepost.sources.scratch import new_scratch_path
from milepost.sources.tables import load_reports


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each segment's congestion episodes, with their duration and severity."""
    return congestion.find_congestion(load_reports(spark, data_dir))


def bottleneck_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the bottleneck segments, where queues originate, within each expressway."""
    return congestion.rank_bottlenecks(load_reports(spark, data_dir))


def jam_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster congestion into traffic jams and return the extent and duration of each."""
    return congestion.cluster_jams(load_reports(spark, data_dir))


def vehicle_miles_and_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly vehicle miles, vehicle hours and hours of delay for each mile of carriageway."""
    return road_use.measure_road_use(load_reports(spark, data_dir))


def toll_billing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write congestion toll prices, itemised charges and daily vehicle statements, and return the statements."""
    return bill_tolls(
        load_reports(spark, data_dir), new_scratch_path(spark, "toll_billing_job")
    )
