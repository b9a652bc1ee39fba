"""Machine learning plans. Models with a time-based split train on the first day of the feed."""

from pyspark.sql import DataFrame, SparkSession

from milepost.models.driving_styles import cluster_styles
from milepost.models.incident_detector import score_cells
from milepost.models.speed_forecast import forecast_speeds
from milepost.models.trip_duration import predict_durations
from milepost.models.vehicle_class import classify_vehicles
from milepost.schema import DAY
from milepost.sources.tables import load_reports, load_table


def segment_speed_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each segment's mean speed 15 minutes ahead and return it with the actual speed."""
    return forecast_speeds(load_reports(spark, data_dir), train_before_s=DAY)


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each trip's duration at departure and return it with the actual duration."""
    return predict_durations(load_reports(spark, data_dir), train_before_s=DAY)


def incident_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability of an active incident per segment and five-minute window, with the logged label."""
    incident_log = load_table(spark, data_dir, "incident_log")
    return score_cells(load_reports(spark, data_dir), incident_log, train_before_s=DAY)


def vehicle_class_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each vehicle's class from its driving behaviour and return it with the recorded class, if any."""
    return classify_vehicles(
        load_reports(spark, data_dir), load_table(spark, data_dir, "vehicle_checks")
    )


def driving_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vehicles into four driving styles by speed, speed variability and lane choice."""
    return cluster_styles(load_reports(spark, data_dir))
