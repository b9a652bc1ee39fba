"""Streaming plans over ``position_reports``. Each returns its output table after processing all available input.

Each micro-batch reads as many source files as fit within ``batch_bytes``, and always at least one.
"""

from pyspark.sql import DataFrame, SparkSession

from milepost.sources.scratch import new_scratch_path
from milepost.sources.tables import BATCH_BYTES, load_table, stream_reports
from milepost.streaming import journeys, live_tables, stops


def sliding_segment_speeds_stream(
    spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Build the speed map: each segment's average speed over a 15-minute window sliding every five minutes."""
    table_path = f"{new_scratch_path(spark, 'sliding_segment_speeds_stream')}/speeds"
    return live_tables.stream_speed_map(
        stream_reports(spark, data_dir, batch_bytes), table_path
    )


def latest_vehicle_position_stream(
    spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Track the latest known position of each vehicle."""
    table_path = (
        f"{new_scratch_path(spark, 'latest_vehicle_position_stream')}/positions"
    )
    return live_tables.stream_last_positions(
        stream_reports(spark, data_dir, batch_bytes), table_path
    )


def entry_exit_match_stream(
    spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Match each entry to the vehicle's next exit and compute the travel time, keeping unmatched entries."""
    table_path = f"{new_scratch_path(spark, 'entry_exit_match_stream')}/journeys"
    return journeys.stream_journeys(
        stream_reports(spark, data_dir, batch_bytes), table_path
    )


def stopped_vehicles_stream(
    spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Emit an alert each time a vehicle stops in a travel lane."""
    table_path = f"{new_scratch_path(spark, 'stopped_vehicles_stream')}/alerts"
    return stops.stream_stop_alerts(
        stream_reports(spark, data_dir, batch_bytes), table_path
    )


def incident_warnings_stream(
    spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Emit one warning for each vehicle that comes within four segments of an active logged incident."""
    table_path = f"{new_scratch_path(spark, 'incident_warnings_stream')}/warnings"
    incident_log = load_table(spark, data_dir, "incident_log")
    return live_tables.stream_incident_warnings(
        stream_reports(spark, data_dir, batch_bytes), incident_log, table_path
    )
