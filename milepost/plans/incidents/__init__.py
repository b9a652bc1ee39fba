"""Plans for incidents logged by the control room or detected from position reports."""

from pyspark.sql import DataFrame, SparkSession

from milepost.analytics import incidents
from milepost.sources.tables import load_reports, load_table


def incident_speed_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the slowdown of approaching traffic and the number of affected vehicles per logged incident."""
    return incidents.measure_impact(
        load_reports(spark, data_dir), load_table(spark, data_dir, "incident_log")
    )


def accident_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect accidents from reports alone: two or more vehicles stopped at the same position and time."""
    return incidents.detect_accidents(load_reports(spark, data_dir))


def accident_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile detected accidents with the incident log, reporting logging delays and unmatched accidents."""
    return incidents.match_accidents_to_log(
        accident_detection(spark, data_dir), load_table(spark, data_dir, "incident_log")
    )
