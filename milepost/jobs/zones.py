"""Generate the speeding report for every zone in a table in a single run."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.analytics.speeding import validate_zones, speeders_by_zone
from milepost.sources import storage
from milepost.sources.csv_reports import write_report

logger = logging.getLogger(__name__)

ZONE_REPORT_SCHEMA = (
    "window_start bigint, xway int, time_s bigint, n_vehicles bigint, vids string"
)


def run_zone_reports(
    reports: DataFrame,
    zones: DataFrame,
    output_path: str,
    *,
    skipped_path: str | None = None,
) -> None:
    """Write each zone's speeders as CSV to the ``zone_id=<id>`` partition under a new output path.

    Invalid zones are skipped and written with their validation error to ``skipped_path`` (by default a sibling
    directory of the output).
    """
    skipped_path = skipped_path or storage.get_sibling_path(
        output_path, "skipped_zones"
    )
    storage.require_new_paths(reports.sparkSession, [output_path, skipped_path])

    invalid_zones = validate_zones(zones).filter(F.isnotnull("problem"))
    write_report(invalid_zones, skipped_path)
    if not invalid_zones.isEmpty():
        logger.warning("skipped the unusable speed zones listed in %s", skipped_path)

    write_report(
        speeders_by_zone(reports, zones), output_path, partition_by=["zone_id"]
    )


def read_zone_reports(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the reports for all zones, with ``zone_id`` as the first column."""
    df = spark.read.csv(
        output_path, schema=f"{ZONE_REPORT_SCHEMA}, zone_id bigint", mode="FAILFAST"
    )
    return df.select("zone_id", *df.drop("zone_id").columns)
