"""Plans for ingesting the raw feed into typed tables and exporting reports as feed files."""

from pyspark.sql import DataFrame, SparkSession

from milepost.jobs import derived_tables, ingest
from milepost.operators.parsing import parse_suspect_lines
from milepost.schema import REPORT_FIELDS
from milepost.sources import feed
from milepost.sources.quarantine import quarantine_invalid_lines
from milepost.sources.scratch import new_scratch_path
from milepost.sources.tables import load_reports, load_table, read_table
from milepost.streaming.distinct import stream_distinct_reports


def ingest_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid lines into a table partitioned by hour and return the typed reports."""
    table_path = f"{new_scratch_path(spark, 'ingest_report_lines')}/reports"
    ingested_reports = ingest.ingest_lines(
        load_table(spark, data_dir, "report_lines"), table_path
    )
    return ingested_reports.select("line_id", *REPORT_FIELDS, "hour_start")


def rejected_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid lines and return each with its rejection reason and first invalid field."""
    table_path = f"{new_scratch_path(spark, 'rejected_report_lines')}/quarantine"
    quarantine_invalid_lines(
        parse_suspect_lines(load_table(spark, data_dir, "report_lines")), table_path
    )
    return read_table(
        spark,
        table_path,
        "line_id bigint, raw_line string, reason string, field_no int",
    )


def report_csv_export_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the typed reports to feed files and read them back."""
    feed_path = f"{new_scratch_path(spark, 'report_csv_export_scan')}/feed"
    feed.export_reports(load_table(spark, data_dir, "position_reports"), feed_path)
    return feed.scan_reports(spark, feed_path)


def distinct_reports_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw feed with a streaming query and return the stored reports."""
    table_path = f"{new_scratch_path(spark, 'distinct_reports_stream')}/reports"
    with feed.replayed_feed(spark, data_dir) as feed_path:
        return stream_distinct_reports(spark, feed_path, table_path)


def feed_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid rows, deduplicate and fill in missing reports, then return the stored result."""
    reports = load_table(spark, data_dir, "position_reports")
    return derived_tables.write_repaired_feed(
        reports, new_scratch_path(spark, "feed_repair_job")
    )


def merge_lines_into_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the typed reports, upsert new and corrected reports from the raw feed, and return the archive."""
    archive_path = f"{new_scratch_path(spark, 'merge_lines_into_archive')}/archive"
    ingest.create_archive(load_reports(spark, data_dir), archive_path)
    return ingest.merge_into_archive(
        load_table(spark, data_dir, "report_lines"), archive_path
    )
