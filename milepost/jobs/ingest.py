"""Load raw lines into typed tables: a plain ingest table, and an archive deduplicated by vehicle and timestamp.

``lines`` has the schema of the ``report_lines`` table. Invalid lines are written to ``quarantine_path`` (by default
a sibling directory of the table), partitioned by delivery. With ``strict``, the first invalid line fails the job
instead. Each run must receive complete deliveries.
"""

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from milepost.functions.arithmetic import floor_to, descending_key
from milepost.operators.parsing import (
    parse_suspect_lines,
    parse_lines,
    filter_valid_reports,
)
from milepost.operators.partitions import estimate_partition_count
from milepost.schema import HOUR, READING_FIELDS, REPORT_DDL, REPORT_FIELDS
from milepost.sources import storage
from milepost.sources.footers import estimate_rows
from milepost.sources.quarantine import quarantine_invalid_lines
from milepost.sources.scratch import cached
from milepost.sources.tables import (
    rebalance_partitions,
    read_table,
    replace_partitions,
    replacing,
)
from milepost.sources.upsert import UpsertTable, prune_partitions

ARCHIVE_SCHEMA = f"{REPORT_DDL}, received_s bigint, outcome string, hour_start bigint"
ARCHIVE_SORT_KEYS = ("hour_start", "time_s", "vid")


def ingest_lines(
    lines: DataFrame,
    table_path: str,
    *,
    quarantine_path: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write the valid lines as typed reports partitioned by ``hour_start`` and return the table.

    Each hour is subpartitioned by delivery. Re-ingesting a delivery therefore fully overwrites its previous
    version, while late reports in a new delivery are appended to their hours without overwriting existing data.
    """
    _quarantine(
        lines,
        lines,
        quarantine_path or storage.get_sibling_path(table_path, "quarantine"),
        strict,
    )
    reports = _with_hour(filter_valid_reports(parse_lines(lines)))
    partition_by = ["hour_start", "delivery_no"]
    with replacing(
        lines.sparkSession,
        table_path,
        (
            f"*/{partition}"
            for partition in _list_delivery_partitions(lines, table_path)
        ),
    ):
        replace_partitions(
            rebalance_partitions(reports, partition_by), table_path, partition_by
        )
    return read_table(lines.sparkSession, table_path, reports.schema)


def create_archive(reports: DataFrame, archive_path: str) -> None:
    """Create an archive from the latest version of each complete report, with ``outcome`` set to 'kept'."""
    latest = _group_versions(reports, estimate_rows(reports)).agg(
        _latest_version(F.lit(True)).alias("latest")
    )
    initial = latest.select(
        *ARCHIVE_SORT_KEYS, "latest.*", F.lit("kept").alias("outcome")
    )
    _archive_table(reports.sparkSession, archive_path).create(initial)


def merge_into_archive(
    lines: DataFrame,
    archive_path: str,
    *,
    quarantine_path: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Upsert the valid lines into the archive, rewriting only the affected hours, and return the archive.

    A line with a new (vehicle, timestamp) key is 'inserted'. A line received strictly later than the archived
    report replaces it as 'updated'. All other lines are ignored, so the merge is idempotent and can safely be
    rerun after an interruption.
    """
    archive = _archive_table(lines.sparkSession, archive_path)
    # Parse once for both the merge and the quarantine. The raw columns are cached only for invalid lines.
    is_invalid = ~F.col("is_valid")
    invalid_line = F.when(is_invalid, F.struct(*lines.columns)).alias("invalid_line")
    with cached(
        parse_lines(lines).select(
            *REPORT_FIELDS, "received_s", "is_valid", invalid_line
        )
    ) as parsed:
        invalid = parsed.filter(is_invalid).select("invalid_line.*")
        _quarantine(
            lines,
            invalid,
            quarantine_path or storage.get_sibling_path(archive_path, "quarantine"),
            strict,
        )
        incoming = filter_valid_reports(parsed).drop("invalid_line")
        archive.revise(lambda existing: _merge_reports(existing, incoming))
    return archive.read().drop("hour_start")


def _quarantine(lines: DataFrame, suspects: DataFrame, path: str, strict: bool) -> None:
    """Overwrite the quarantine partitions for the deliveries in ``lines`` with their invalid lines.

    ``suspects`` must be a subset of ``lines`` that includes every invalid line.
    """
    with replacing(lines.sparkSession, path, _list_delivery_partitions(lines, path)):
        quarantine_invalid_lines(
            parse_suspect_lines(suspects),
            path,
            strict=strict,
            partition_by=["delivery_no"],
        )


def _list_delivery_partitions(lines: DataFrame, path: str) -> list[str]:
    """Return the partition directory names that may hold previous versions of the deliveries in ``lines``."""
    if not storage.exists(lines.sparkSession, path):
        return []
    return [
        f"delivery_no={delivery_no}"
        for (delivery_no,) in lines.select("delivery_no").distinct().collect()
    ]


def _archive_table(spark: SparkSession, path: str) -> UpsertTable:
    return UpsertTable(spark, path, ARCHIVE_SCHEMA, "hour_start", gathers_rows=False)


def _group_versions(reports: DataFrame, n_reports: int) -> GroupedData:
    """Range-partition the reports by time and group them by vehicle and timestamp.

    Partitions stay balanced even when hourly volume is skewed, and each spans few hours, so they can be written
    without another shuffle.
    """
    n_partitions = estimate_partition_count(reports, n_rows=n_reports)
    return _with_hour(
        reports.repartitionByRange(n_partitions, "time_s", "vid")
    ).groupBy(*ARCHIVE_SORT_KEYS)


def _latest_version(condition: Column) -> Column:
    """Aggregate to the last received report that matches ``condition``, breaking ties by the smallest reading."""
    reading = F.min(
        F.when(condition, F.struct(descending_key("received_s"), *READING_FIELDS))
    )
    received_s = F.max(F.when(condition, F.col("received_s")))
    version = F.struct(
        *(reading[name].alias(name) for name in READING_FIELDS),
        received_s.alias("received_s"),
    )
    return F.when(reading.isNotNull(), version)


def _with_hour(reports: DataFrame) -> DataFrame:
    return reports.withColumn("hour_start", floor_to("time_s", HOUR))


def _merge_reports(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    affected = prune_partitions(
        existing, _with_hour(incoming).select("hour_start")
    ).drop("hour_start")
    versions = affected.withColumn("is_new", F.lit(False)).unionByName(
        incoming.withColumn("is_new", F.lit(True)), allowMissingColumns=True
    )
    old = F.col("old")
    new = F.col("new")
    is_new = F.col("is_new")
    version_pairs = _group_versions(
        versions, estimate_rows(affected) + incoming.count()
    ).agg(
        F.min(
            F.when(~is_new, F.struct(*READING_FIELDS, "received_s", "outcome"))
        ).alias("old"),
        _latest_version(is_new).alias("new"),
    )
    latest = (
        F.when(old.isNull(), new.withField("outcome", F.lit("inserted")))
        .when(
            new.received_s > old.received_s, new.withField("outcome", F.lit("updated"))
        )
        .otherwise(old)
    )
    return version_pairs.withColumn("winner", latest).select(
        *ARCHIVE_SORT_KEYS, "winner.*"
    )
