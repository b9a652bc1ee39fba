"""Alerts for vehicles stopped in a travel lane, updated as reports arrive in any order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.analytics.incidents import (
    MIN_STOP_REPORTS,
    LOCATION_KEYS,
    find_stops,
    standstills,
)
from milepost.functions.arithmetic import floor_to, slot_number, slot_start
from milepost.schema import HOUR, MAX_REPORT_GAP_S
from milepost.sources import storage
from milepost.sources.scratch import cached
from milepost.sources.tables import rebalance_partitions, read_table, replace_partitions
from milepost.sources.upsert import ChangeTable, prune_partitions
from milepost.streaming.micro_batches import resolve_checkpoint_path, process_available

STOP_KEY = ["vid", *LOCATION_KEYS]
STOP_KEY_DDL = "vid bigint, xway int, dir int, lane int, pos int"
STANDSTILLS_SCHEMA = (
    f"{STOP_KEY_DDL}, time_s bigint, hour_start bigint, batch_id bigint"
)
STANDSTILL_PARTITION_COLUMNS = ("hour_start", "batch_id")
# A version with null ``n_times`` is a tombstone: it retracts an alert whose start time was changed by a late report.
ALERTS_SCHEMA = f"{STOP_KEY_DDL}, start_s bigint, batch_id bigint, end_s bigint, alert_s bigint, n_times bigint"

# A run of standstill reports too short to trigger an alert lies within this many seconds of any report extending it.
MAX_UNALERTED_SPAN_S = (MIN_STOP_REPORTS - 1) * MAX_REPORT_GAP_S


def stream_stop_alerts(
    reports: DataFrame, table_path: str, *, checkpoint_path: str | None = None
) -> DataFrame:
    """Maintain and return a table with one alert per stop. A late report can extend a stop or merge two stops.

    Standstill reports are appended to a sibling history table. Each micro-batch recomputes and writes stops
    only for the vehicle and location keys it contains, reading only the hourly partitions that can affect them.
    """
    spark = reports.sparkSession
    history_path = storage.get_sibling_path(table_path, "standstills")
    alerts = ChangeTable(spark, table_path, ALERTS_SCHEMA, _get_latest_versions)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_id_col = F.lit(batch_id).cast("bigint")
        with cached(batch_df):
            new_df = rebalance_partitions(
                batch_df.withColumn("batch_id", batch_id_col),
                STANDSTILL_PARTITION_COLUMNS,
            )
            replace_partitions(new_df, history_path, STANDSTILL_PARTITION_COLUMNS)
            changes = _compute_alert_changes(
                alerts.versions(),
                read_table(spark, history_path, STANDSTILLS_SCHEMA),
                batch_df,
            )
            alerts.upsert(batch_id, changes.withColumn("batch_id", batch_id_col))

    standstill_reports = standstills(reports).withColumn(
        "hour_start", floor_to("time_s", HOUR)
    )
    process_available(
        standstill_reports,
        resolve_checkpoint_path(spark, [table_path, history_path], checkpoint_path),
        upsert_batch,
    )
    return read_stop_alerts(spark, table_path)


def read_stop_alerts(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the current alerts, excluding tombstones."""
    alerts = ChangeTable(spark, table_path, ALERTS_SCHEMA, _get_latest_versions)
    return alerts.read().dropna(subset="n_times").drop("batch_id")


def _get_latest_versions(alerts: DataFrame) -> DataFrame:
    """Return the latest version of each alert. Within a batch, an update takes precedence over a tombstone."""
    latest = F.max(F.struct("batch_id", "end_s", "alert_s", "n_times")).alias("latest")
    return (
        alerts.groupBy(*STOP_KEY, "start_s")
        .agg(latest)
        .select(*STOP_KEY, "start_s", "latest.*")
    )


def _compute_alert_changes(
    versions: DataFrame, history: DataFrame, batch_df: DataFrame
) -> DataFrame:
    """Return recomputed alerts, plus tombstones for the existing ones, for the batch's vehicle and location keys."""
    affected_keys = batch_df.select(*STOP_KEY).distinct()
    existing_alerts = _get_latest_versions(
        versions.join(affected_keys, STOP_KEY, "left_semi")
    ).dropna(subset="n_times")

    time_bounds = (
        F.coalesce(F.try_add("time_s", F.lit(sign * MAX_UNALERTED_SPAN_S)), "time_s")
        for sign in (-1, 1)
    )
    spans = existing_alerts.select("start_s", "end_s").union(
        batch_df.select(*time_bounds)
    )
    hours = spans.select(
        F.explode(
            F.sequence(slot_number("start_s", HOUR), slot_number("end_s", HOUR))
        ).alias("hour")
    )
    pruned_history = prune_partitions(
        history, hours.select(slot_start("hour", HOUR).alias("hour_start"))
    )

    recomputed_alerts = find_stops(
        pruned_history.join(affected_keys, STOP_KEY, "left_semi")
    )
    return recomputed_alerts.unionByName(
        existing_alerts.select(*STOP_KEY, "start_s"), allowMissingColumns=True
    )
