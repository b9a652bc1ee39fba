"""Tables maintained by streaming upserts: the speed map, last positions and incident warnings.

Lateness is unbounded, so a watermark could never evict state. The stored table serves as the state instead,
and each micro-batch writes only the rows that it changes. Each ``stream_*`` function processes the available
input and returns the table; the result is independent of micro-batch boundaries. Other jobs can load the same
table with the matching ``read_*`` function.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.analytics.incidents import find_approaching_reports
from milepost.functions.arithmetic import descending_key, int_div, slot_start
from milepost.functions.predicates import in_travel_lane
from milepost.operators.cells import SEGMENT_KEYS, aggregate_travel_cells
from milepost.schema import FIVE_MINUTES, QUARTER_HOUR, READING_FIELDS
from milepost.sources.upsert import ChangeTable
from milepost.streaming.micro_batches import resolve_checkpoint_path, process_available

SPEED_MAP_SCHEMA = "slot bigint, window_start bigint, xway int, dir int, seg int, n_reports bigint, spd_sum bigint"
POSITIONS_SCHEMA = "vid bigint, time_s bigint, spd int, xway int, lane int, dir int, seg int, pos int, n_reports bigint"
WARNINGS_SCHEMA = "incident_id bigint, vid bigint, warned_s bigint, segments_away int"


def stream_speed_map(
    reports: DataFrame,
    table_path: str,
    *,
    checkpoint_path: str | None = None,
    window_s: int = QUARTER_HOUR,
    slide_s: int = FIVE_MINUTES,
) -> DataFrame:
    """Maintain each segment's average travel-lane speed over windows of ``window_s`` that slide by ``slide_s``."""
    if not 0 < slide_s <= window_s or window_s % slide_s:
        raise ValueError(
            f"the window must be a whole number of slides, not {window_s} and {slide_s} seconds"
        )

    def expand_to_windows(batch_df: DataFrame) -> DataFrame:
        # Pre-aggregate per slide interval, so only the partial sums are exploded into the overlapping windows.
        start_slots = F.sequence(F.col("slot") - (window_s // slide_s - 1), "slot")
        windows = aggregate_travel_cells(batch_df, slide_s).withColumn(
            "slot", F.explode(start_slots)
        )
        window_start = slot_start("slot", slide_s).alias("window_start")
        return windows.select(
            "slot", window_start, *SEGMENT_KEYS, "n_reports", "spd_sum"
        )

    travel_reports = reports.filter(in_travel_lane()).select(
        "time_s", "spd", "lane", *SEGMENT_KEYS
    )
    _upsert_stream(
        travel_reports,
        _open_speed_sums_table(reports.sparkSession, table_path),
        checkpoint_path,
        prepare=expand_to_windows,
    )
    return read_speed_map(reports.sparkSession, table_path)


def stream_last_positions(
    reports: DataFrame, table_path: str, *, checkpoint_path: str | None = None
) -> DataFrame:
    """Maintain each vehicle's latest report and report count. A late report never overwrites a newer one."""
    positions = reports.select(
        "vid", "time_s", *READING_FIELDS, F.lit(1).alias("n_reports")
    )
    _upsert_stream(
        positions,
        _open_positions_table(reports.sparkSession, table_path),
        checkpoint_path,
    )
    return read_last_positions(reports.sparkSession, table_path)


def stream_incident_warnings(
    reports: DataFrame,
    incident_log: DataFrame,
    table_path: str,
    *,
    checkpoint_path: str | None = None,
) -> DataFrame:
    """Maintain the earliest warning per logged incident and approaching vehicle, breaking ties by least distance."""
    approaching_reports = find_approaching_reports(reports, incident_log)
    warnings = approaching_reports.select(
        "incident_id", "vid", F.col("time_s").alias("warned_s"), "segments_away"
    )
    _upsert_stream(
        warnings,
        _open_warnings_table(reports.sparkSession, table_path),
        checkpoint_path,
    )
    return read_incident_warnings(reports.sparkSession, table_path)


def read_speed_map(spark: SparkSession, table_path: str) -> DataFrame:
    avg_spd = int_div("spd_sum", "n_reports").alias("avg_spd")
    return (
        _open_speed_sums_table(spark, table_path)
        .read()
        .select("window_start", *SEGMENT_KEYS, "n_reports", avg_spd)
    )


def read_last_positions(spark: SparkSession, table_path: str) -> DataFrame:
    return _open_positions_table(spark, table_path).read()


def read_incident_warnings(spark: SparkSession, table_path: str) -> DataFrame:
    return _open_warnings_table(spark, table_path).read()


def _open_speed_sums_table(spark: SparkSession, table_path: str) -> ChangeTable:
    def merge_partial_sums(windows: DataFrame) -> DataFrame:
        return windows.groupBy("slot", "window_start", *SEGMENT_KEYS).agg(
            F.sum("n_reports").alias("n_reports"), F.sum("spd_sum").alias("spd_sum")
        )

    return ChangeTable(spark, table_path, SPEED_MAP_SCHEMA, merge_partial_sums)


def _open_positions_table(spark: SparkSession, table_path: str) -> ChangeTable:
    def get_latest_positions(positions: DataFrame) -> DataFrame:
        latest_report = F.min(F.struct(descending_key("time_s"), *READING_FIELDS))
        return positions.groupBy("vid").agg(
            F.max("time_s").alias("time_s"),
            *(latest_report[name].alias(name) for name in READING_FIELDS),
            F.sum("n_reports").alias("n_reports"),
        )

    return ChangeTable(spark, table_path, POSITIONS_SCHEMA, get_latest_positions)


def _open_warnings_table(spark: SparkSession, table_path: str) -> ChangeTable:
    def get_earliest_warnings(warnings: DataFrame) -> DataFrame:
        return warnings.groupBy("incident_id", "vid").agg(
            F.min("warned_s").alias("warned_s"),
            F.min(F.struct("warned_s", "segments_away"))["segments_away"].alias(
                "segments_away"
            ),
        )

    return ChangeTable(spark, table_path, WARNINGS_SCHEMA, get_earliest_warnings)


def _upsert_stream(
    stream: DataFrame,
    table: ChangeTable,
    checkpoint_path: str | None,
    prepare: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> None:
    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_id, prepare(batch_df))

    process_available(
        stream,
        resolve_checkpoint_path(table.spark, [table.path], checkpoint_path),
        upsert_batch,
    )
