"""Match each entry to the vehicle's next exit, handling out-of-order reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions.arithmetic import floor_to, slot_number, slot_start
from milepost.functions.predicates import in_entry_lane, in_exit_lane
from milepost.schema import HOUR
from milepost.sources.scratch import cached
from milepost.sources.upsert import UpsertTable, prune_partitions
from milepost.streaming.micro_batches import resolve_checkpoint_path, process_available

# One row per vehicle, second and ramp lane. Exits are stored too, because a late entry may still match them.
TABLE_SCHEMA = (
    "vid bigint, time_s bigint, lane int, xway int, seg int, "
    "exit_s bigint, exit_xway int, exit_seg int, hour_start bigint"
)
EVENT_COLUMNS = ("hour_start", "vid", "time_s", "lane", "xway", "seg")

MAX_JOURNEY_HOURS = 2
MAX_JOURNEY_S = MAX_JOURNEY_HOURS * HOUR


def stream_journeys(
    reports: DataFrame, table_path: str, *, checkpoint_path: str | None = None
) -> DataFrame:
    """Maintain a table that matches every entry with the same vehicle's earliest exit within two hours.

    Returns one row per entry, with null exit columns if it is still unmatched. A report can only affect matches
    in the preceding two hours, so a micro-batch rewrites those hourly partitions and reads two more hours ahead.
    """
    checkpoint_path = resolve_checkpoint_path(
        reports.sparkSession, [table_path], checkpoint_path
    )
    table = UpsertTable(reports.sparkSession, table_path, TABLE_SCHEMA, "hour_start")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            table.revise(
                lambda existing_df: _recompute_affected_hours(existing_df, batch_df)
            )

    ramp_events = reports.filter(in_entry_lane() | in_exit_lane()).withColumn(
        "hour_start", floor_to("time_s", HOUR)
    )
    process_available(ramp_events.select(*EVENT_COLUMNS), checkpoint_path, upsert_batch)
    return (
        table.read()
        .filter(in_entry_lane())
        .select(
            "vid",
            F.col("time_s").alias("entry_s"),
            F.col("xway").alias("entry_xway"),
            F.col("seg").alias("entry_seg"),
            "exit_s",
            "exit_xway",
            "exit_seg",
            (F.col("exit_s") - F.col("time_s")).alias("travel_s"),
        )
    )


def _recompute_affected_hours(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    def get_hour_partitions(lookahead_hours: int) -> DataFrame:
        hours = batch_df.select(slot_number("time_s", HOUR).alias("hour")).distinct()
        expanded_hour = F.explode(
            F.sequence(
                F.col("hour") - MAX_JOURNEY_HOURS, F.col("hour") + lookahead_hours
            )
        )
        return hours.select(expanded_hour.alias("hour")).select(
            slot_start("hour", HOUR).alias("hour_start")
        )

    combined_df = batch_df.union(
        prune_partitions(existing_df, get_hour_partitions(MAX_JOURNEY_HOURS)).select(
            *EVENT_COLUMNS
        )
    )
    events = combined_df.groupBy("hour_start", "vid", "time_s", "lane").agg(
        F.min(F.struct("xway", "seg")).alias("ramp")
    )
    return prune_partitions(
        _with_next_exit(events.select("*", "ramp.*").drop("ramp")),
        get_hour_partitions(0),
    )


def _with_next_exit(events: DataFrame) -> DataFrame:
    """Add the next exit's columns to each entry. ``events`` must be deduplicated ramp events.

    The window is partitioned by vehicle and by time blocks of the maximum journey duration. Each exit is also
    replicated into the preceding block, so entries can be matched across block boundaries.
    """
    event_block = slot_number("time_s", MAX_JOURNEY_S)
    blocks = F.when(in_exit_lane(), F.array(event_block, event_block - 1)).otherwise(
        F.array(event_block)
    )
    # Sort latest first. Entries sort before exits on ties, so an entry never matches an exit in the same second.
    window_spec = Window.partitionBy("vid", "block").orderBy(F.desc("time_s"), "lane")
    exit_struct = F.when(in_exit_lane(), F.struct("time_s", "xway", "seg"))
    next_exit = F.last(exit_struct, ignorenulls=True).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    matched_df = events.withColumn("block", F.explode(blocks)).withColumn(
        "exit", next_exit
    )

    def get_exit_field(field: str) -> Column:
        is_match = in_entry_lane() & (
            F.col("exit.time_s") - F.col("time_s") <= MAX_JOURNEY_S
        )
        return F.when(is_match, F.col("exit")[field])

    return matched_df.filter(F.col("block") == event_block).select(
        *EVENT_COLUMNS,
        get_exit_field("time_s").alias("exit_s"),
        get_exit_field("xway").alias("exit_xway"),
        get_exit_field("seg").alias("exit_seg"),
    )
