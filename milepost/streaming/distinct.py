"""Streaming ingestion that deduplicates reports, with no limit on how late a duplicate can arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.arithmetic import floor_to
from milepost.operators.parsing import (
    parse_suspect_lines,
    parse_lines,
    filter_valid_reports,
)
from milepost.schema import HOUR, REPORT_DDL, REPORT_FIELDS
from milepost.sources import storage
from milepost.sources.feed import stream_lines
from milepost.sources.quarantine import quarantine_invalid_lines
from milepost.sources.scratch import cached
from milepost.sources.tables import (
    BATCH_BYTES,
    rebalance_partitions,
    read_table,
    replace_partitions,
)
from milepost.sources.upsert import prune_partitions
from milepost.streaming.micro_batches import resolve_checkpoint_path, process_available

TABLE_SCHEMA = f"{REPORT_DDL}, hour_start bigint, batch_id bigint"
PARTITION_BY = ("hour_start", "batch_id")


def stream_distinct_reports(
    spark: SparkSession,
    input_path: str,
    table_path: str,
    *,
    checkpoint_path: str | None = None,
    quarantine_path: str | None = None,
    strict: bool = False,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Append deduplicated reports from the text files under ``input_path`` to a typed table, and return it.

    Lateness is unbounded, so deduplicating in the state store would retain the entire feed indefinitely.
    Duplicates share an event time, so each batch is instead anti-joined against only the matching hourly
    partitions. Invalid lines are quarantined, or fail the stream if ``strict`` is set. Each micro-batch reads
    up to ``batch_bytes`` of new files, but always at least one file.
    """
    checkpoint_path = resolve_checkpoint_path(spark, [table_path], checkpoint_path)
    quarantine_path = quarantine_path or storage.get_sibling_path(
        table_path, "quarantine"
    )
    hour_start = floor_to("time_s", HOUR).alias("hour_start")

    def append_new_reports(lines: DataFrame, batch_id: int) -> None:
        batch_id_col = F.lit(batch_id).alias("batch_id")
        suspect_lines = parse_suspect_lines(lines).select("*", batch_id_col)
        quarantine_invalid_lines(
            suspect_lines, quarantine_path, strict=strict, partition_by=["batch_id"]
        )

        # Read only earlier batches, so a retried batch is not deduplicated against its own output.
        existing_df = read_table(spark, table_path, TABLE_SCHEMA).filter(
            F.col("batch_id") < batch_id
        )
        with cached(filter_valid_reports(parse_lines(lines))) as batch_df:
            pruned_df = prune_partitions(existing_df, batch_df.select(hour_start))
            new_df = (
                batch_df.distinct()
                .join(pruned_df, list(REPORT_FIELDS), "left_anti")
                .select("*", hour_start, batch_id_col)
            )
            replace_partitions(
                rebalance_partitions(new_df, PARTITION_BY), table_path, PARTITION_BY
            )

    process_available(
        stream_lines(spark, input_path, batch_bytes),
        checkpoint_path,
        append_new_reports,
    )
    return read_table(spark, table_path, TABLE_SCHEMA).select(*REPORT_FIELDS)
