"""Tumbling event-time windows with the same semantics in batch and streaming queries."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from milepost.functions.arithmetic import floor_to

# Cap on event time: a faulty clock can report any BIGINT, but timestamps have a smaller range.
MAX_EVENT_TIME_S = 4 * 10**12


def is_late(window_s: Column | int, watermark_s: Column) -> Column:
    """Check whether a report's window ends at or before the watermark. Overflow-safe, and false without a watermark."""
    window_end = F.try_add(floor_to("time_s", window_s), F.lit(window_s))
    return F.coalesce(window_end <= watermark_s, F.lit(False))


def with_watermark(
    reports: DataFrame, window_s: int, allowed_lateness_s: int = 0
) -> DataFrame:
    """Add ``event_time`` to a stream of reports, with a watermark that determines when windows close.

    A window closes once a report at least ``allowed_lateness_s`` past its end has been seen. A row with a null time is
    an end-of-input sentinel that closes every window except its own. Windows beyond the timestamp range stay open
    until the sentinel arrives, so late reports must be filtered out beforehand with :func:`is_late`.
    """
    sentinel_time_s = MAX_EVENT_TIME_S + window_s + allowed_lateness_s
    time_s = F.when(F.isnull("time_s"), sentinel_time_s).otherwise(
        F.least("time_s", F.lit(MAX_EVENT_TIME_S))
    )
    timestamped = reports.withColumn("event_time", F.timestamp_seconds(time_s))
    return timestamped.withWatermark("event_time", f"{allowed_lateness_s} seconds")


def group_by_window(
    reports: DataFrame, window_s: Column | int, *keys: str
) -> GroupedData:
    """Group by ``window_start`` and ``keys``. Windows start at multiples of their length and are end-exclusive.

    For a batch, the window length may be a column. A stream requires a fixed length and a watermark
    set by :func:`with_watermark`.
    """
    window_cols = [floor_to("time_s", window_s).alias("window_start")]
    if reports.isStreaming:
        window_cols.append(F.window("event_time", f"{window_s} seconds"))
    return reports.groupBy(*window_cols, *keys)
