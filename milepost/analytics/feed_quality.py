"""Data quality checks for the feed: invalid values, duplicates, gaps, missing reports and late arrivals."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions.arithmetic import (
    subtract_as_long,
    floor_to,
    int_div,
    slot_number,
    slot_start,
    to_wide_decimal,
)
from milepost.functions.predicates import in_entry_lane, is_implausible_distance
from milepost.operators.joins import join_lookup
from milepost.operators.percentiles import compute_exact_percentiles
from milepost.operators.running import with_preceding_aggregates
from milepost.operators.tracks import build_track_points, build_track_steps
from milepost.operators.windows import is_late
from milepost.reports import Report
from milepost.schema import (
    EASTBOUND,
    ENTRY_LANE,
    EXIT_LANE,
    FEET_PER_MILE,
    FIVE_MINUTES,
    HOUR,
    N_SEGMENTS,
    READING_FIELDS,
    REPORT_INTERVAL_S,
    MAX_SPEED,
    WESTBOUND,
)
from milepost.sources.scratch import materialize

NO_LIMIT = 2**63 - 1

# Valid (min, max) range of each field, inclusive.
FIELD_RANGES = {
    "time_s": (0, NO_LIMIT),
    "vid": (0, NO_LIMIT),
    "spd": (0, MAX_SPEED),
    "xway": (0, NO_LIMIT),
    "lane": (ENTRY_LANE, EXIT_LANE),
    "dir": (EASTBOUND, WESTBOUND),
    "seg": (0, N_SEGMENTS - 1),
    "pos": (0, N_SEGMENTS * FEET_PER_MILE - 1),
}


def audit_fields(raw_reports: DataFrame) -> DataFrame:
    """Profile each field per delivery: null count, out-of-range count, minimum and maximum."""

    def profile_field(name: str, lower_bound: int, upper_bound: int) -> Column:
        value = F.col(name).cast("long")
        return F.struct(
            F.lit(name).alias("field_name"),
            F.count("*").alias("n_rows"),
            F.count_if(value.isNull()).alias("n_null"),
            F.count_if(~value.between(lower_bound, upper_bound)).alias(
                "n_out_of_range"
            ),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )

    profiles = F.array(
        *(profile_field(name, *bounds) for name, bounds in FIELD_RANGES.items())
    )
    return (
        raw_reports.groupBy("delivery_no")
        .agg(profiles.alias("fields"))
        .select("delivery_no", F.inline("fields"))
    )


def audit_duplicates(raw_reports: DataFrame) -> DataFrame:
    """Return the (vehicle, second) keys that occur more than once. Multiple versions indicate conflicting readings."""
    versions = (
        raw_reports.filter(F.isnotnull("vid") & F.isnotnull("time_s"))
        .groupBy("vid", "time_s", *READING_FIELDS)
        .agg(
            F.count("*").alias("n"),
            F.min("received_s").alias("first_s"),
            F.max("received_s").alias("last_s"),
        )
    )
    key_stats = versions.groupBy("vid", "time_s").agg(
        F.sum("n").alias("n_rows"),
        F.count("*").alias("n_versions"),
        F.min("first_s").alias("first_received_s"),
        F.max("last_s").alias("last_received_s"),
    )
    return key_stats.filter(F.col("n_rows") > 1)


def find_feed_gaps(reports: DataFrame, longer_than_s: int = 600) -> DataFrame:
    """Return the gaps between consecutive reports on each expressway that exceed ``longer_than_s``."""
    # A qualifying gap cannot fit inside a slot of this length, so only each slot's first and last report are needed.
    slots = reports.groupBy("xway", floor_to("time_s", longer_than_s + 1)).agg(
        F.min("time_s").alias("to_s"), F.max("time_s").alias("last_s")
    )
    prev_report_s = F.lag("last_s").over(Window.partitionBy("xway").orderBy("to_s"))
    gaps = slots.select("xway", prev_report_s.alias("from_s"), "to_s")
    long_gaps = gaps.filter(
        to_wide_decimal("to_s") - to_wide_decimal("from_s") > longer_than_s
    )
    return long_gaps.withColumn("silent_s", F.try_subtract("to_s", "from_s"))


def estimate_missing_reports(
    reports: DataFrame, max_gap_s: int = FIVE_MINUTES
) -> DataFrame:
    """Estimate the number of missing reports per expressway and hour from the expected reporting interval.

    Only steps that are plausible for one vehicle on one carriageway count, so breaks between trips and ids shared
    by several vehicles are not mistaken for data loss. Each step is assigned to the hour of its later report.
    """
    gap_s = F.col("gap_s")
    n_intervals = int_div(gap_s + REPORT_INTERVAL_S // 2, F.lit(REPORT_INTERVAL_S))
    steps = build_track_steps(build_track_points(reports), max_gap_s).filter(
        (F.col("xway") == F.col("prev_xway"))
        & (F.col("dir") == F.col("prev_dir"))
        & (F.col("prev_lane") != EXIT_LANE)
        & ~in_entry_lane()
        & ~is_implausible_distance(subtract_as_long("seg", "prev_seg"), gap_s)
        & (n_intervals > 0)
    )
    return steps.groupBy("xway", floor_to("time_s", HOUR).alias("hour_start")).agg(
        F.sum(n_intervals).alias("n_expected"),
        F.sum(n_intervals - 1).alias("n_lost"),
        (F.sum(n_intervals - 1) / F.sum(n_intervals)).alias("loss_rate"),
    )


def count_late_drops(
    reports: DataFrame, allowances_s: Sequence[int] = (0, 60, 600, 3600, 21600)
) -> DataFrame:
    """Count the reports that a stream with hourly windows would drop, per hour and allowed lateness.

    A report is dropped if one received earlier has already advanced the watermark past its window.
    """
    arrivals = reports.groupBy(
        "received_s", slot_number("time_s", HOUR).alias("hour")
    ).agg(F.count("*").alias("count"), F.max("time_s").alias("newest_s"))
    with_max_event_time = with_preceding_aggregates(
        materialize(arrivals), [], "received_s", maxima={"newest_seen_s": "newest_s"}
    )
    lateness_s = to_wide_decimal("newest_seen_s") - (to_wide_decimal("hour") + 1) * HOUR
    drop_stats = (
        F.struct(
            F.lit(allowance_s).alias("allowance_s"),
            F.sum("count").alias("n_reports"),
            F.sum(F.when(lateness_s >= allowance_s, F.col("count")).otherwise(0)).alias(
                "n_lost"
            ),
        )
        for allowance_s in allowances_s
    )
    hourly_stats = with_max_event_time.groupBy("hour").agg(
        F.array(*drop_stats).alias("outcomes")
    )
    return hourly_stats.select(
        slot_start("hour", HOUR).alias("hour_start"), F.inline("outcomes")
    )


def find_dropped_reports(
    reports: DataFrame,
    report_definitions: Mapping[str, Report],
    allowed_lateness_s: int = 0,
) -> DataFrame:
    """Return the rows that each streaming report drops, which account for all differences from its batch job.

    Each row is tagged with the ``report_name``. A row is dropped if an earlier delivery has closed its window, or
    if its event time is negative.
    """
    time_s = F.col("time_s")

    def build_window_struct(name: str, report: Report) -> Column:
        window = F.struct(
            F.lit(name).alias("report_name"), F.lit(report.window_s).alias("window_s")
        )
        return F.when(report.selection, window)

    windows = F.array_compact(
        F.array(
            *(
                build_window_struct(name, report)
                for name, report in report_definitions.items()
            )
        )
    )
    selected = materialize(reports.select("*", F.inline(windows)))
    preceding_window = (
        Window.partitionBy("report_name")
        .orderBy("delivery_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    deliveries = selected.filter(time_s >= 0).groupBy("report_name", "delivery_no")
    watermarks = deliveries.agg(
        (F.max(F.max(time_s)).over(preceding_window) - allowed_lateness_s).alias(
            "watermark_s"
        )
    )
    with_watermarks = join_lookup(
        selected, watermarks, ["report_name", "delivery_no"], "left", salt_by="time_s"
    )
    is_dropped = (time_s < 0) | is_late(F.col("window_s"), F.col("watermark_s"))
    return with_watermarks.filter(is_dropped).select("report_name", *reports.columns)


def measure_disorder(reports: DataFrame) -> DataFrame:
    """Measure how far reports lag behind the maximum event time received before them, per expressway and delivery.

    Metrics that overflow a BIGINT are null.
    """
    arrivals = reports.groupBy("xway", "received_s", "time_s", "delivery_no").count()
    with_max_event_time = with_preceding_aggregates(
        arrivals,
        ["xway"],
        "received_s",
        maxima={"newest_seen_s": "time_s"},
        block_s=FIVE_MINUTES,
    )
    is_out_of_order = F.col("time_s") < F.col("newest_seen_s")
    lag_s = F.when(
        is_out_of_order, to_wide_decimal("newest_seen_s") - to_wide_decimal("time_s")
    )
    return with_max_event_time.groupBy("xway", "delivery_no").agg(
        F.sum("count").alias("n_reports"),
        F.sum(F.when(is_out_of_order, F.col("count")).otherwise(0)).alias(
            "n_out_of_order"
        ),
        F.zeroifnull(F.max(lag_s)).try_cast("bigint").alias("max_lag_s"),
        F.zeroifnull(F.sum(lag_s * F.col("count")))
        .try_cast("bigint")
        .alias("total_lag_s"),
    )


def delay_percentiles(
    reports: DataFrame, permilles: Sequence[int] = (500, 900, 970, 990, 999)
) -> DataFrame:
    """Compute percentiles of the delay between event time and arrival time, per expressway.

    Delays are whole seconds and mostly small, so a histogram is both exact and smaller than a quantile sketch.
    It is also aggregated in parallel, whereas a single task would have to merge each expressway's sketches.
    """
    delays = reports.withColumn(
        "delay_s", to_wide_decimal("received_s") - to_wide_decimal("time_s")
    )
    percentile_cols = {f"p{permille}": permille for permille in permilles}
    unpivot_expr = F.explode(
        F.map_from_arrays(
            F.lit(list(percentile_cols.values())), F.array(*percentile_cols)
        )
    ).alias("permille", "delay_s")
    percentiles = compute_exact_percentiles(
        delays, ["xway"], "delay_s", percentile_cols
    ).select("*", unpivot_expr)
    delay_s = F.col("delay_s").try_cast("bigint")
    return percentiles.select(
        "xway", "permille", F.col("n_values").alias("n_reports"), delay_s
    )
