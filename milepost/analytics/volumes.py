"""Traffic volume and speed by carriageway and hour."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions.arithmetic import (
    floor_to,
    int_div,
    truncated_mean,
    to_wide_decimal,
)
from milepost.functions.predicates import in_exit_lane, in_travel_lane
from milepost.operators.cells import CARRIAGEWAY_KEYS
from milepost.schema import DAY, HOUR, TRAVEL_LANES

# 2**14 registers: a sketch takes at most 16 KiB, and its standard error is below 1%.
SKETCH_PRECISION = 14


def _with_hour(reports: DataFrame) -> DataFrame:
    return reports.withColumn("hour_start", floor_to("time_s", HOUR))


def rollup_traffic(reports: DataFrame) -> DataFrame:
    """Aggregate reports, vehicles, exits and speed per carriageway and hour, with subtotals up to network level."""
    # The rollup expands each row to four grains, so pre-aggregate the reports to vehicle-hours.
    vehicle_hours = (
        _with_hour(reports)
        .groupBy(*CARRIAGEWAY_KEYS, "hour_start", "vid")
        .agg(
            F.count("*").alias("n"),
            F.count_if(in_exit_lane()).alias("n_exit"),
            F.sum("spd").alias("spd_sum"),
        )
    )
    grain = (
        F.when(F.grouping("xway") == 1, "network")
        .when(F.grouping("dir") == 1, "xway")
        .when(F.grouping("hour_start") == 1, "dir")
        .otherwise("hour")
    )
    metrics = {
        "n_reports": F.sum("n"),
        "n_vehicles": F.count_distinct("vid"),
        "n_exit_reports": F.sum("n_exit"),
        "avg_spd": int_div(F.sum("spd_sum"), F.sum("n")),
    }
    totals = vehicle_hours.rollup(*CARRIAGEWAY_KEYS, "hour_start").agg(
        grain.alias("grain"), *(metric.alias(name) for name, metric in metrics.items())
    )
    return totals.select("grain", *CARRIAGEWAY_KEYS, "hour_start", *metrics)


def compare_lanes(reports: DataFrame) -> DataFrame:
    """Pivot report count and average speed by travel lane, per carriageway and hour."""
    lane_spd = {
        lane: F.when(F.col("lane") == lane, F.col("spd")) for lane in TRAVEL_LANES
    }
    return (
        _with_hour(reports.filter(in_travel_lane()))
        .groupBy(*CARRIAGEWAY_KEYS, "hour_start")
        .agg(
            *(F.count(spd).alias(f"n_lane{lane}") for lane, spd in lane_spd.items()),
            *(
                truncated_mean(spd).alias(f"spd_lane{lane}")
                for lane, spd in lane_spd.items()
            ),
        )
    )


def compare_days(reports: DataFrame) -> DataFrame:
    """Compare each carriageway's hourly vehicle count and average speed with the same hour of the previous day."""
    hourly_stats = (
        _with_hour(reports)
        .groupBy(*CARRIAGEWAY_KEYS, "hour_start")
        .agg(
            F.count_distinct("vid").alias("n_vehicles"),
            truncated_mean("spd").alias("avg_spd"),
        )
    )
    same_hour_window = Window.partitionBy(
        *CARRIAGEWAY_KEYS, F.pmod("hour_start", DAY)
    ).orderBy(to_wide_decimal("hour_start"))
    prior_day = F.first(F.struct("n_vehicles", "avg_spd")).over(
        same_hour_window.rangeBetween(-DAY, -DAY)
    )
    return hourly_stats.withColumn(
        "prior", F.when(F.isnotnull("hour_start"), prior_day)
    ).select(
        *hourly_stats.columns,
        F.col("prior.n_vehicles").alias("prior_vehicles"),
        F.col("prior.avg_spd").alias("prior_spd"),
        (F.col("n_vehicles") / F.col("prior.n_vehicles")).alias("volume_ratio"),
    )


def sketch_vehicles(reports: DataFrame) -> DataFrame:
    """Compute the report count and a HyperLogLog ``sketch`` of vehicle ids per expressway and hour."""
    return (
        _with_hour(reports)
        .groupBy("xway", "hour_start")
        .agg(
            F.count("*").alias("n_reports"),
            F.hll_sketch_agg("vid", SKETCH_PRECISION).alias("sketch"),
        )
    )


def estimate_vehicles(sketches: DataFrame, span_s: int) -> DataFrame:
    """Estimate distinct vehicles per expressway and span of whole hours by merging the hourly sketches."""
    if span_s < 1 or span_s % HOUR:
        raise ValueError(
            f"a span is a whole number of hours, which {span_s} seconds are not"
        )
    spans = sketches.groupBy(
        "xway",
        F.lit(span_s).alias("span_s"),
        floor_to("hour_start", span_s).alias("span_start"),
    )
    return spans.agg(
        F.sum("n_reports").alias("n_reports"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_vehicles"),
    )
