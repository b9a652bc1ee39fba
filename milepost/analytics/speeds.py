"""Network-wide speed analytics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions.arithmetic import int_div, slot_start, truncated_mean
from milepost.functions.predicates import in_travel_lane, on_stretch
from milepost.operators.aggregates import hourly_speeds
from milepost.operators.cells import SEGMENT_KEYS, aggregate_travel_cells
from milepost.operators.percentiles import compute_exact_percentiles
from milepost.operators.windows import group_by_window
from milepost.schema import FIVE_MINUTES, HOUR, QUARTER_HOUR

# Speeds have a lower bound because even queued traffic moves. Segments without reports default to free flow.
CRAWL_SPD = 5
UNOBSERVED_SPD = 60

# A fitted coefficient smaller than this is floating-point noise.
EPSILON = 1e-9


def rank_fastest(reports: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` fastest vehicles per hour, segment and expressway, breaking ties by lowest id.

    Spark keeps only the top rows of each group before the shuffle, so large groups do not cause skew.
    """
    rank_window = Window.partitionBy("hour_start", "seg", "xway").orderBy(
        F.desc("avg_spd"), "vid"
    )
    ranked = hourly_speeds(reports, by=["seg"]).withColumn(
        "place", F.row_number().over(rank_window)
    )
    return ranked.filter(F.col("place") <= top_n).select(
        "hour_start", "seg", "xway", "place", "vid", "avg_spd"
    )


def speed_percentiles(
    reports: DataFrame, percentiles: Sequence[int] = (50, 85, 95)
) -> DataFrame:
    """Compute exact speed percentiles per segment, for setting speed limits.

    Each vehicle contributes one average per hour: slow vehicles report more often per mile, and would
    otherwise bias the percentiles downward.
    """
    vehicle_hours = group_by_window(
        reports.filter(in_travel_lane()), HOUR, *SEGMENT_KEYS, "vid"
    )
    observations = vehicle_hours.agg(truncated_mean("spd").alias("avg_spd"))
    percentile_cols = {f"p{percent}_spd": 10 * percent for percent in percentiles}
    segments = compute_exact_percentiles(
        observations, SEGMENT_KEYS, "avg_spd", percentile_cols
    )
    return segments.select(
        *SEGMENT_KEYS, F.col("n_values").alias("n_observations"), *percentile_cols
    )


def fit_speed_density(reports: DataFrame, min_cells: int = 10) -> DataFrame:
    """Fit a least-squares regression of five-minute mean speed on report count for each segment."""

    def zero_if_negligible(coefficient: Column) -> Column:
        return F.when(F.abs(coefficient) < EPSILON, 0.0).otherwise(coefficient)

    fits = (
        aggregate_travel_cells(reports, FIVE_MINUTES)
        .groupBy(*SEGMENT_KEYS)
        .agg(
            F.count("*").alias("n_cells"),
            zero_if_negligible(F.regr_intercept("mean_spd", "n_reports")).alias(
                "free_spd"
            ),
            zero_if_negligible(F.regr_slope("mean_spd", "n_reports")).alias("slope"),
            (F.min("n_reports") < F.max("n_reports")).alias("density_varies"),
        )
    )
    return fits.filter(F.col("density_varies") & (F.col("n_cells") >= min_cells)).drop(
        "density_varies"
    )


def time_corridor(
    reports: DataFrame, start_seg: int, end_seg: int, slot_s: int = QUARTER_HOUR
) -> DataFrame:
    """Estimate the eastbound travel time through a corridor, departing at the start of each slot with traffic.

    Each segment uses its speed at the time the journey reaches it, rather than at departure.
    """
    if end_seg < start_seg:
        raise ValueError(
            f"an eastbound corridor cannot run from segment {start_seg} to {end_seg}"
        )
    cells = aggregate_travel_cells(
        reports.filter(on_stretch(start_seg, end_seg)), slot_s
    )
    seg_speeds = F.map_from_entries(
        F.collect_list(F.struct("seg", F.greatest("avg_spd", F.lit(CRAWL_SPD))))
    )
    slots = cells.groupBy("xway", "slot").agg(seg_speeds.alias("speeds"))

    # Bound each departure's lookahead window by the maximum possible travel time.
    max_travel_s = (end_seg - start_seg + 1) * (HOUR // CRAWL_SPD)
    lookahead_window = (
        Window.partitionBy("xway")
        .orderBy("slot")
        .rangeBetween(0, max_travel_s // slot_s)
    )
    slot_speeds = F.map_from_entries(
        F.collect_list(F.struct("slot", "speeds")).over(lookahead_window)
    )
    departures = slots.withColumn("speeds", slot_speeds)

    def add_segment(acc: Column, seg: Column) -> Column:
        entry_slot = F.col("slot") + int_div(acc.travel_s, F.lit(slot_s))
        observed_spd = F.col("speeds")[entry_slot][seg]
        crossing_s = F.ceil(HOUR / F.coalesce(observed_spd, F.lit(UNOBSERVED_SPD)))
        return _journey_struct(
            acc.travel_s + crossing_s,
            acc.n_unobserved + observed_spd.isNull().cast("int"),
        )

    corridor = F.sequence(F.lit(start_seg), F.lit(end_seg))
    journeys = departures.withColumn(
        "journey",
        F.aggregate(corridor, _journey_struct(F.lit(0), F.lit(0)), add_segment),
    )
    return journeys.select(
        "xway", slot_start("slot", slot_s).alias("depart_s"), "journey.*"
    )


def _journey_struct(travel_s: Column, n_unobserved: Column) -> Column:
    return F.struct(
        travel_s.cast("long").alias("travel_s"), n_unobserved.alias("n_unobserved")
    )
