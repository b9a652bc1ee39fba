"""Congestion analytics: slow periods per segment, bottleneck ranking and traffic jam clustering."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions.arithmetic import slot_start
from milepost.functions.predicates import has_known_direction
from milepost.operators.cells import (
    CARRIAGEWAY_KEYS,
    SEGMENT_KEYS,
    direction_sign,
    aggregate_travel_cells,
)
from milepost.operators.components import with_components, with_node_ids
from milepost.operators.runs import find_runs
from milepost.schema import FIVE_MINUTES

# A cell is slow when its mean speed is below this threshold.
SLOW_SPD = 40


def find_congestion(
    reports: DataFrame, slow_spd: int = SLOW_SPD, slot_s: int = FIVE_MINUTES
) -> DataFrame:
    """Return each contiguous period in which a segment was slow. A slot with no reports also ends a period."""
    start_s = slot_start("start_slot", slot_s).alias("start_s")
    end_s = slot_start("end_slot", slot_s).alias("end_s")
    return _find_slow_periods(reports, slow_spd, slot_s).select(
        *SEGMENT_KEYS, start_s, end_s, "n_reports", "worst_spd"
    )


def _find_slow_periods(reports: DataFrame, slow_spd: int, slot_s: int) -> DataFrame:
    """Return each segment's slow periods, from ``start_slot`` (inclusive) to ``end_slot`` (exclusive)."""
    runs = find_runs(
        aggregate_travel_cells(reports, slot_s).filter(F.col("mean_spd") < slow_spd),
        SEGMENT_KEYS,
        time="slot",
        max_gap_s=1,
        measures={
            "n_reports": (F.sum, F.col("n_reports")),
            "worst_spd": (F.min, F.col("avg_spd")),
        },
    )
    start_slot = F.col("first.slot").alias("start_slot")
    end_slot = (F.col("last.slot") + 1).alias("end_slot")
    return runs.select(*SEGMENT_KEYS, start_slot, end_slot, "n_reports", "worst_spd")


def rank_bottlenecks(
    reports: DataFrame, slow_spd: int = SLOW_SPD, slot_s: int = FIVE_MINUTES
) -> DataFrame:
    """Rank segments by how often they were the head of a queue: slow while the next segment downstream was flowing."""
    downstream_window = Window.partitionBy(*CARRIAGEWAY_KEYS, "slot").orderBy(
        F.col("seg") * direction_sign()
    )
    cells = (
        aggregate_travel_cells(reports.filter(has_known_direction()), slot_s)
        .withColumn("is_slow", F.col("mean_spd") < slow_spd)
        .withColumn(
            "is_slow_ahead",
            F.first("is_slow").over(downstream_window.rangeBetween(1, 1)),
        )
    )
    slow_segments = cells.filter("is_slow").groupBy(*SEGMENT_KEYS)
    counts = slow_segments.agg(
        F.count("*").alias("n_slow_slots"),
        F.count_if(~F.col("is_slow_ahead")).alias("n_head_slots"),
    )
    rank_window = Window.partitionBy("xway").orderBy(F.desc("n_head_slots"))
    return counts.filter(F.col("n_head_slots") > 0).withColumn(
        "xway_rank", F.rank().over(rank_window)
    )


def cluster_jams(
    reports: DataFrame, slow_spd: int = SLOW_SPD, slot_s: int = FIVE_MINUTES
) -> DataFrame:
    """Cluster each carriageway's slow cells into jams by adjacency in space and time, including diagonals.

    The graph nodes are per-segment slow periods, so connected components only needs edges between adjacent segments.
    """
    periods = with_node_ids(_find_slow_periods(reports, slow_spd, slot_s))

    # Periods on neighbouring segments are adjacent if and only if one starts during or immediately after the other.
    seg = F.col("seg").cast("long")
    neighbour_starts = periods.select(
        *CARRIAGEWAY_KEYS,
        F.explode(F.array(seg - 1, seg + 1)).alias("seg"),
        F.col("start_slot").alias("slot"),
        F.col("node").alias("neighbour"),
    )
    period_slots = periods.withColumn(
        "slot", F.explode(F.sequence("start_slot", "end_slot"))
    )
    edges = period_slots.join(neighbour_starts, [*SEGMENT_KEYS, "slot"]).hint(
        "rebalance", *CARRIAGEWAY_KEYS
    )

    jams = (
        with_components(periods, edges.select("node", "neighbour"))
        .groupBy(*CARRIAGEWAY_KEYS, "component")
        .agg(
            slot_start(F.min("start_slot"), slot_s).alias("start_s"),
            F.min(F.struct("start_slot", "seg"))["seg"].alias("first_seg"),
            slot_start(F.max("end_slot"), slot_s).alias("end_s"),
            F.min("seg").alias("min_seg"),
            F.max("seg").alias("max_seg"),
            F.sum(F.col("end_slot") - F.col("start_slot")).alias("n_cells"),
            F.sum("n_reports").alias("n_reports"),
        )
    )
    return jams.drop("component")
