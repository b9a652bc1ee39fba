"""Vehicle tracks: time-ordered reports per vehicle ID, and the steps between consecutive reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions.arithmetic import subtract_as_long, slot_number
from milepost.operators.cells import direction_sign
from milepost.operators.partitions import estimate_partition_count
from milepost.schema import HOUR, READING_FIELDS, MAX_FEET_PER_SECOND


def build_track_points(reports: DataFrame, n_reports: int | None = None) -> DataFrame:
    """Deduplicate reports by vehicle ID and second, keeping the one that sorts first by ``READING_FIELDS``.

    This also limits skew from an ID shared by many vehicles, since each ID is left with at most 3,600
    points per hour. All downstream operators sort tracks one hour at a time.
    The reports are counted to size the shuffle, unless ``n_reports`` provides an estimate.
    """
    # Repartition first: duplicates are rare, so map-side aggregation would sort every input split for little gain.
    repartitioned = reports.repartition(
        estimate_partition_count(reports, n_rows=n_reports), "vid", "time_s"
    )
    deduplicated = repartitioned.groupBy("vid", "time_s").agg(
        F.min(F.struct(*READING_FIELDS)).alias("reading")
    )
    return deduplicated.select("vid", "time_s", "reading.*")


def build_track_steps(points: DataFrame, max_gap_s: int) -> DataFrame:
    """Return the track points that have a previous point within ``max_gap_s``; see :func:`with_previous_point`."""
    return with_previous_point(points, max_gap_s).dropna(subset="gap_s")


def with_previous_point(
    points: DataFrame, max_gap_s: int, n_tasks: int | None = None
) -> DataFrame:
    """Add ``gap_s`` and the previous point's ``prev_<field>`` columns, all null unless it is within ``max_gap_s``.

    Points at the end of each time block are replicated into the next, so that blocks can be sorted independently.
    Blocks are shuffled into ``n_tasks`` partitions, which defaults to the session's shuffle setting.
    """
    block_s = max(HOUR, max_gap_s)
    source_block = slot_number("time_s", block_s)
    in_overlap = F.pmod("time_s", block_s) >= block_s - max_gap_s
    blocks = F.when(in_overlap, F.array(source_block, source_block + 1)).otherwise(
        F.array(source_block)
    )
    window = Window.partitionBy("vid", "block").orderBy("time_s")
    lag_cols = {
        f"prev_{name}": F.lag(name).over(window) for name in ("time_s", *READING_FIELDS)
    }
    with_blocks = points.withColumn("block", F.explode(blocks))
    steps = (
        with_blocks.repartition(n_tasks, "vid", "block") if n_tasks else with_blocks
    ).withColumns(lag_cols)
    gap_s = F.try_subtract("time_s", "prev_time_s")
    step_cols = {"gap_s": gap_s} | {name: F.col(name) for name in lag_cols}
    unique_steps = steps.filter(F.col("block") == source_block).drop("block")
    return unique_steps.withColumns(
        {name: F.when(gap_s <= max_gap_s, value) for name, value in step_cols.items()}
    )


def forward_distance_ft() -> Column:
    """Return a step's signed distance in feet along the direction of travel."""
    return direction_sign() * subtract_as_long("pos", "prev_pos")


def is_plausible_step() -> Column:
    """Check whether one vehicle could have made the step: same carriageway, not backward, and at a feasible speed."""
    same_carriageway = (F.col("xway") == F.col("prev_xway")) & (
        F.col("dir") == F.col("prev_dir")
    )
    return same_carriageway & forward_distance_ft().between(
        0, MAX_FEET_PER_SECOND * F.col("gap_s")
    )
