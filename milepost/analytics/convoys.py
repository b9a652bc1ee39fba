"""Convoy detection: find vehicles that travel close together across multiple segments."""

from dataclasses import dataclass
from itertools import product, starmap

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions.arithmetic import floor_to
from milepost.operators.cells import SEGMENT_KEYS
from milepost.operators.components import with_components
from milepost.operators.joins import join_lookup
from milepost.session import SHUFFLE_PARTITIONS
from milepost.sources.scratch import materialize

# Hot cells are spread across tasks in tiles (salt buckets) of roughly this many reports.
REPORTS_PER_TILE = 100


@dataclass(frozen=True)
class ConvoyRule:
    """Thresholds for a meeting (a proximity match of two moving vehicles) and a link (meetings on enough segments)."""

    min_spd: int = 40
    max_apart_s: int = 2
    max_apart_ft: int = 300
    min_segments: int = 5

    def grid_cell(self, offset_s: int = 0, offset_ft: int = 0) -> Column:
        """Return the hash of the grid cell containing a report, after applying the time and position offsets.

        Cells are several times larger than the search radius, so most reports only need to probe their own cell.
        """
        return F.xxhash64(
            *SEGMENT_KEYS,
            floor_to(F.try_add("time_s", F.lit(offset_s)), 8 * self.max_apart_s + 1),
            floor_to(F.col("pos") + offset_ft, 8 * self.max_apart_ft + 1),
        )

    def cells_in_reach(self) -> Column:
        """Return the grid cells, at most four, that cover a report's search radius."""
        corner_offsets = product(
            (-self.max_apart_s, self.max_apart_s),
            (-self.max_apart_ft, self.max_apart_ft),
        )
        return F.array_distinct(F.array(*starmap(self.grid_cell, corner_offsets)))


def find_convoys(
    reports: DataFrame, rule: ConvoyRule = ConvoyRule(), crowd_size: int = 200
) -> DataFrame:
    """Return each linked vehicle with its group (connected component), the group size and its number of direct links.

    A group is identified by its lowest vehicle id. ``crowd_size`` only affects performance; see :func:`find_links`.
    """
    links = materialize(find_links(reports, rule, crowd_size))
    endpoints = links.select(F.explode(F.array("vid", "other_vid")).alias("node"))
    members = materialize(
        with_components(
            endpoints.groupBy("node").agg(F.count("*").alias("n_links")), links
        )
    )
    group_sizes = members.groupBy("component").agg(F.count("*").alias("group_size"))
    return join_lookup(members, group_sizes, ["component"], salt_by="node").select(
        F.col("node").alias("vid"),
        F.col("component").alias("group_vid"),
        "group_size",
        "n_links",
    )


def find_links(reports: DataFrame, rule: ConvoyRule, crowd_size: int) -> DataFrame:
    """Return the linked vehicle pairs, with ``vid`` less than ``other_vid``.

    Each report is compared only with reports in the spatiotemporal grid cells within its search radius. Cells with
    more than ``crowd_size`` reports are hot cells, and use a skew-aware join that avoids comparing all pairs.
    """
    moving_reports = reports.filter(F.col("spd") >= rule.min_spd).select(
        "vid", *SEGMENT_KEYS, "time_s", F.col("pos").cast("long")
    )
    cell_sizes = moving_reports.groupBy(rule.grid_cell().alias("cell")).agg(
        F.count("*").alias("n_in_cell")
    )
    hot_cells = materialize(cell_sizes.filter(F.col("n_in_cell") > crowd_size))
    points = moving_reports.distinct()

    if hot_cells.isEmpty():
        meetings = _meetings(*_assign_grid_cells(points, points, rule), rule)
    else:
        meetings = _skew_aware_meetings(points, hot_cells, rule)
    pairs = meetings.groupBy("vid", "other_vid").agg(
        F.count_distinct("seg").alias("n_segments")
    )
    return pairs.filter(F.col("n_segments") >= rule.min_segments).select(
        "vid", "other_vid"
    )


def _skew_aware_meetings(
    points: DataFrame, hot_cells: DataFrame, rule: ConvoyRule
) -> DataFrame:
    """Return all meetings of pairs that could be linked, pruning most other pairs with prefix filtering.

    A link requires ``min_segments`` segments, so candidate generation can skip ``min_segments - 1`` segments per
    vehicle without missing a link. Reports on each vehicle's most expensive segments are deferred, then joined
    against either that vehicle's candidates or the report's grid cell, whichever is smaller.
    """
    points = materialize(points)
    hot_cell_rows = join_lookup(
        points.withColumn("cell", rule.grid_cell()), hot_cells, ["cell"], salt_by="vid"
    )
    cost_window = Window.partitionBy("vid").orderBy(F.desc("cost"), "seg")
    segment_costs = hot_cell_rows.groupBy("vid", "seg").agg(
        F.sum("n_in_cell").alias("cost")
    )
    costliest_segments = segment_costs.withColumn(
        "rank", F.row_number().over(cost_window)
    ).filter(F.col("rank") < rule.min_segments)
    deferred = join_lookup(
        hot_cell_rows,
        costliest_segments.select("vid", "seg"),
        ["vid", "seg"],
        salt_by="time_s",
    )

    initial_meetings = materialize(
        _tiled_meetings(
            points.join(deferred, points.columns, "left_anti"), points, hot_cells, rule
        )
    )
    candidate_pairs = initial_meetings.select("vid", "other_vid").distinct()
    candidate_counts = candidate_pairs.groupBy("vid").agg(F.count("*").alias("n_met"))
    deferred = join_lookup(deferred, candidate_counts, ["vid"], salt_by="time_s")
    has_fewer_candidates = F.col("n_met") <= F.col("n_in_cell")
    candidate_probes = join_lookup(
        deferred.filter(has_fewer_candidates),
        candidate_pairs,
        ["vid"],
        salt_by="time_s",
    )
    cell_probes = deferred.filter(~has_fewer_candidates)
    hot_cell_rows = _meetings(
        *_assign_grid_cells(candidate_probes, points, rule), rule, "other_vid"
    )
    return initial_meetings.union(hot_cell_rows).union(
        _tiled_meetings(cell_probes, points, hot_cells, rule)
    )


def _tiled_meetings(
    seekers: DataFrame, points: DataFrame, hot_cells: DataFrame, rule: ConvoyRule
) -> DataFrame:
    """Run :func:`_meetings` as a salted join: split hot cells into tiles and replicate ``seekers`` to each tile."""
    tile_counts = hot_cells.select(
        "cell", F.ceil(F.col("n_in_cell") / REPORTS_PER_TILE).alias("n_tiles")
    )
    seekers, others = (
        join_lookup(side, tile_counts, ["cell"], "left", salt_by=vid_col).fillna(
            {"n_tiles": 1}
        )
        for side, vid_col in zip(
            _assign_grid_cells(seekers, points, rule), ("vid", "other_vid"), strict=True
        )
    )
    seekers = seekers.withColumn(
        "tile", F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1))
    )
    others = others.withColumn(
        "tile", F.pmod(F.xxhash64("other_vid", "other_s", "other_pos"), "n_tiles")
    )
    # This join has a small input but a high fan-out. A fixed partition count stops AQE coalescing it into one task.
    n_partitions = int(points.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    seekers, others = (
        side.repartition(n_partitions, "cell", *SEGMENT_KEYS, "tile")
        for side in (seekers, others)
    )
    return _meetings(seekers, others, rule, "tile")


def _assign_grid_cells(
    seekers: DataFrame, points: DataFrame, rule: ConvoyRule
) -> tuple[DataFrame, DataFrame]:
    """Add the ``cell`` join key: every cell in range for ``seekers``, and only the containing cell for ``points``."""
    others = points.withColumn("cell", rule.grid_cell()).withColumnsRenamed(
        {"vid": "other_vid", "time_s": "other_s", "pos": "other_pos"}
    )
    return seekers.withColumn("cell", F.explode(rule.cells_in_reach())), others


def _meetings(
    seekers: DataFrame, others: DataFrame, rule: ConvoyRule, *also_equal: str
) -> DataFrame:
    """Join ``seekers`` to the ``others`` in range with a higher id, returning ``vid``, ``other_vid`` and ``seg``."""
    is_meeting = (
        (F.col("vid") < F.col("other_vid"))
        & F.try_subtract("time_s", "other_s").between(
            -rule.max_apart_s, rule.max_apart_s
        )
        & (F.abs(F.col("pos") - F.col("other_pos")) <= rule.max_apart_ft)
    )
    return (
        seekers.join(others, ["cell", *SEGMENT_KEYS, *also_equal])
        .filter(is_meeting)
        .select("vid", "other_vid", "seg")
    )
