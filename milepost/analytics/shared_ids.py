"""Split the reports of a shared vehicle id into one track per physical vehicle.

Dead reckoning predicts, from each report, the vehicle's position at its next report. The report closest
to that forecast is its successor, and a chain of successors forms a track: one vehicle on one trip.
Forecasts and reports are sorted together by position within each second, and only adjacent rows are
compared. The cost therefore scales with the number of reports, however many vehicles use the id at once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.analytics.vehicles import find_cloned_ids
from milepost.functions.arithmetic import (
    subtract_as_long,
    floor_to,
    slot_number,
    truncated_mean,
)
from milepost.functions.predicates import has_plausible_speed, is_implausible_distance
from milepost.operators.cells import direction_sign
from milepost.operators.components import with_components, with_node_ids
from milepost.operators.joins import join_lookup
from milepost.operators.partitions import estimate_partition_count
from milepost.schema import (
    ENTRY_LANE,
    EXIT_LANE,
    FEET_PER_MILE,
    HOUR,
    MAX_REPORT_GAP_S,
    N_SEGMENTS,
    QUARTER_HOUR,
    READING_FIELDS,
    REPORT_FIELDS,
    REPORT_INTERVAL_S,
)
from milepost.sources.scratch import materialize

FEET_PER_SECOND_AT_1_MPH = FEET_PER_MILE / HOUR

# Maximum deviation of a transponder from its reporting interval.
JITTER_S = 2
# Maximum difference between a successor's implied speed and the reported speed, e.g. after braking for an exit.
MAX_SPEED_ERROR_MPH = 75
# A successor on another expressway must fit much better, since any vehicle at that milepost could be a false match.
TRANSFER_PENALTY_MPH = 60
# Fallback for implausible reported speeds.
TYPICAL_SPD = 55
# Partition keys within which forecasts and reports are sorted by position.
MATCH_KEYS = ("time_s", "vid", "road", "dir")


def find_shared_ids(reports: DataFrame, min_anomalies: int = 3) -> DataFrame:
    """Return the ids with at least ``min_anomalies`` anomalies that a single vehicle could not produce.

    An anomaly is a position jump in the id's track, or a reporting interval in which the id appears on two
    carriageways or at positions too far apart. The interval check detects vehicles that drive in parallel on
    different expressways or always report in the same second. One bad value can cause two false anomalies.

    Full tracks are built only for ids for which the interval check is inconclusive.
    """
    is_confirmed = F.col("n_impossible") >= min_anomalies
    may_jump = F.col("max_jumps") >= min_anomalies
    candidates = materialize(_screen_ids(reports).filter(is_confirmed | may_jump))
    unconfirmed = join_lookup(
        reports,
        candidates.filter(~is_confirmed).select("vid"),
        ["vid"],
        "left_semi",
        salt_by="time_s",
    )
    return (
        candidates.filter(is_confirmed)
        .select("vid")
        .union(find_cloned_ids(unconfirmed, min_anomalies).select("vid"))
    )


def split_shared_ids(reports: DataFrame) -> DataFrame:
    """Deduplicate the reports of all shared ids and assign each to a track; see :func:`split_tracks`."""
    return split_tracks(
        join_lookup(
            reports, find_shared_ids(reports), ["vid"], "left_semi", salt_by="time_s"
        )
    )


def split_tracks(reports: DataFrame) -> DataFrame:
    """Assign each distinct report to a track, and add the track's report count and average speed.

    A track is keyed by ``vid``, ``track_start_s`` and ``track_no``, which distinguishes tracks that
    start in the same second. An unmatched report forms its own track.
    """
    points = with_node_ids(reports.select(*REPORT_FIELDS).distinct())
    # Each point is sorted four times: as a report, as a forecast, and twice as part of a pair.
    n_partitions = estimate_partition_count(points, weight=4)

    # Nearly all successors are on time and on the same expressway. Only unmatched points need the wider search.
    on_time_links = materialize(
        _link_nodes(
            points, points, [REPORT_INTERVAL_S], n_partitions, allow_transfers=False
        )
    )
    gaps_s = [
        gap_s + jitter_s
        for gap_s in range(REPORT_INTERVAL_S, MAX_REPORT_GAP_S + 1, REPORT_INTERVAL_S)
        for jitter_s in range(-JITTER_S, JITTER_S + 1)
    ]
    unmatched_ends = points.join(
        on_time_links.select(F.col("earlier").alias("node")), "node", "left_anti"
    )
    unmatched_starts = points.join(
        on_time_links.select(F.col("later").alias("node")), "node", "left_anti"
    )
    links = on_time_links.union(
        _link_nodes(
            unmatched_ends, unmatched_starts, gaps_s, n_partitions, allow_transfers=True
        )
    )

    labelled = with_components(
        points, links.hint("rebalance", "rhythm").select("earlier", "later")
    )
    tracks = labelled.groupBy("component", "vid").agg(
        F.min(F.struct("time_s", *READING_FIELDS)).alias("first"),
        F.count("*").alias("track_reports"),
        truncated_mean("spd").alias("track_avg_spd"),
    )
    start_window = Window.partitionBy("vid", "first.time_s").orderBy("first")
    numbered = tracks.withColumns(
        {
            "track_start_s": F.col("first.time_s"),
            "track_no": F.row_number().over(start_window),
        }
    )
    return labelled.join(numbered, ["component", "vid"]).select(
        *REPORT_FIELDS, "track_start_s", "track_no", "track_reports", "track_avg_spd"
    )


def _screen_ids(reports: DataFrame) -> DataFrame:
    """Return each id's anomalous interval count (``n_impossible``) and an upper bound on its jumps (``max_jumps``).

    Reporting intervals are compared within each 15-minute block, then across blocks using one summary row per block.
    """

    def boundary_jump_flag(*partition_keys: str) -> Column:
        """Return 1 if any report in a row's first interval is too far from any in the previous row's last, else 0."""
        window = Window.partitionBy(*partition_keys).orderBy("start_s")
        prev_west, prev_east, prev_end_s = (
            F.lag(name).over(window) for name in ("end_west", "end_east", "end_s")
        )
        seg_distance = F.greatest(
            subtract_as_long("start_east", prev_west),
            subtract_as_long(prev_east, "start_west"),
        )
        return F.when(
            is_implausible_distance(
                seg_distance, F.try_subtract("start_s", prev_end_s)
            ),
            1,
        ).otherwise(0)

    valid_seg = F.when(F.col("seg").between(0, N_SEGMENTS - 1), F.col("seg"))
    is_impossible = (
        (F.min("xway") < F.max("xway"))
        | (F.min("dir") < F.max("dir"))
        | is_implausible_distance(
            F.max(valid_seg) - F.min(valid_seg), F.max("time_s") - F.min("time_s")
        )
    )
    may_jump_within_interval = is_implausible_distance(
        subtract_as_long(F.max("seg"), F.min("seg")), F.lit(0)
    )
    block_keys = ["vid", "block"]
    bucketed = reports.withColumn(
        "block", slot_number("time_s", QUARTER_HOUR)
    ).repartition(estimate_partition_count(reports), *block_keys)
    intervals = bucketed.groupBy(
        *block_keys, floor_to("time_s", REPORT_INTERVAL_S)
    ).agg(
        is_impossible.alias("is_impossible"),
        F.when(may_jump_within_interval, F.count("*") - 1)
        .otherwise(0)
        .alias("max_jumps"),
        F.min("time_s").alias("start_s"),
        F.max("time_s").alias("end_s"),
        *(F.min("seg").alias(name) for name in ("start_west", "end_west")),
        *(F.max("seg").alias(name) for name in ("start_east", "end_east")),
    )
    max_jumps = F.sum(F.col("max_jumps") + F.col("jumps_into")).alias("max_jumps")
    blocks = (
        intervals.withColumn("jumps_into", boundary_jump_flag(*block_keys))
        .groupBy(*block_keys)
        .agg(
            F.count_if("is_impossible").alias("n_impossible"),
            max_jumps,
            F.min("start_s").alias("start_s"),
            F.max("end_s").alias("end_s"),
            *(
                F.min_by(name, "start_s").alias(name)
                for name in ("start_west", "start_east")
            ),
            *(F.max_by(name, "end_s").alias(name) for name in ("end_west", "end_east")),
        )
    )
    blocks_by_id = blocks.withColumn("jumps_into", boundary_jump_flag("vid")).groupBy(
        "vid"
    )
    return blocks_by_id.agg(F.sum("n_impossible").alias("n_impossible"), max_jumps)


def _link_nodes(
    ends: DataFrame,
    starts: DataFrame,
    gaps_s: Sequence[int],
    n_partitions: int,
    *,
    allow_transfers: bool,
) -> DataFrame:
    """Match ``earlier`` nodes from ``ends`` to ``later`` nodes from ``starts``, using each at most once.

    A vehicle's links within an hour share a ``rhythm`` value, which serves as a partition key to co-locate them.
    """
    spd = F.when(has_plausible_speed(), F.col("spd")).otherwise(TYPICAL_SPD)
    forecasts = ends.withColumn("gap_s", F.explode(F.lit(list(gaps_s)))).withColumns(
        {
            "time_s": F.try_add("time_s", "gap_s"),
            "place": F.col("pos")
            + direction_sign() * spd * F.col("gap_s") * FEET_PER_SECOND_AT_1_MPH,
        }
    )
    pairs = _find_adjacent_pairs(
        forecasts,
        starts.withColumn("place", F.col("pos").cast("double")),
        n_partitions,
        allow_transfers,
    )
    pairs = pairs.withColumn(
        "misfit", _match_cost(F.col("forecast"), F.col("report"))
    ).dropna(subset="misfit")
    # With one gap and one road, all pairs of a node share a partition and can be ranked without another shuffle.
    partition_keys = MATCH_KEYS if len(gaps_s) == 1 and not allow_transfers else ()
    for side, other_side in (("forecast", "report"), ("report", "forecast")):
        rank_window = Window.partitionBy(*partition_keys, f"{side}.node").orderBy(
            "misfit", other_side
        )
        pairs = pairs.withColumn("rank", F.row_number().over(rank_window)).filter(
            "rank = 1"
        )
    rebalance_key = F.xxhash64(
        "report.dir", floor_to("time_s", HOUR), F.pmod("time_s", REPORT_INTERVAL_S)
    )
    return pairs.select("forecast.node", "report.node", rebalance_key).toDF(
        "earlier", "later", "rhythm"
    )


def _find_adjacent_pairs(
    forecasts: DataFrame, reports: DataFrame, n_partitions: int, allow_transfers: bool
) -> DataFrame:
    """Return the ``forecast`` and ``report`` pairs that share an id and second and are adjacent in position order."""
    # A null road is a wildcard that groups all expressways together.
    roads = F.array("xway", F.lit(None)) if allow_transfers else F.array("xway")
    combined = forecasts.unionByName(reports, allowMissingColumns=True).withColumn(
        "road", F.explode(roads)
    )
    combined = combined.repartition(n_partitions, *MATCH_KEYS)

    position_window = Window.partitionBy(*MATCH_KEYS).orderBy(
        "place", "gap_s", *READING_FIELDS
    )
    row = F.struct("gap_s", *READING_FIELDS, "place", "node")
    adjacent = combined.select(
        *MATCH_KEYS, row.alias("east"), F.lag(row).over(position_window).alias("west")
    )

    east, west = F.col("east"), F.col("west")
    forecast_is_east = east.gap_s.isNotNull()
    return adjacent.filter(
        west.isNotNull() & (forecast_is_east == west.gap_s.isNull())
    ).select(
        *MATCH_KEYS,
        F.when(forecast_is_east, east).otherwise(west).alias("forecast"),
        F.when(forecast_is_east, west).otherwise(east).alias("report"),
    )


def _match_cost(forecast: Column, report: Column) -> Column:
    """Return the cost of matching a report to a forecast, or null if they cannot belong to the same vehicle.

    A successor with fewer missing reports in between always costs less, so that no report is skipped.
    """
    error_mph = F.abs(report.place - forecast.place) / (
        forecast.gap_s * FEET_PER_SECOND_AT_1_MPH
    )
    error_mph += F.when(report.xway == forecast.xway, 0).otherwise(TRANSFER_PENALTY_MPH)
    starts_new_trip = (report.lane == ENTRY_LANE) & (forecast.lane != ENTRY_LANE)
    returns_from_exit = (forecast.lane == EXIT_LANE) & (report.lane != EXIT_LANE)
    is_feasible = (
        (error_mph <= MAX_SPEED_ERROR_MPH) & ~starts_new_trip & ~returns_from_exit
    )
    return F.when(
        is_feasible,
        F.round(forecast.gap_s / REPORT_INTERVAL_S) * MAX_SPEED_ERROR_MPH + error_mph,
    )
