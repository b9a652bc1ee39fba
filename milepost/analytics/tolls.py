"""Congestion tolls: a price per segment and minute, charged to vehicles that enter the segment in that minute."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.analytics.congestion import SLOW_SPD
from milepost.functions.arithmetic import floor_to, slot_number, slot_start
from milepost.functions.predicates import in_exit_lane
from milepost.operators.cells import SEGMENT_KEYS
from milepost.operators.joins import join_lookup
from milepost.operators.partitions import estimate_partition_count
from milepost.operators.tracks import with_previous_point
from milepost.schema import DAY, FIVE_MINUTES, HOUR, MINUTE

# Number of preceding minutes of traffic used to compute each minute's price.
LOOKBACK_MINUTES = 5
# The price grows quadratically with the number of vehicles above FREE_VEHICLES.
FREE_VEHICLES, BASE_CENTS = 2, 2


def price_segments(points: DataFrame, n_points: int | None = None) -> DataFrame:
    """Compute ``toll_cents`` from track points for each segment and ``minute_start`` preceded by slow, dense traffic.

    Each segment-hour is priced independently, after one shuffle that replicates the end of the previous hour into it.
    A point adds to the vehicle count only in lookback windows that exclude the vehicle's previous point on the
    segment, which makes the distinct count additive. Pass ``n_points`` to size the shuffle without running a count.
    """

    def to_hour(minute: Column) -> Column:
        return slot_number(minute, HOUR // MINUTE)

    minute = F.col("minute")
    partition_keys = [*SEGMENT_KEYS, "hour"]
    hours = F.sequence(to_hour(minute + 1), to_hour(minute + LOOKBACK_MINUTES))
    observations = points.select(
        "vid", *SEGMENT_KEYS, "spd", slot_number("time_s", MINUTE).alias("minute")
    )
    observations = observations.withColumn("hour", F.explode(hours)).repartition(
        estimate_partition_count(points, n_rows=n_points), *partition_keys
    )
    minutes_since_prev = minute - F.lag(minute).over(
        Window.partitionBy(*partition_keys, "vid").orderBy(minute)
    )
    minute_offsets = F.lit(list(range(1, LOOKBACK_MINUTES + 1)))
    contributions = observations.withColumn("since", minutes_since_prev).withColumn(
        "delay", F.explode(minute_offsets)
    )
    priced_minute = minute + F.col("delay")
    is_first_in_window = F.isnull("since") | (
        F.col("since") + F.col("delay") > LOOKBACK_MINUTES
    )
    lookback_stats = (
        contributions.filter(to_hour(priced_minute) == F.col("hour"))
        .groupBy(
            *partition_keys, slot_start(priced_minute, MINUTE).alias("minute_start")
        )
        .agg(
            F.count_if(is_first_in_window).alias("n_vehicles"),
            (F.sum("spd") / F.count("*")).alias("mean_spd"),
        )
        .drop("hour")
    )
    excess_vehicles = F.col("n_vehicles") - FREE_VEHICLES
    congested = lookback_stats.filter(
        (excess_vehicles > 0) & (F.col("mean_spd") < SLOW_SPD)
    )
    return congested.withColumn(
        "toll_cents", BASE_CENTS * excess_vehicles * excess_vehicles
    )


def charge_entries(
    points: DataFrame, prices: DataFrame, n_points: int | None = None
) -> DataFrame:
    """Return each track point that enters a segment with its ``toll_cents``, or 0 if no price applies.

    Exit-lane points are excluded. A vehicle that reappears after a five-minute gap counts as a new entry.
    Pass ``n_points`` to size the shuffle without running a count.
    """
    is_same_segment = F.struct(*SEGMENT_KEYS).eqNullSafe(
        F.struct(*(F.col(f"prev_{name}").alias(name) for name in SEGMENT_KEYS))
    )
    entries = with_previous_point(
        points, FIVE_MINUTES, estimate_partition_count(points, n_rows=n_points)
    ).filter(~in_exit_lane() & ~is_same_segment)
    entries = entries.select(
        "vid", "time_s", *SEGMENT_KEYS, floor_to("time_s", MINUTE).alias("minute_start")
    )
    join_keys = [*SEGMENT_KEYS, "minute_start"]
    charged = join_lookup(
        entries,
        prices.select(*join_keys, "toll_cents"),
        join_keys,
        "left",
        salt_by="vid",
    )
    return charged.select(
        "vid", "time_s", *SEGMENT_KEYS, F.zeroifnull("toll_cents").alias("toll_cents")
    )


def build_daily_statements(entries: DataFrame) -> DataFrame:
    """Compute the entry count, charged entry count, total toll and running balance per vehicle id and day."""
    daily_totals = entries.groupBy(
        "vid", floor_to("time_s", DAY).alias("day_start")
    ).agg(
        F.count("*").alias("n_entries"),
        F.count_if(F.col("toll_cents") > 0).alias("n_charged"),
        F.sum("toll_cents").alias("toll_cents"),
    )
    return daily_totals.withColumn(
        "balance_cents",
        F.sum("toll_cents").over(Window.partitionBy("vid").orderBy("day_start")),
    )
