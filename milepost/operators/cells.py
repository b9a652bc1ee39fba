"""Traffic aggregation by cell, where a cell is one road segment in one time slot.

The number of cells depends on the road network and time range rather than on traffic volume, so derived
datasets stay small even for busy segments.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.arithmetic import int_div, slot_number
from milepost.functions.predicates import in_travel_lane
from milepost.schema import WESTBOUND

CARRIAGEWAY_KEYS = ("xway", "dir")
SEGMENT_KEYS = (*CARRIAGEWAY_KEYS, "seg")


def aggregate_travel_cells(reports: DataFrame, slot_s: int) -> DataFrame:
    """Aggregate travel-lane reports per segment and ``slot`` into ``n_reports``, ``spd_sum`` and mean speed.

    Slots are numbered from the epoch. ``mean_spd`` is the exact mean and ``avg_spd`` is the truncated mean.
    """
    cells = reports.filter(in_travel_lane()).groupBy(
        *SEGMENT_KEYS, slot_number("time_s", slot_s).alias("slot")
    )
    return cells.agg(
        F.count("*").alias("n_reports"), F.sum("spd").alias("spd_sum")
    ).withColumns(
        {
            "mean_spd": F.col("spd_sum") / F.col("n_reports"),
            "avg_spd": int_div("spd_sum", "n_reports"),
        }
    )


def direction_sign() -> Column:
    """Return 1 for eastbound traffic (segment and position increase) and -1 for westbound (they decrease)."""
    return F.when(F.col("dir") == WESTBOUND, -1).otherwise(1).cast("long")
