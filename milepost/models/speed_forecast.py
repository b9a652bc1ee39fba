"""One-slot-ahead forecasts of each segment's mean speed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions.arithmetic import slot_number, slot_start
from milepost.functions.predicates import in_travel_lane
from milepost.models.features import (
    time_of_day_features,
    feature_array,
    clip_speed,
    fit_predict_ridge,
)
from milepost.operators.cells import CARRIAGEWAY_KEYS, SEGMENT_KEYS, direction_sign
from milepost.schema import DAY, QUARTER_HOUR
from milepost.sources.scratch import materialize

# Ranges of segment offsets, along the direction of travel, used for the neighbourhood speed features.
NEIGHBOURHOODS = ((-3, 0), (0, 3), (-15, 15))


def forecast_speeds(
    reports: DataFrame, train_before_s: int, slot_s: int = QUARTER_HOUR
) -> DataFrame:
    """Forecast travel-lane speed per segment and slot from ``train_before_s`` onward, using the previous slot.

    The target is the change in speed between consecutive slots. A mean over few reports is noisy and is expected
    to regress toward the neighbourhood mean. A mean over many reports tends to persist, and the last third of
    the slot indicates the trend.
    """
    spd = clip_speed("spd")
    is_recent = F.pmod("time_s", slot_s) >= slot_s * 2 / 3
    cells = (
        reports.filter(in_travel_lane())
        .groupBy(*SEGMENT_KEYS, slot_number("time_s", slot_s).alias("slot"))
        .agg(
            F.avg("spd").alias("previous_spd"),
            F.count("*").alias("n"),
            F.sum(spd).alias("spd_sum"),
            F.avg(F.when(is_recent, spd)).alias("recent_spd"),
            F.count_if(is_recent).alias("n_recent"),
        )
    )
    seg_window = Window.partitionBy(*CARRIAGEWAY_KEYS, "slot").orderBy(
        F.col("seg") * direction_sign()
    )

    def nearby_mean_speed(start_offset: int, end_offset: int) -> Column:
        frame = seg_window.rangeBetween(start_offset, end_offset)
        return F.sum("spd_sum").over(frame) / F.sum("n").over(frame)

    next_slot_window = (
        Window.partitionBy(*SEGMENT_KEYS).orderBy("slot").rangeBetween(1, 1)
    )
    enriched = cells.withColumn(
        "around", F.array(*(nearby_mean_speed(*bounds) for bounds in NEIGHBOURHOODS))
    )
    with_actuals = enriched.withColumn(
        "actual_spd", F.first("previous_spd").over(next_slot_window)
    )

    own_spd = F.col("spd_sum") / F.col("n")
    log_n = F.log("n")
    speeds = [
        own_spd,
        F.coalesce("recent_spd", own_spd),
        *(F.col("around")[i] for i in range(len(NEIGHBOURHOODS))),
    ]
    time_of_day_s = F.pmod("slot", DAY) * slot_s
    examples = with_actuals.filter(F.isnotnull("actual_spd")).select(
        *SEGMENT_KEYS,
        slot_start(F.col("slot") + 1, slot_s).alias("slot_start"),
        "actual_spd",
        "previous_spd",
        own_spd.alias("own_spd"),
        (F.col("slot") + 2 <= train_before_s // slot_s).alias("is_training"),
        (clip_speed("actual_spd") - own_spd).alias("label"),
        feature_array(
            log_n,
            F.log1p("n_recent"),
            *speeds,
            *(log_n * speed for speed in speeds),
            *time_of_day_features(time_of_day_s),
        ).alias("features"),
    )
    forecasts = fit_predict_ridge(materialize(examples)).filter(
        F.col("slot_start") >= train_before_s
    )
    predicted_spd = clip_speed(F.col("own_spd") + F.col("prediction")).alias(
        "predicted_spd"
    )
    return forecasts.select(
        *SEGMENT_KEYS, "slot_start", "actual_spd", "previous_spd", predicted_spd
    )
