"""Trip duration prediction at departure time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.analytics.trips import sessionize_trips
from milepost.functions.arithmetic import subtract_as_long, floor_to
from milepost.models.features import (
    time_of_day_features,
    feature_array,
    clip_speed,
    fit_predict_ridge,
    with_target_encoding,
)
from milepost.schema import DAY, HOUR
from milepost.sources.scratch import materialize

# Seconds to travel one mile at 60 mph.
NOMINAL_MILE_S = 60
# District length in segments. Trips are grouped by the district of their midpoint for target encoding.
DISTRICT_SEGMENTS = 10


def predict_durations(reports: DataFrame, train_before_s: int) -> DataFrame:
    """Predict durations of complete trips starting at or after ``train_before_s``, training on trips ending earlier.

    The target is the log of the slowdown relative to 60 mph, because its factors are multiplicative: the vehicle's
    driving behaviour, typical conditions for the district and hour, and the speed on the entry ramp.
    """
    miles = F.abs(subtract_as_long("last.seg", "first.seg"))
    actual_s = subtract_as_long("last.time_s", "first.time_s")
    nominal_s = (miles + 1) * NOMINAL_MILE_S
    trips = (
        sessionize_trips(reports)
        .filter("is_complete")
        .select(
            "vid",
            F.col("first.time_s").alias("start_s"),
            miles.alias("miles"),
            actual_s.alias("actual_s"),
            nominal_s.alias("nominal_s"),
            clip_speed("first.spd").alias("entry_spd"),
            floor_to(
                F.least("first.seg", "last.seg") + F.floor(miles / 2), DISTRICT_SEGMENTS
            ).alias("district"),
            floor_to(F.pmod("first.time_s", DAY), HOUR).alias("hour_of_day"),
            (F.col("last.time_s") < train_before_s).alias("is_training"),
            F.log(actual_s / nominal_s).alias("label"),
        )
    )
    trips = with_target_encoding(
        materialize(trips),
        salt_by="start_s",
        vehicle_slowdown=["vid"],
        road_slowdown=["district", "hour_of_day"],
    )
    features = feature_array(
        F.col("vehicle_slowdown"),
        F.col("road_slowdown"),
        F.log1p("miles"),
        F.col("entry_spd"),
        F.log1p("entry_spd"),
        *time_of_day_features("start_s"),
    )
    predictions = fit_predict_ridge(materialize(trips.withColumn("features", features)))
    predicted_s = F.col("nominal_s") * F.exp("prediction")
    return predictions.filter(F.col("start_s") >= train_before_s).select(
        "vid", "start_s", "miles", "actual_s", predicted_s.alias("predicted_s")
    )
