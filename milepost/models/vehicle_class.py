"""Vehicle classification based on driving behaviour."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.analytics.congestion import SLOW_SPD
from milepost.analytics.vehicles import clean_checks
from milepost.functions.arithmetic import descending_key
from milepost.functions.predicates import has_plausible_speed, in_travel_lane
from milepost.models.features import feature_array, with_feature_vectors, linear_score
from milepost.operators.joins import join_broadcast_or_salted
from milepost.schema import TRAVEL_LANES
from milepost.sources.scratch import materialize


def classify_vehicles(
    reports: DataFrame, checks: DataFrame, hold_out_every: int = 5
) -> DataFrame:
    """Return a ``predicted_class`` for every vehicle with a report, using a model trained on inspected vehicles.

    ``known_class`` is the class recorded at the vehicle's latest check. IDs divisible by ``hold_out_every`` are
    flagged as ``held_out`` and excluded from training, so they can be used to evaluate the model.
    """
    latest_first = F.struct(descending_key("checked_s"), "vehicle_class")
    labels = (
        clean_checks(checks)
        .groupBy("vid")
        .agg(F.min(latest_first)["vehicle_class"].alias("known_class"))
    )
    vehicles = _build_driving_features(reports).join(labels, "vid", "left")
    vehicles = materialize(
        vehicles.withColumn("held_out", F.col("vid") % hold_out_every == 0)
    )
    training = vehicles.filter(F.isnotnull("known_class") & ~F.col("held_out"))
    return vehicles.select(
        "vid",
        "known_class",
        "held_out",
        _fit_classifier(training).alias("predicted_class"),
    )


def _fit_classifier(training: DataFrame) -> Column:
    """Fit a classifier on ``features`` and return its prediction expression, which is null without training data."""
    indexer = StringIndexer(
        inputCol="known_class", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(training)
    classes = indexer.labels
    if len(classes) < 2:
        return F.lit(min(classes, default=None)).cast("string")

    # Balance the class weights so that common classes (cars) do not dominate rare ones (motorcycles).
    weights = training.groupBy("known_class").agg((1 / F.count("*")).alias("weight"))
    weighted = join_broadcast_or_salted(
        training, weights, len(classes), ["known_class"], salt_by="vid"
    )
    regression = LogisticRegression(
        family="multinomial", weightCol="weight", regParam=1e-3, maxIter=25, tol=1e-4
    )
    model = regression.fit(with_feature_vectors(indexer.transform(weighted)))
    scores = F.array(
        *map(
            linear_score,
            model.coefficientMatrix.toArray(),
            model.interceptVector.toArray(),
        )
    )
    return F.element_at(
        F.lit(classes), F.array_position(scores, F.array_max(scores)).cast("int")
    )


def _build_driving_features(reports: DataFrame) -> DataFrame:
    """Build per-vehicle features, using only free-flow speeds because congestion masks differences between classes."""
    free_flow_spd = F.when(
        in_travel_lane() & has_plausible_speed() & (F.col("spd") >= SLOW_SPD),
        F.col("spd"),
    )
    lane = F.when(in_travel_lane(), F.col("lane"))
    features = feature_array(
        F.count(free_flow_spd) > 0,
        F.avg(free_flow_spd),
        F.max(free_flow_spd),
        F.stddev_pop(free_flow_spd),
        F.stddev_pop(lane),
        *(F.avg((lane == lane_no).cast("int")) for lane_no in TRAVEL_LANES),
    )
    return reports.groupBy("vid").agg(features.alias("features"))
