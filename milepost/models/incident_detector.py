"""Incident detection for road segments, using features derived only from position reports."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions.arithmetic import floor_to, to_wide_decimal
from milepost.models.features import (
    RIDGE_EXAMPLES,
    feature_array,
    with_feature_vectors,
    linear_score,
    clip_speed,
)
from milepost.operators.cells import CARRIAGEWAY_KEYS, SEGMENT_KEYS
from milepost.schema import FIVE_MINUTES
from milepost.sources.scratch import materialize

# Lookback for rolling features: queues take minutes to clear, and the control room takes minutes to notice.
LOOKBACK_S = 600


def score_cells(
    reports: DataFrame,
    incident_log: DataFrame,
    train_before_s: int,
    slot_s: int = FIVE_MINUTES,
) -> DataFrame:
    """Predict the incident probability for each segment and slot with reports, from ``train_before_s`` onward.

    The model is trained on earlier slots, and the log supplies only the ``has_incident`` label. Stopped vehicles in
    the same or an adjacent segment, currently or recently, distinguish incidents from rush-hour congestion.
    """
    examples = materialize(
        _with_labels(_build_cell_features(reports, slot_s), incident_log, slot_s)
    )
    is_training = F.col("slot_start") < train_before_s
    training = examples.filter(is_training).withColumn(
        "label", F.col("has_incident").cast("double")
    )

    n_examples, base_rate = training.agg(
        F.count("*"), F.zeroifnull(F.avg("label"))
    ).first()
    score = F.lit(base_rate)
    if 0 < base_rate < 1:
        regression = LogisticRegression(
            regParam=RIDGE_EXAMPLES / n_examples, maxIter=25, tol=1e-4
        )
        model = regression.fit(with_feature_vectors(training))
        score = 1 / (
            1 + F.exp(-linear_score(model.coefficients.toArray(), model.intercept))
        )
    return examples.filter(~is_training).select(
        *SEGMENT_KEYS, "slot_start", "has_incident", score.alias("score")
    )


def _build_cell_features(reports: DataFrame, slot_s: int) -> DataFrame:
    """Compute three congestion signals per cell, their maxima over adjacent segments, and rolling maxima of those."""
    signals = {
        "slowness": -F.log1p(F.avg(clip_speed("spd"))),
        "crowding": F.log(F.count("*")),
        "standing": F.sqrt(F.avg((F.col("spd") == 0).cast("int"))),
    }
    cells = reports.groupBy(
        *SEGMENT_KEYS, floor_to("time_s", slot_s).alias("slot_start")
    )
    seg_window = (
        Window.partitionBy(*CARRIAGEWAY_KEYS, "slot_start")
        .orderBy(F.col("seg").cast("long"))
        .rangeBetween(-1, 1)
    )
    time_window = (
        Window.partitionBy(*SEGMENT_KEYS)
        .orderBy(to_wide_decimal("slot_start"))
        .rangeBetween(-LOOKBACK_S, 0)
    )
    nearby = {f"nearby_{name}": F.max(name).over(seg_window) for name in signals}
    recent = {
        f"recent_{name}": F.max(f"nearby_{name}").over(time_window) for name in signals
    }
    enriched = (
        cells.agg(*(expr.alias(name) for name, expr in signals.items()))
        .withColumns(nearby)
        .withColumns(recent)
    )
    features = feature_array(*map(F.col, signals | nearby | recent))
    return enriched.select(*SEGMENT_KEYS, "slot_start", features.alias("features"))


def _with_labels(cells: DataFrame, incident_log: DataFrame, slot_s: int) -> DataFrame:
    """Add ``has_incident``, which is true if a logged incident on the segment overlaps the slot."""
    incidents = (
        incident_log.filter(F.col("end_s") > F.col("start_s"))
        .groupBy(*SEGMENT_KEYS, floor_to("start_s", slot_s).alias("slot_start"))
        .agg(F.max("end_s").alias("end_s"))
    )
    latest_end_s = F.max("end_s").over(
        Window.partitionBy(*SEGMENT_KEYS).orderBy("slot_start")
    )
    has_incident = F.coalesce(latest_end_s > F.col("slot_start"), F.lit(False))
    timeline = cells.unionByName(incidents, allowMissingColumns=True).withColumn(
        "has_incident", has_incident
    )
    return timeline.filter(F.isnull("end_s")).drop("end_s")
