"""Tests for model accuracy on held-out data and the absence of data leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from milepost.analytics.trips import find_trips
from milepost.models.incident_detector import score_cells
from milepost.models.speed_forecast import forecast_speeds
from milepost.models.trip_duration import predict_durations
from milepost.models.vehicle_class import classify_vehicles
from milepost.plans import learning
from milepost.schema import DAY
from milepost.sources.tables import load_reports, load_table
from tests.awkward_tables import write_tables
from tests.support import query_tables, report, create_reports_df, collect_sorted_rows

CELL_KEY = ["xway", "dir", "seg", "slot_start"]
SECOND_MORNING_S = DAY + 8 * 3600


def to_indexed_pandas(df, index_cols: list[str]) -> pd.DataFrame:
    return df.toPandas().set_index(index_cols, verify_integrity=True).sort_index()


def load_reports_with_altered_future(spark, data_dir: str):
    """Load the reports with all speeds set to zero from ``SECOND_MORNING_S`` onwards."""
    spd = F.when(F.col("time_s") < SECOND_MORNING_S, F.col("spd")).otherwise(0)
    return load_reports(spark, data_dir).withColumn("spd", spd)


def test_speed_forecast_beats_persistence_baseline_without_temporal_leakage(
    spark, traffic_dir
):
    forecasts = to_indexed_pandas(
        learning.segment_speed_forecast(spark, traffic_dir), CELL_KEY
    )

    sql = """
        WITH cells AS (
            SELECT xway, dir, seg, time_s // 900 * 900 AS slot_start, avg(spd) AS spd FROM position_reports
            WHERE COLUMNS(*) IS NOT NULL AND lane BETWEEN 1 AND 3 GROUP BY ALL
        )
        SELECT xway, dir, seg, a.slot_start, a.spd AS actual_spd, b.spd AS previous_spd
        FROM cells AS a JOIN cells AS b USING (xway, dir, seg)
        WHERE a.slot_start >= 86400 AND b.slot_start = a.slot_start - 900 ORDER BY ALL
    """
    expected = query_tables(traffic_dir, sql).to_pandas()
    pd.testing.assert_frame_equal(
        forecasts.drop(columns="predicted_spd").reset_index(), expected
    )
    rmse = (
        forecasts[["predicted_spd", "previous_spd"]]
        .sub(forecasts.actual_spd, axis=0)
        .pow(2)
        .mean()
        ** 0.5
    )
    assert rmse.predicted_spd < 0.9 * rmse.previous_spd

    altered = to_indexed_pandas(
        forecast_speeds(load_reports_with_altered_future(spark, traffic_dir), DAY),
        CELL_KEY,
    )
    is_unaffected = forecasts.index.get_level_values("slot_start") <= SECOND_MORNING_S
    assert np.allclose(
        altered.predicted_spd[is_unaffected], forecasts.predicted_spd[is_unaffected]
    )


def test_trip_duration_model_beats_average_pace_baseline(spark, traffic_dir):
    trips = find_trips(load_reports(spark, traffic_dir)).where("is_complete").toPandas()
    trips["miles"], trips["actual_s"] = (
        trips.end_seg - trips.start_seg
    ).abs(), trips.end_s - trips.start_s
    train_trips = trips[trips.end_s < DAY]
    seconds_per_mile = train_trips.actual_s.sum() / train_trips.miles.sum()

    predictions = to_indexed_pandas(
        learning.trip_duration_model(spark, traffic_dir), ["vid", "start_s"]
    )

    test_trips = trips[trips.start_s >= DAY].set_index(["vid", "start_s"]).sort_index()
    assert (
        predictions[["miles", "actual_s"]].to_dict()
        == test_trips[["miles", "actual_s"]].to_dict()
    )
    mae = (predictions.predicted_s - predictions.actual_s).abs().mean()
    assert (
        mae
        < 0.9
        * (predictions.miles * seconds_per_mile - predictions.actual_s).abs().mean()
    )


def test_trip_duration_prediction_has_no_target_leakage(spark):
    def make_trip(vid: int, start_s: int, duration_s: int) -> list[tuple]:
        exit_report = report(
            vid=vid, time_s=start_s + duration_s, lane=4, seg=53, spd=duration_s // 3
        )
        return [report(vid=vid, time_s=start_s, lane=0), exit_report]

    train_rows = [
        row for vid in range(10) for row in make_trip(vid, 5000 * vid, 200 + 10 * vid)
    ]
    rows = train_rows + make_trip(20, DAY, 100) + make_trip(21, DAY, 300)

    fast_trip, slow_trip = collect_sorted_rows(
        predict_durations(create_reports_df(spark, rows), DAY)
    )
    assert 200 < fast_trip[-1] == slow_trip[-1] < 290


def test_incident_detector_has_high_auc_without_temporal_or_target_leakage(
    spark, traffic_dir
):
    cells = to_indexed_pandas(learning.incident_detector(spark, traffic_dir), CELL_KEY)

    sql = """
        SELECT *, EXISTS (
            SELECT 1 FROM incident_log AS i WHERE i.xway = c.xway AND i.dir = c.dir AND i.seg = c.seg
            AND start_s < end_s AND start_s < slot_start + 300 AND end_s > slot_start
        ) AS has_incident
        FROM (
            SELECT DISTINCT xway, dir, seg, time_s // 300 * 300 AS slot_start FROM position_reports
            WHERE COLUMNS(*) IS NOT NULL AND time_s >= 86400
        ) AS c ORDER BY ALL
    """
    pd.testing.assert_frame_equal(
        cells.drop(columns="score").reset_index(),
        query_tables(traffic_dir, sql).to_pandas(),
    )
    assert cells.score.between(0, 1).all()
    margins = np.subtract.outer(
        cells.score[cells.has_incident].values, cells.score[~cells.has_incident].values
    )
    assert (margins > 0).mean() > 0.97

    train_log_df = load_table(spark, traffic_dir, "incident_log").where(
        F.col("start_s") < DAY
    )
    altered = to_indexed_pandas(
        score_cells(
            load_reports_with_altered_future(spark, traffic_dir), train_log_df, DAY
        ),
        CELL_KEY,
    )
    is_unaffected = cells.index.get_level_values("slot_start") < SECOND_MORNING_S
    assert np.allclose(
        altered.score[is_unaffected], cells.score[is_unaffected], atol=1e-6
    )


def test_classifies_held_out_vehicles_without_target_leakage(spark, traffic_dir):
    vehicles = to_indexed_pandas(
        learning.vehicle_class_model(spark, traffic_dir), ["vid"]
    )

    sql = """
        SELECT vid, (
            SELECT lower(trim(vehicle_class, ' ')) AS name FROM vehicle_checks AS c
            WHERE c.vid = r.vid AND name <> '' ORDER BY checked_s DESC, name LIMIT 1
        ) AS known_class, vid % 5 = 0 AS held_out
        FROM (SELECT DISTINCT vid FROM position_reports WHERE COLUMNS(*) IS NOT NULL) AS r ORDER BY vid
    """
    expected = query_tables(traffic_dir, sql).to_pandas()
    pd.testing.assert_frame_equal(
        vehicles.drop(columns="predicted_class").reset_index(), expected
    )
    held_out = vehicles[vehicles.held_out].dropna()
    assert (held_out.predicted_class == held_out.known_class).groupby(
        held_out.known_class
    ).mean().mean() > 0.55

    train_checks_df = load_table(spark, traffic_dir, "vehicle_checks").where(
        "vid % 5 != 0"
    )
    without_held_out_labels = to_indexed_pandas(
        classify_vehicles(load_reports(spark, traffic_dir), train_checks_df), ["vid"]
    )
    assert without_held_out_labels.predicted_class.equals(vehicles.predicted_class)


def test_driving_style_clusters_are_compact_and_ordered_by_speed(spark, traffic_dir):
    vehicles = to_indexed_pandas(
        learning.driving_style_clusters(spark, traffic_dir), ["vid"]
    )

    sql = """
        SELECT vid, avg(spd) AS mean_spd, stddev_pop(spd) AS sd_spd, avg(lane) AS mean_lane FROM position_reports
        WHERE COLUMNS(*) IS NOT NULL AND lane BETWEEN 1 AND 3 AND spd BETWEEN 0 AND 100
        GROUP BY vid HAVING count(*) >= 10 ORDER BY vid
    """
    features = vehicles.drop(columns="style_no")
    pd.testing.assert_frame_equal(
        features.reset_index(), query_tables(traffic_dir, sql).to_pandas()
    )
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(vehicles.style_no).mean()
    sq_distances = ((scaled_features.values[:, None] - centroids.values) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert centroids.mean_spd.is_monotonic_increasing
    assert (sq_distances.argmin(axis=1) == vehicles.style_no).mean() > 0.98
    assert (
        sq_distances[np.arange(len(scaled_features)), vehicles.style_no].sum()
        < 0.4 * (scaled_features.values**2).sum()
    )


@pytest.mark.parametrize(
    ("plan", "last_column"),
    [
        (learning.segment_speed_forecast, [50.0]),
        (learning.trip_duration_model, [60.0]),
        (learning.incident_detector, [0.0] * 5),
        (learning.vehicle_class_model, [None]),
        (learning.driving_style_clusters, [0]),
    ],
)
def test_models_fall_back_to_baseline_with_insufficient_training_data(
    spark, tmp_path, plan, last_column
):
    lanes = [0, *[1] * 11, 4]
    trip_rows = [
        report(time_s=DAY + 100 * index, lane=lane) for index, lane in enumerate(lanes)
    ]
    data_dir = write_tables(tmp_path, {"position_reports": trip_rows})
    assert [row[-1] for row in plan(spark, data_dir).collect()] == last_column
