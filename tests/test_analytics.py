"""Analytics tests on small inputs with hand-computed results, mostly using different parameters from the plans."""

import pytest

from milepost.analytics import (
    congestion,
    feed_quality,
    incidents,
    ramps,
    speeding,
    speeds,
    trips,
    vehicles,
    volumes,
)
from milepost.jobs.derived_tables import store_vehicle_speeds
from milepost.reports import SpeedZone, exit_lane_report
from milepost.sources.tables import TABLE_SCHEMAS
from milepost.streaming.live_tables import stream_speed_map
from tests.support import create_df, report, create_reports_df, collect_sorted_rows


def test_multi_hour_trip_is_not_split(spark):
    rows = [
        report(time_s=time_s, lane=0 if time_s == -300 else 1)
        for time_s in range(-300, 18_000, 300)
    ]
    rows += [
        report(time_s=18_000, lane=4, seg=60),
        report(time_s=18_001, lane=0, seg=61),
    ]

    assert collect_sorted_rows(trips.find_trips(create_reports_df(spark, rows))) == [
        (1, -300, 0, 50, 18_000, 0, 60, 62, 50, True),
        (1, 18_001, 0, 61, 18_001, 0, 61, 1, 50, False),
    ]


def test_accidents_require_two_overlapping_stops_and_are_matched_to_incident_log(spark):
    stops = [
        (1, 0, 900),
        (2, 0, 90),
        (3, 60, 240),
        (2, 210, 300),
        (4, 900, 990),
        (5, 991, 1081),
    ]
    rows = [
        report(vid=vid, time_s=time_s, spd=0)
        for vid, start, end in stops
        for time_s in range(start, end + 1, 30)
    ]
    log_df = create_df(
        spark, [(7, 0, 0, 51, 120, 600, "crash", "")], TABLE_SCHEMAS["incident_log"]
    )

    accidents_df = incidents.match_accidents_to_log(
        incidents.detect_accidents(create_reports_df(spark, rows)), log_df
    )

    # Vehicle 2 stops twice in the first accident. The second accident has zero duration,
    # and vehicle 5's stop starts one second after vehicle 4's ends.
    assert [row[4:] for row in collect_sorted_rows(accidents_df)] == [
        (0, 300, 3, 7, 120),
        (900, 900, 2, None, None),
    ]


def test_jam_clusters_connect_diagonally_but_not_across_gaps_or_directions(spark):
    cells = [
        (0, 52, 0),
        (60, 51, 0),
        (120, 50, 0),
        (0, 50, 0),
        (240, 50, 0),
        (60, 51, 1),
    ]
    rows = [
        report(time_s=slot, seg=seg, dir=direction, spd=9)
        for slot, seg, direction in cells
    ]

    jams_df = congestion.cluster_jams(
        create_reports_df(spark, [*rows, report(time_s=180, spd=10)]),
        slow_spd=10,
        slot_s=60,
    )

    assert collect_sorted_rows(jams_df) == [
        (0, 0, 0, 50, 180, 50, 52, 4, 4),
        (0, 0, 240, 50, 300, 50, 50, 1, 1),
        (0, 1, 60, 51, 120, 51, 51, 1, 1),
    ]


def test_peak_hour_uses_sliding_window_and_counts_distinct_vehicles(spark):
    exits = [(1, 0), (1, 10), (1, 2700), (2, 3599), (3, 6299), (4, 9000)]
    reports_df = create_reports_df(
        spark, [report(vid=vid, time_s=time_s, lane=4) for vid, time_s in exits]
    )
    assert collect_sorted_rows(ramps.find_peak_hours(reports_df, step_s=900)) == [
        (0, 0, 50, 2700, 3, 1)
    ]


def test_corridor_travel_time_uses_segment_speed_at_arrival(spark):
    cells = [(0, 1, 0), (0, 2, 100), (700, 2, 7)]
    reports_df = create_reports_df(
        spark, [report(time_s=time_s, seg=seg, spd=spd) for time_s, seg, spd in cells]
    )

    # Segment 1 takes 720 seconds, by which time the speed in segment 2 has dropped. Segment 3 has no reports.
    assert collect_sorted_rows(speeds.time_corridor(reports_df, 1, 3, slot_s=600)) == [
        (0, 0, 720 + 515 + 60, 1),
        (0, 600, 60 + 515 + 60, 2),
    ]


def test_speeding_uses_vehicle_class_as_of_passage_start(spark):
    reports_df = create_reports_df(
        spark, [report(time_s=time_s, spd=70) for time_s in (0, 10_000, 50_000)]
    )
    checks = [
        (1, 1, "car"),
        (1, 10_000, "Van"),
        (1, 10_000, " TRUCK "),
        (1, 20_000, ""),
        (1, 50_001, "bus"),
    ]

    by_class_df = speeding.speeding_by_class(
        reports_df,
        create_df(spark, checks, TABLE_SCHEMAS["vehicle_checks"]),
        SpeedZone(69, 60, 0, 99),
    )

    assert collect_sorted_rows(by_class_df) == [
        ("truck", 2, 2, 1),
        ("unknown", 1, 1, 1),
    ]


def test_late_report_is_accepted_until_watermark_reaches_window_end(spark):
    arrivals = [(9, 1), (9, 3659), (10, 2), (10, 3660), (11, 3)]
    reports_df = create_reports_df(
        spark,
        [
            report(delivery_no=delivery_no, time_s=time_s, lane=4)
            for delivery_no, time_s in arrivals
        ],
    )

    dropped_df = feed_quality.find_dropped_reports(
        reports_df, {"exits": exit_lane_report()}, allowed_lateness_s=60
    )

    assert collect_sorted_rows(dropped_df.select("report_name", "time_s")) == [
        ("exits", 3)
    ]


def test_missing_reports_are_counted_within_trips_but_not_between_trips(spark):
    trajectory = [(0, 0), (31, 1), (119, 1), (150, 4), (270, 0), (300, 1)]
    reports_df = create_reports_df(
        spark, [report(time_s=time_s, lane=lane) for time_s, lane in trajectory]
    )
    assert collect_sorted_rows(feed_quality.estimate_missing_reports(reports_df)) == [
        (0, 0, 6, 2, 2 / 6)
    ]


@pytest.mark.parametrize(
    ("analysis", "arguments"),
    [
        (ramps.find_peak_hours, {"step_s": 700}),
        (speeds.time_corridor, {"start_seg": 5, "end_seg": 4}),
        (vehicles.sample_vehicles, {"fraction": 10}),
        (volumes.estimate_vehicles, {"span_s": 5400}),
        (store_vehicle_speeds, {"table_path": "unused", "hours": [1800]}),
        (stream_speed_map, {"table_path": "unused", "window_s": 700}),
    ],
)
def test_invalid_parameters_raise_value_error(spark, analysis, arguments):
    with pytest.raises(ValueError):
        analysis(create_reports_df(spark, [report()]), **arguments)
