"""Tests that run plans on small inputs and compare the output with hand-calculated results."""

import pytest

from milepost.jobs.derived_tables import write_repaired_feed
from milepost.jobs.tolls import bill_tolls
from milepost.plans import (
    congestion,
    enforcement,
    flows,
    identities,
    incidents,
    movements,
    quality,
    speeds,
)
from tests.awkward_tables import LONG_MAX, LONG_MIN, write_tables
from tests.support import report, create_reports_df, collect_sorted_rows


def reports(fields: str, *rows: tuple, **shared_values) -> list[tuple]:
    """Build one report per row, overriding the defaults with the named fields and any shared values."""
    return [
        report(**dict(zip(fields.split(), row, strict=True)), **shared_values)
        for row in rows
    ]


@pytest.fixture
def run(spark, tmp_path):
    def run_plan(plan, rows: list[tuple], **other_tables) -> list[tuple]:
        return collect_sorted_rows(
            plan(
                spark,
                write_tables(tmp_path, {"position_reports": rows, **other_tables}),
            )
        )

    return run_plan


# Vehicle 1 averages 66, 50 and 90 in three windows. Vehicle 2 averages 60.5 and then 61.
PASSAGES = reports(
    "vid time_s spd xway",
    *[
        (1, 10, 70, 3),
        (1, 10, 55, 2),
        (1, 1799, 75, 3),
        (1, 1800, 50, 2),
        (1, 3600, 90, 2),
    ],
    *[(2, 0, 60, 2), (2, 30, 61, 2), (2, 1800, 61, 2)],
) + [report(vid=3, spd=99, seg=52), report(vid=3, spd=99, dir=1)]


def test_speeder_evidence(run):
    assert run(enforcement.speeder_evidence, PASSAGES) == [
        (0, 1, 2, 10, 1799, 3, 2, 66, 75),
        (1800, 2, 2, 1800, 1800, 1, 1, 61, 61),
        (3600, 1, 2, 3600, 3600, 1, 1, 90, 90),
    ]


def test_repeat_speeders(run):
    assert run(enforcement.repeat_speeders, PASSAGES) == [(1, 3, 2, 0, 3600, 90)]


def test_speed_limit_sweep(run):
    expected_counts = (
        [(5, 2)] * 2 + [(4, 2)] * 2 + [(3, 2), (2, 1)] + [(1, 1)] * 4 + [(0, 0)] * 3
    )
    assert run(enforcement.speed_limit_sweep, PASSAGES) == [
        (2, limit, 5, *counts)
        for limit, counts in zip(range(40, 101, 5), expected_counts, strict=True)
    ]


def test_section_speed_checks(run):
    split_traversal = [
        (20, 49, 260_000),
        (80, 50, 265_368),
        (89, 7, 0),
        (95, 50, 266_000),
        (185, 51, 273_920),
    ]
    assert run(
        enforcement.section_speed_checks,
        reports("time_s seg pos", *split_traversal, (276, 51, 274_000)),
    ) == [
        (1, 20, 80, 0, 5368, 61, 50, True),
        (1, 95, 185, 0, 7920, 60, 50, False),
    ]


def test_speeding_episodes(run):
    episode = [(3500, 61, 1), (3590, 70, 0), (3620, 80, 0), (3650, 63, 0)]
    too_short = [
        (3680, 60, 0),
        (3710, 90, 0),
        (3740, 90, 0),
        (3770, 90, 0),
        (3861, 90, 0),
    ]
    rows = reports("time_s spd xway", *episode, *too_short)
    assert run(enforcement.speeding_episodes, rows) == [
        (1, 3500, 3650, 1, 50, 4, 80, 68)
    ]


def test_fastest_vehicles_all_segments(run):
    rows = reports(
        "vid spd seg",
        (5, 70, 1),
        (5, 71, 1),
        (4, 70, 1),
        (6, 80, 1),
        (7, 69, 1),
        (7, 10, 2),
    )
    assert run(speeds.fastest_vehicles_all_segments, rows) == [
        (0, 1, 0, 1, 6, 80),
        (0, 1, 0, 2, 4, 70),
        (0, 1, 0, 3, 5, 70),
        (0, 2, 0, 1, 7, 10),
    ]


def test_segment_speed_percentiles(run):
    rows = [report(vid=spd, spd=spd) for spd in [*range(1, 21), 1, 1, 1]] + [
        report(vid=99, spd=99, lane=4)
    ]
    assert run(speeds.segment_speed_percentiles, rows) == [(0, 0, 50, 20, 10, 17, 19)]


def test_speed_density_fit(run):
    linear_rows = [
        report(time_s=300 * n, spd=70 - 3 * n) for n in range(1, 11) for _ in range(n)
    ]
    constant_density_rows = [report(time_s=300 * n, seg=1) for n in range(10)]
    assert run(speeds.speed_density_fit, linear_rows + constant_density_rows) == [
        pytest.approx((0, 0, 50, 10, 70, -3))
    ]


RAMP_USE = reports(
    "vid time_s lane",
    (1, 0, 0),
    (2, 0, 0),
    (1, 899, 4),
    (1, 899, 4),
    (2, 900, 4),
    (3, 901, 4),
    (3, 3600, 4),
)


def test_exit_ramp_counts(run):
    assert run(flows.exit_ramp_counts, RAMP_USE) == [
        (0, 0, 0, 50, 4, 3),
        (3600, 0, 0, 50, 1, 1),
    ]


def test_ramp_flow_balance(run):
    assert run(flows.ramp_flow_balance, RAMP_USE) == [
        (0, 0, 0, 2, 1, 1),
        (0, 0, 900, 0, 2, -1),
        (0, 0, 3600, 0, 1, -2),
    ]


def test_traffic_totals(run):
    rows = reports(
        "vid time_s dir lane spd",
        (1, 0, 0, 1, 10),
        (1, 3600, 0, 4, 21),
        (2, 0, 1, 1, 60),
    )
    assert run(flows.traffic_totals, rows) == [
        ("dir", 0, 0, None, 2, 1, 1, 15),
        ("dir", 0, 1, None, 1, 1, 0, 60),
        ("hour", 0, 0, 0, 1, 1, 0, 10),
        ("hour", 0, 0, 3600, 1, 1, 1, 21),
        ("hour", 0, 1, 0, 1, 1, 0, 60),
        ("network", None, None, None, 3, 2, 1, 30),
        ("xway", 0, None, None, 3, 2, 1, 30),
    ]


def test_lane_usage(run):
    rows = reports("lane spd", (1, 50), (1, 53), (3, -1), (3, -2), (4, 9))
    assert run(flows.lane_usage, rows) == [(0, 0, 0, 2, 0, 2, 51, None, -1)]


def test_day_over_day_traffic(run):
    rows = reports(
        "vid time_s spd", (1, 0, 40), (2, 0, 51), (1, 86_400, 70), (1, 3 * 86_400, 70)
    )
    assert run(flows.day_over_day_traffic, rows) == [
        (0, 0, 0, 2, 45, None, None, None),
        (0, 0, 86_400, 1, 70, 2, 45, 0.5),
        (0, 0, 259_200, 1, 70, None, None, None),
    ]


def test_congestion_episodes(run):
    rows = reports(
        "time_s spd", (0, 39), (299, 40), (300, 5), (600, 40), (900, 7), (1500, 8)
    )
    rows += reports("time_s spd", (LONG_MAX, 1), (LONG_MIN, 2))
    assert [row[3:] for row in run(congestion.congestion_episodes, rows)] == [
        (None, LONG_MIN + 8, 1, 2),
        (0, 600, 3, 5),
        (900, 1200, 1, 7),
        (1500, 1800, 1, 8),
        (LONG_MAX - 7, None, 1, 1),
    ]


def test_bottleneck_ranking(run):
    eastbound = reports(
        "time_s seg spd",
        (0, 4, 9),
        (0, 5, 9),
        (0, 6, 40),
        (300, 5, 9),
        (300, 6, 50),
        (600, 5, 9),
    )
    westbound = reports("seg spd", (7, 60), (8, 9), (20, 9), (21, 60), dir=1)
    assert run(congestion.bottleneck_ranking, eastbound + westbound) == [
        (0, 0, 5, 3, 2, 1),
        (0, 1, 8, 1, 1, 2),
    ]


def test_vehicle_miles_and_delay(run):
    two_miles_at_30_mph = reports("time_s pos", (3480, 2640), (3720, 13_200))
    one_mile_at_60_mph_then_stop = reports(
        "time_s pos", (0, 10_560), (60, 5280), (240, 5280), vid=2, dir=1
    )
    rows = run(
        congestion.vehicle_miles_and_delay,
        two_miles_at_30_mph + one_mile_at_60_mph_then_stop,
    )
    assert [
        (*row[1:5], round(60 * row[5], 9), round(60 * row[6], 9)) for row in rows
    ] == [
        *(
            (0, mile_no, hour_start, 0.5, 1, 0.5)
            for mile_no, hour_start in [(0, 0), (1, 0), (1, 3600), (2, 3600)]
        ),
        (1, 1, 0, 1, 4, 3),
    ]


def test_toll_billing(spark, tmp_path):
    slow_reports = reports(
        "vid time_s", (11, 0), (11, 70), (12, 0), (13, 60), (14, 60), spd=39
    )
    entry_reports = reports(
        "time_s seg", (120, 50), (150, 50), (200, 49), (359, 50), (86_400, 50), spd=39
    )
    rows = [*slow_reports, *entry_reports, report(vid=2, time_s=359, lane=4)]

    statements_df = bill_tolls(
        create_reports_df(spark, rows), str(tmp_path / "tolls")
    ).filter("vid < 10")

    assert collect_sorted_rows(statements_df) == [
        (1, 0, 3, 2, 26, 26),
        (1, 86_400, 1, 0, 0, 26),
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/tolls/charges")) == [
        (1, 120, 0, 0, 50, 8),
        (1, 359, 0, 0, 50, 18),
    ]
    prices_df = spark.read.parquet(f"{tmp_path}/tolls/prices").select(
        "minute_start", "toll_cents"
    )
    assert collect_sorted_rows(prices_df) == [(120, 8), (180, 18), (240, 18), (300, 18)]


def test_feed_repair(spark, tmp_path):
    track_with_gap = reports(
        "time_s spd lane seg pos",
        (0, 50, 0, 0, 4000),
        (0, 51, 0, 0, 4000),
        (70, 40, 2, 1, 8000),
    )
    conflicting_positions = reports(
        "time_s pos", (0, 0), (60, 10), (60, 20), (120, 30), vid=2, seg=0
    )
    reports_df = create_reports_df(
        spark,
        [
            *track_with_gap,
            *conflicting_positions,
            report(spd=101),
            report(pos=0),
            report(lane=None),
        ],
    )

    repaired_df = write_repaired_feed(reports_df, str(tmp_path / "feed"))

    assert repaired_df.filter("NOT is_filled").count() == 6
    assert collect_sorted_rows(repaired_df.filter("is_filled")) == [
        (30, 1, 45, 0, 1, 0, 1, 5714, True),
        (60, 1, 41, 0, 1, 0, 1, 7428, True),
    ]
    reasons_df = spark.read.parquet(f"{tmp_path}/feed/quarantine").select("reason")
    assert collect_sorted_rows(reasons_df) == [
        ("impossible_spd",),
        ("missing_field",),
        ("pos_outside_seg",),
    ]


def test_incident_speed_impact(run):
    incident_log = [(1, 0, 0, 50, 2000, 2100, "crash", None)] * 2
    incident_log += [
        (2, 0, 1, 50, 0, 9, None, None),
        (3, 0, 0, 50, 0, None, None, None),
    ]
    before = [(1, 199, 50, 1), (1, 200, 46, 60), (1, 1999, 50, 63)]
    during = [(1, 2000, 50, 4), (1, 2001, 50, 5), (2, 2099, 46, 7)]
    outside = [(3, 2100, 50, 1), (3, 2050, 45, 1), (3, 2050, 51, 1)]
    rows = reports("vid time_s seg spd", *before, *during, *outside)
    assert run(incidents.incident_speed_impact, rows, incident_log=incident_log) == [
        (1, 2, 3, 61, 5, 2),
        (2, 0, 0, None, None, 0),
    ]


def test_origin_destination_matrix(run):
    trips = [
        (0, 0, 1),
        (100, 4, 3),
        (130, 0, 1),
        (430, 2, 2),
        (431, 4, 3),
        (500, 0, 1),
        (801, 4, 3),
    ]
    assert run(
        movements.origin_destination_matrix, reports("time_s lane seg", *trips)
    ) == [(0, 1, 0, 3, 2, 200, 301)]


def test_expressway_transfers(run):
    rows = reports(
        "time_s xway seg", (0, 0, 1), (90, 1, 3), (181, 0, 3), (200, 1, 3), (230, 2, 6)
    )
    assert run(movements.expressway_transfers, rows) == [(0, 1, 3, 2, 1)]


def test_manoeuvre_hotspots(run):
    steps = [(0, 1, 80), (30, 2, 60), (60, 2, 41), (90, 3, 41), (120, 3, 41)]
    rows = reports("time_s lane spd", *steps, (151, 1, 0), (160, 4, 0))
    assert run(movements.manoeuvre_hotspots, rows) == [(0, 0, 50, 4, 2, 1, 0.5)]


def test_cloned_vehicle_ids(run):
    three_jumps = reports(
        "time_s seg", (3530, 0), (3560, 2), (3589, 4), (3619, 1), (3620, 90)
    )
    two_jumps = reports("time_s seg", (0, 0), (30, 90), (60, 0), vid=2)
    assert run(identities.cloned_vehicle_ids, three_jumps + two_jumps) == [
        (1, 5, 3, 3589, 3620)
    ]


def test_frequent_vehicle_ids(run):
    rows = [report(vid=vid, spd=None) for vid in [*range(2500), 7, 7, *[None] * 5000]]
    assert run(identities.frequent_vehicle_ids, rows) == [(7, 3)]


def test_report_field_audit(run):
    rows = reports("spd pos", (101, 527_999), (100, 528_000), (None, -1), lane=None)
    audit = {row[1]: row[2:] for row in run(quality.report_field_audit, rows)}
    assert len(audit) == 8
    assert [audit[name] for name in ("spd", "pos", "lane", "vid")] == [
        (3, 1, 1, 100, 101),
        (3, 0, 2, -1, 528_000),
        (3, 3, 0, None, None),
        (3, 0, 0, 1, 1),
    ]


def test_repeated_report_audit(run):
    rows = reports(
        "vid spd received_s",
        (1, None, 5),
        (1, None, 9),
        (1, 50, 7),
        (2, 50, 1),
        (None, 5, 1),
        (None, 5, 1),
    )
    assert run(quality.repeated_report_audit, rows) == [(1, 0, 3, 2, 5, 9)]


def test_feed_silences(run):
    rows = reports("time_s xway", (0, 0), (600, 0), (1201, 0), (900, 1), (LONG_MIN, 1))
    assert run(quality.feed_silences, rows) == [
        (0, 600, 1201, 601),
        (1, LONG_MIN, 900, None),
    ]


ARRIVALS = reports(
    "time_s received_s delivery_no",
    (3660, 1, 1),
    (10, 1, 1),
    (20, 2, 2),
    (3650, 3, 2),
    (3650, 3, 2),
)


def test_late_report_losses(run):
    assert run(quality.late_report_losses, ARRIVALS) == [
        *(
            (0, allowed_lateness_s, 2, int(allowed_lateness_s <= 60))
            for allowed_lateness_s in (0, 60, 600, 3600, 21_600)
        ),
        *(
            (3600, allowed_lateness_s, 3, 0)
            for allowed_lateness_s in (0, 60, 600, 3600, 21_600)
        ),
    ]


def test_event_time_disorder(run):
    assert run(quality.event_time_disorder, ARRIVALS) == [
        (0, 1, 2, 0, 0, 0),
        (0, 2, 3, 3, 3640, 3660),
    ]
