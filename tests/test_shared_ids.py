import random

from pyspark.sql import functions as F

from milepost.analytics import shared_ids
from milepost.analytics.shared_ids import (
    find_shared_ids,
    split_shared_ids,
    split_tracks,
)
from milepost.analytics.trips import MAX_TRIP_GAP_S
from milepost.analytics.vehicles import find_cloned_ids
from milepost.plans import identities
from milepost.schema import READING_FIELDS
from milepost.sources.tables import load_reports
from tests.awkward_tables import write_tables
from tests.support import report, create_reports_df, collect_sorted_rows

TRACK_KEY = ["track_start_s", "track_no"]


def make_vehicle_reports(
    vid: int,
    times: list[int],
    spd: int,
    start_pos: int,
    direction: int = 0,
    xway: int = 0,
) -> list[tuple]:
    positions = (
        start_pos + (1 - 2 * direction) * spd * time_s * 5280 // 3600
        for time_s in times
    )
    return [
        report(
            vid=vid,
            time_s=time_s,
            spd=spd,
            xway=xway,
            dir=direction,
            seg=pos // 5280,
            pos=pos,
        )
        for time_s, pos in zip(times, positions)
    ]


def test_vehicles_sharing_an_id_get_separate_average_speeds(spark):
    report_times = list(range(0, 600, 30))
    slow = make_vehicle_reports(1, report_times, 40, 100_000)
    overtaking = make_vehicle_reports(1, report_times, 80, 85_000)
    with_jitter_and_gaps = make_vehicle_reports(
        1, [5, 36, 65, 125, 215, 244], 60, 400_000, direction=1
    )
    changing_expressway = make_vehicle_reports(
        1, report_times[1:9], 50, 300_000
    ) + make_vehicle_reports(1, report_times[9:], 50, 300_000, xway=3)
    unshared = make_vehicle_reports(2, report_times, 70, 0)
    rows = (
        slow + slow + overtaking + with_jitter_and_gaps + changing_expressway + unshared
    )

    tracks_df = split_shared_ids(create_reports_df(spark, rows))

    assert collect_sorted_rows(
        tracks_df.groupBy(
            "vid", *TRACK_KEY, "track_reports", "track_avg_spd", "spd"
        ).count()
    ) == [
        (1, 0, 1, 20, 40, 40, 20),
        (1, 0, 2, 20, 80, 80, 20),
        (1, 5, 1, 6, 60, 60, 6),
        (1, 30, 1, 19, 50, 50, 19),
    ]


def test_splits_brief_and_side_by_side_id_sharing_but_not_outliers_or_transfers(
    spark, tmp_path
):
    report_times = list(range(0, 600, 30))
    side_by_side = make_vehicle_reports(
        1, report_times, 55, 100_000
    ) + make_vehicle_reports(1, [t + 9 for t in report_times], 70, 100_000, xway=1)
    brief_overlap = make_vehicle_reports(2, [100, 130], 60, 0) + make_vehicle_reports(
        2, [125, 155], 60, 400_000, direction=1
    )
    with_outlier = [
        *make_vehicle_reports(3, [0, 30, 90, 120], 60, 0),
        report(vid=3, time_s=60, xway=7, seg=90),
    ]
    transfer = make_vehicle_reports(4, [0, 30, 60], 60, 0) + make_vehicle_reports(
        4, [89, 120, 150], 60, 0, xway=1
    )
    data_dir = write_tables(
        tmp_path,
        {"position_reports": side_by_side + brief_overlap + with_outlier + transfer},
    )

    tracks_df = identities.shared_id_track_split(spark, data_dir).select(
        "vid", "track_start_s", "track_reports", "spd"
    )

    assert collect_sorted_rows(tracks_df.distinct()) == [
        (1, 0, 20, 55),
        (1, 9, 20, 70),
        (2, 100, 2, 60),
        (2, 125, 2, 60),
    ]


def test_builds_full_tracks_only_for_ambiguous_ids(spark, monkeypatch):
    report_times = list(range(0, 1200, 30))
    unshared = make_vehicle_reports(1, report_times, 60, 0)
    side_by_side = make_vehicle_reports(2, report_times, 60, 0) + make_vehicle_reports(
        2, report_times, 60, 0, xway=1
    )
    with_jumps = [
        report(vid=3, time_s=900 * step, seg=90 * (step % 2)) for step in range(4)
    ]
    checked_ids = []

    def spy_find_cloned_ids(reports, min_jumps):
        checked_ids.extend(collect_sorted_rows(reports.select("vid").distinct()))
        return find_cloned_ids(reports, min_jumps)

    monkeypatch.setattr(shared_ids, "find_cloned_ids", spy_find_cloned_ids)
    assert collect_sorted_rows(
        find_shared_ids(create_reports_df(spark, unshared + side_by_side + with_jumps))
    ) == [(2,), (3,)]
    assert checked_ids == [(3,)]


def test_prefilter_retains_all_cloned_ids(spark):
    rng = random.Random(7)
    rows = [
        report(
            vid=vid,
            time_s=rng.randrange(-15, 15) * step_s,
            seg=rng.choice([-2, -1, 0, 1, 2, 3, 5, 255]),
        )
        for vid, step_s in enumerate([1, 10, 30, 200] * 500)
        for _ in range(rng.randrange(4, 9))
    ]
    reports_df = create_reports_df(spark, rows)

    cloned_ids = set(collect_sorted_rows(find_cloned_ids(reports_df).select("vid")))

    assert len(cloned_ids) > 500 and cloned_ids <= set(
        collect_sorted_rows(find_shared_ids(reports_df))
    )


def test_every_cloned_id_is_split(spark, traffic_dir):
    cloned_ids, split_ids = (
        set(plan(spark, traffic_dir).select("vid").distinct().collect())
        for plan in (identities.cloned_vehicle_ids, identities.shared_id_track_split)
    )
    assert (
        cloned_ids and cloned_ids <= split_ids and len(split_ids) <= 2 * len(cloned_ids)
    )


def test_recovers_trips_when_all_vehicles_share_one_id(spark, traffic_dir):
    reports_df = load_reports(spark, traffic_dir)
    unshared_df = reports_df.join(find_shared_ids(reports_df), "vid", "left_anti")
    expected_pdf = (
        unshared_df.toPandas()
        .drop_duplicates(["time_s", *READING_FIELDS])
        .sort_values(["vid", "time_s"])
    )
    is_entry = (expected_pdf.lane == 0) & (expected_pdf.lane.shift() != 0)
    expected_pdf["trip"] = (
        (expected_pdf.vid.diff() != 0)
        | (expected_pdf.time_s.diff() > MAX_TRIP_GAP_S)
        | is_entry
    ).cumsum()

    tracks_pdf = (
        split_tracks(unshared_df.withColumn("vid", F.lit(0).cast("long")))
        .drop("vid")
        .toPandas()
    )

    assert len(tracks_pdf) == len(expected_pdf)
    overlap_counts = tracks_pdf.merge(expected_pdf).groupby([*TRACK_KEY, "trip"]).size()
    assert overlap_counts.groupby(TRACK_KEY).max().sum() > 0.99 * len(
        expected_pdf
    ), "tracks mix vehicles"
    assert overlap_counts.groupby("trip").max().sum() > 0.95 * len(
        expected_pdf
    ), "trips are broken up"
