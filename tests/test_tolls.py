"""Tests for toll calculation across time bucket boundaries and for the size of its Spark tasks."""

from pyspark.sql import functions as F

from milepost.analytics.tolls import price_segments
from milepost.jobs.tolls import bill_tolls
from milepost.operators.tracks import build_track_points
from tests.support import (
    round_trip_parquet,
    count_shuffles,
    executed_plans,
    report,
    create_reports_df,
    collect_sorted_rows,
    rows_read,
)


def test_pricing_spans_hour_boundaries_with_single_shuffle(spark):
    vehicle_offsets = [
        (1, -300),
        (2, -120),
        (3, -60),
        (3, -30),
        (4, -1),
        (3, 0),
        (5, 59),
    ]
    for hour_start in (-3600, 0, 3600):
        points_df = create_reports_df(
            spark,
            [
                report(vid=vid, time_s=hour_start + offset_s, spd=20)
                for vid, offset_s in vehicle_offsets
            ],
        )
        with executed_plans(spark) as plans:
            prices = collect_sorted_rows(
                price_segments(points_df).select(
                    F.col("minute_start") - hour_start, "n_vehicles"
                )
            )

        assert prices == [(0, 4), (60, 4), (120, 4), (180, 4), (240, 3)]
        assert count_shuffles(plans, "seg") == 1


def test_partition_size_stays_bounded_for_large_input(spark):
    template_df = create_reports_df(spark, [report()]).drop("vid")
    points_df = build_track_points(
        spark.range(3_000_000).toDF("vid").crossJoin(template_df)
    )

    (max_partition_rows,) = (
        points_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()
    )

    assert max_partition_rows < 510_000


def test_billing_avoids_count_only_scans(spark, tmp_path):
    points = [
        report(vid=vid, time_s=time_s) for vid in range(100) for time_s in (0, 30, 60)
    ]
    reports_df = round_trip_parquet(
        create_reports_df(spark, points + points[:50]), tmp_path / "reports"
    )

    with rows_read(spark) as stage_row_counts:
        bill_tolls(reports_df, str(tmp_path / "tolls"))

    assert stage_row_counts.count(350) == 1
    assert (
        stage_row_counts.count(300) == 2
    ), "the points are read for the prices and for the entries"


def test_billing_handles_nulls_duplicates_and_empty_input(spark, tmp_path):
    slow_reports = [report(vid=vid, spd=10) for vid in (1, 2, 3, 3)]
    rows = [
        *slow_reports,
        *[report(vid=4, time_s=60)] * 2,
        *[report(vid=None, time_s=60)] * 2,
    ]

    statements_df = bill_tolls(
        round_trip_parquet(create_reports_df(spark, rows), tmp_path / "reports"),
        str(tmp_path / "tolls"),
    )

    assert collect_sorted_rows(statements_df) == [
        (None, 0, 1, 1, 2, 2),
        *((vid, 0, 1, 0, 0, 0) for vid in (1, 2, 3)),
        (4, 0, 1, 1, 2, 2),
    ]
    assert (
        bill_tolls(
            round_trip_parquet(create_reports_df(spark, []), tmp_path / "none"),
            str(tmp_path / "no_tolls"),
        ).count()
        == 0
    )
