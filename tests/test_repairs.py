"""Test feed repair: scan counts, shuffle counts and handling of duplicate or invalid rows."""

import pytest
from pyspark.sql import functions as F

from milepost.analytics.repairs import deduplicate_reports
from milepost.jobs import derived_tables
from milepost.jobs.derived_tables import write_repaired_feed
from milepost.plans.ingestion import feed_repair_job
from tests.support import (
    round_trip_parquet,
    assert_matches_sql,
    count_shuffles,
    executed_plans,
    report,
    create_reports_df,
    collect_sorted_rows,
    rows_read,
)


def test_deduplication_and_gap_filling_share_one_scan(spark, tmp_path):
    rows = [
        report(vid=vid, time_s=time_s) for vid in range(100) for time_s in (0, 0, 60)
    ]
    reports_df = round_trip_parquet(create_reports_df(spark, rows), tmp_path / "rows")

    with rows_read(spark) as stage_row_counts, executed_plans(spark) as plans:
        repaired_df = write_repaired_feed(reports_df, str(tmp_path / "feed"))

    assert collect_sorted_rows(repaired_df.groupBy("is_filled").count()) == [
        (False, 200),
        (True, 100),
    ]
    assert (
        sum(stage_row_counts) == 2 * 300
    ), "once for the quarantine and once for the reports"
    assert count_shuffles(plans, "pos") == 0


def test_duplicate_and_invalid_rows_do_not_create_conflicting_positions(
    spark, tmp_path
):
    start_rows = [
        report(spd=40, lane=3),
        report(spd=40, lane=2),
        report(spd=41),
        *[report(pos=None)] * 2,
    ]
    end_rows = [
        *[report(time_s=60, spd=60, pos=266_000)] * 3,
        report(time_s=60, spd=-1),
    ]
    null_key_rows = [report(vid=None), report(vid=None, time_s=60), report(time_s=None)]

    repaired_df = write_repaired_feed(
        create_reports_df(spark, start_rows + end_rows + null_key_rows),
        str(tmp_path / "feed"),
    )

    assert collect_sorted_rows(
        repaired_df.select("time_s", "spd", "lane", "pos", "is_filled")
    ) == [
        (0, 40, 2, 264_000, False),
        (30, 50, 2, 265_000, True),
        (60, 60, 1, 266_000, False),
    ]
    assert spark.read.parquet(f"{tmp_path}/feed/quarantine").count() == 6


@pytest.mark.parametrize("crowded", [False, True])
def test_deduplication_treats_null_keys_as_equal_and_sorts_null_readings_first(
    spark, crowded
):
    rows = [
        report(pos=None, spd=9),
        report(pos=None, spd=8),
        report(spd=None),
        report(),
        *[report(vid=None)] * 2,
    ]
    deduplicated_df = deduplicate_reports(
        create_reports_df(spark, rows), crowded=crowded
    ).select("vid", "pos", "spd")
    assert collect_sorted_rows(deduplicated_df) == [
        (None, 264_000, 50),
        (1, None, 8),
        (1, 264_000, None),
    ]


def test_empty_feed_writes_empty_quarantine_and_reports_tables(spark, tmp_path):
    parquet_df = round_trip_parquet(create_reports_df(spark, []), tmp_path / "rows")
    for n, empty_df in enumerate(
        [parquet_df, parquet_df.limit(0), create_reports_df(spark, [])]
    ):
        write_repaired_feed(empty_df, f"{tmp_path}/{n}")
        assert [
            spark.read.parquet(f"{tmp_path}/{n}/{name}").count()
            for name in ("quarantine", "reports")
        ] == [0, 0]


@pytest.mark.parametrize(("n_seconds", "is_combined"), [(1, True), (3600, False)])
def test_partial_aggregation_is_used_only_for_skewed_timestamps(
    spark, tmp_path, n_seconds, is_combined
):
    spd = F.when(F.col("id") >= 20_000, 50).alias("spd")
    times_df = spark.range(100_000).select(
        (F.col("id") % n_seconds).alias("time_s"), spd
    )
    reports_df = times_df.crossJoin(
        create_reports_df(spark, [report()]).drop("time_s", "spd")
    )

    with executed_plans(spark) as plans:
        repaired_df = write_repaired_feed(reports_df, str(tmp_path / "feed"))

    assert repaired_df.count() == n_seconds
    assert spark.read.parquet(f"{tmp_path}/feed/quarantine").count() == 20_000
    assert any("partial_min" in plan for plan in plans) == is_combined


def test_repair_with_skew_handling_matches_sql(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(derived_tables, "CROWDED_SECOND_REPORTS", 0)
    assert_matches_sql(
        feed_repair_job(spark, awkward_dir), feed_repair_job, awkward_dir
    )
