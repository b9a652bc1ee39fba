"""Tests for jobs that persist tables: idempotent reruns and recovery from interrupted writes."""

import shutil

import pytest
from pyspark.sql import functions as F

from milepost.jobs import hourly_speeds, ingest
from milepost.jobs.derived_tables import store_vehicle_speeds
from milepost.jobs.hourly_speeds import upsert_deliveries
from milepost.jobs.zones import run_zone_reports
from milepost.sources import upsert
from milepost.sources.quarantine import InvalidLineError
from milepost.sources.tables import TABLE_SCHEMAS
from milepost.sources.upsert import ChangeTable, UpsertTable, prune_partitions
from tests.support import (
    round_trip_parquet,
    count_shuffles,
    read_csv_lines,
    executed_plans,
    fail_once,
    create_df,
    report,
    create_reports_df,
    collect_sorted_rows,
    rows_read,
)

COUNTERS_SCHEMA = "key int, n bigint, part int"


def add_up(rows):
    return rows.groupBy("part", "key").agg(F.sum("n").alias("n"))


def list_data_files(directory) -> set[str]:
    return {file.name for file in directory.rglob("*.parquet")}


def create_lines_df(spark, lines: list[tuple[str, int]], delivery_no: int = 1):
    rows = [
        (100 * delivery_no + index, *line, delivery_no)
        for index, line in enumerate(lines)
    ]
    return create_df(spark, rows, TABLE_SCHEMAS["report_lines"])


def make_max_upsert(spark, rows: list[tuple]):
    """Return a merge function that upserts the given rows, keeping the maximum value of each counter."""
    changes_df = create_df(spark, rows, COUNTERS_SCHEMA)

    def merge_changes(existing_df):
        affected_df = prune_partitions(existing_df, changes_df.select("part"))
        return (
            affected_df.union(changes_df)
            .groupBy("key", "part")
            .agg(F.max("n").alias("n"))
        )

    return merge_changes


@pytest.fixture
def counters(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path / "counters"), COUNTERS_SCHEMA, "part")
    table.create(create_df(spark, [(1, 1, 0), (2, 1, 1), (3, 1, 1)], COUNTERS_SCHEMA))
    return table


def test_upsert_rewrites_only_affected_partitions(spark, counters, tmp_path):
    unaffected_files = list_data_files(tmp_path / "counters" / "part=0")
    counters.revise(make_max_upsert(spark, [(2, 6, 1), (4, 5, 2)]))

    assert collect_sorted_rows(spark.read.parquet(counters.path)) == [
        (1, 1, 0),
        (2, 6, 1),
        (3, 1, 1),
        (4, 5, 2),
    ]
    assert list_data_files(tmp_path / "counters" / "part=0") == unaffected_files
    assert not list_data_files(tmp_path / "counters" / "_staged")


def test_new_partitions_are_written_only_once(spark, counters, monkeypatch):
    monkeypatch.setattr(
        upsert,
        "replace_partitions",
        lambda *_: pytest.fail("the rows were written again"),
    )
    counters.revise(make_max_upsert(spark, [(4, 5, 2), (5, 1, None)]))

    assert collect_sorted_rows(counters.read()) == [
        (1, 1, 0),
        (2, 1, 1),
        (3, 1, 1),
        (4, 5, 2),
        (5, 1, None),
    ]


def test_upsert_recovers_from_failure_between_partition_moves(
    spark, counters, tmp_path, monkeypatch
):
    fail_once(monkeypatch, upsert.storage, "move", after_call=1)
    with pytest.raises(RuntimeError, match="stopped by the test"):
        counters.revise(make_max_upsert(spark, [(2, 6, 1), (4, 5, 2), (5, 7, 3)]))

    counters.revise(make_max_upsert(spark, [(6, 1, 3)]))

    assert collect_sorted_rows(counters.read()) == [
        (1, 1, 0),
        (2, 6, 1),
        (3, 1, 1),
        (4, 5, 2),
        (5, 7, 3),
        (6, 1, 3),
    ]
    assert not list_data_files(tmp_path / "counters" / "_staged")


def test_upsert_restores_partition_lost_in_interrupted_overwrite(
    spark, counters, tmp_path, monkeypatch
):
    fail_once(monkeypatch, upsert, "replace_partitions", after_call=1)
    with pytest.raises(RuntimeError, match="stopped by the test"):
        counters.revise(make_max_upsert(spark, [(2, 6, 1)]))
    shutil.rmtree(tmp_path / "counters" / "part=1")

    counters.revise(make_max_upsert(spark, [(3, 11, 1)]))

    assert collect_sorted_rows(counters.read()) == [(1, 1, 0), (2, 6, 1), (3, 11, 1)]
    assert not list_data_files(tmp_path / "counters" / "_staged")


def test_change_batches_apply_exactly_once_across_failures_and_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(upsert, "MIN_DELTAS", 2)
    table = ChangeTable(spark, str(tmp_path / "counters"), COUNTERS_SCHEMA, add_up)
    for batch_id in range(8):
        changes_df = create_df(
            spark, [(0, 1, 0), (batch_id + 1, 1, 0)], COUNTERS_SCHEMA
        )
        with monkeypatch.context() as skip_marker_patch:
            skip_marker_patch.setattr(upsert.storage, "write_marker", lambda *_: None)
            table.upsert(batch_id, changes_df)
        table.upsert(batch_id, changes_df)
        table.upsert(batch_id, changes_df)

    assert collect_sorted_rows(table.read().select("key", "n")) == [
        (0, 8),
        *((key, 1) for key in range(1, 9)),
    ]
    assert table.versions().count() == 10


def test_partition_pruning_handles_many_partition_values(spark, tmp_path, capsys):
    table = UpsertTable(spark, str(tmp_path / "counters"), COUNTERS_SCHEMA, "part")
    table.create(
        create_df(
            spark, [(1, 1, 0), (2, 1, 1), (3, 1, 2), (4, 1, None)], COUNTERS_SCHEMA
        )
    )
    pruned_df = prune_partitions(
        table.read(), create_df(spark, zip([None, *range(1, 4000, 2)]), "part int")
    )

    assert collect_sorted_rows(pruned_df) == [(2, 1, 1), (4, 1, None)]
    pruned_df.explain()
    assert "PartitionFilters: [(part" in capsys.readouterr().out


def test_ingest_adds_late_reports_to_their_hour_and_is_idempotent(spark, tmp_path):
    table_path = str(tmp_path / "reports")
    ingest.ingest_lines(
        create_lines_df(spark, [("10,1,50,0,1,0,5,6", 10), ("junk", 10)]), table_path
    )
    late_df = create_lines_df(
        spark,
        [("20,2,50,0,1,0,5,6", 4000), ("3600,2,50,0,1,0,5,6", 4000), ("", 4000)],
        delivery_no=2,
    )
    for _ in range(2):
        stored_df = ingest.ingest_lines(late_df, table_path)

    assert collect_sorted_rows(stored_df.select("time_s", "hour_start")) == [
        (10, 0),
        (20, 0),
        (3600, 3600),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{table_path}_quarantine").select("raw_line")
    ) == [("",), ("junk",)]
    with pytest.raises(InvalidLineError):
        ingest.ingest_lines(late_df, table_path, strict=True)


def test_corrected_delivery_fully_replaces_previous_version(spark, tmp_path):
    table_path = str(tmp_path / "reports")
    ingest.ingest_lines(
        create_lines_df(spark, [("20,2,50,0,1,0,5,6", 10)], delivery_no=2), table_path
    )
    ingest.ingest_lines(
        create_lines_df(spark, [("10,1,50,0,1,0,5,6", 10), ("junk", 10)]), table_path
    )

    stored_df = ingest.ingest_lines(
        create_lines_df(spark, [("7210,1,50,0,1,0,5,6", 10)]), table_path
    )

    assert collect_sorted_rows(stored_df.select("time_s", "delivery_no")) == [
        (20, 2),
        (7210, 1),
    ]
    assert spark.read.parquet(f"{table_path}_quarantine").count() == 0


def test_invalid_line_does_not_rewrite_archive(spark, tmp_path):
    ingest.create_archive(
        create_reports_df(spark, [report()]), str(tmp_path / "archive")
    )
    files_before = list_data_files(tmp_path / "archive")
    ingest.merge_into_archive(
        create_lines_df(spark, [("12", 0)]), str(tmp_path / "archive")
    )
    assert list_data_files(tmp_path / "archive") == files_before


def test_archive_create_and_merge_each_shuffle_reports_once(spark, tmp_path):
    archive_path = str(tmp_path / "archive")
    initial_rows = [
        report(spd=60, received_s=5),
        report(spd=40, received_s=4),
        report(time_s=3600, received_s=5),
    ]
    corrections = [
        ("0,1,80,0,1,0,5,6", 6),
        ("0,1,70,0,1,0,5,6", 6),
        ("3600,1,10,0,1,0,5,6", 5),
    ]

    with executed_plans(spark) as plans:
        ingest.create_archive(create_reports_df(spark, initial_rows), archive_path)
        merged_df = ingest.merge_into_archive(
            create_lines_df(spark, [*corrections, ("7200,1,30,0,1,0,5,6", 0)]),
            archive_path,
        )

    outcomes = collect_sorted_rows(merged_df.select("time_s", "spd", "outcome"))
    assert outcomes == [(0, 70, "updated"), (3600, 50, "kept"), (7200, 30, "inserted")]
    assert count_shuffles(plans, "time_s") == 2
    assert (
        count_shuffles(plans, "hour_start") == 1
    ), "only the list of touched hours is shuffled by hour"


def test_merge_scans_lines_once_and_avoids_count_only_report_scans(spark, tmp_path):
    archive_path = str(tmp_path / "archive")
    reports_df = round_trip_parquet(
        create_reports_df(spark, [report(vid=vid) for vid in range(1000)]),
        tmp_path / "reports",
    )
    raw_lines = ["junk", *(f"0,{vid},70,0,1,0,5,6" for vid in range(900, 1199))]
    lines_df = round_trip_parquet(
        create_lines_df(spark, [(line, 1) for line in raw_lines]), tmp_path / "lines"
    )

    with rows_read(spark) as create_row_counts:
        ingest.create_archive(reports_df, archive_path)
    with rows_read(spark) as merge_row_counts:
        ingest.merge_into_archive(lines_df, archive_path)

    assert (
        sum(create_row_counts) == 2 * 1000
    ), "once to find the ranges of time, and once to fill them"
    assert merge_row_counts.count(300) == 1
    assert (
        sum(n_rows >= 1000 for n_rows in merge_row_counts) == 3
    ), "the same two passes, and the copy of the staged hour"


def test_merge_handles_nulls_duplicates_and_empty_input(spark, tmp_path):
    archive_path = str(tmp_path / "archive")
    ingest.create_archive(
        round_trip_parquet(create_reports_df(spark, []), tmp_path / "reports"),
        archive_path,
    )
    assert (
        ingest.merge_into_archive(create_lines_df(spark, []), archive_path).count() == 0
    )
    # The malformed lines are synthetic test data.
    raw_lines = [
        "0,1,70,0,1,0,5,6",
        "0,1,70,0,1,0,5,6",
        None,
        "",
        "0,,70,0,1,0,5,6",
        "-1,+2,70,0,1,0,5,6,x",
    ]
    lines_df = create_lines_df(spark, [(line, 1) for line in raw_lines])

    with pytest.raises(InvalidLineError):
        ingest.merge_into_archive(lines_df, archive_path, strict=True)
    assert not list_data_files(tmp_path / "archive")
    for _ in range(2):
        merged_df = ingest.merge_into_archive(lines_df, archive_path)
        assert collect_sorted_rows(merged_df.select("time_s", "vid", "outcome")) == [
            (-1, 2, "inserted"),
            (0, 1, "inserted"),
        ]
        assert collect_sorted_rows(
            spark.read.parquet(f"{archive_path}_quarantine")
        ) == [
            (103, "", 1, "too_few_fields", None, 1),
            (104, "0,,70,0,1,0,5,6", 1, "not_integer", 2, 1),
        ]


def test_merge_can_be_retried_after_failure(spark, tmp_path, monkeypatch):
    archive_path = str(tmp_path / "archive")
    ingest.create_archive(
        create_reports_df(spark, [report(vid=vid, received_s=5) for vid in (1, 2, 3)]),
        archive_path,
    )
    lines_df = create_lines_df(
        spark,
        [("0,1,70,0,1,0,5,6", 6), ("0,2,10,0,1,0,5,6", 5), ("0,4,70,0,1,0,5,6", 0)],
    )
    expected = [
        (1, 70, "updated"),
        (2, 50, "kept"),
        (3, 50, "kept"),
        (4, 70, "inserted"),
    ]

    fail_once(monkeypatch, upsert, "replace_partitions", after_call=1)
    with pytest.raises(RuntimeError, match="stopped by the test"):
        ingest.merge_into_archive(lines_df, archive_path)

    assert (
        collect_sorted_rows(
            ingest.merge_into_archive(lines_df, archive_path).select(
                "vid", "spd", "outcome"
            )
        )
        == expected
    )
    with pytest.raises(FileExistsError):
        ingest.create_archive(create_reports_df(spark, [report()]), archive_path)


def test_late_delivery_updates_its_hour_exactly_once_across_failures_and_reruns(
    spark, tmp_path, monkeypatch
):
    first_delivery = [report(vid=1, spd=80), report(vid=2, spd=70)]
    late_delivery = [report(vid=1, spd=41, time_s=30, delivery_no=2)]
    table_path = str(tmp_path / "speeds")

    assert collect_sorted_rows(
        upsert_deliveries(create_reports_df(spark, first_delivery), table_path, 50)
    ) == [
        (0, 1, 0, 1, 80, 1, True),
        (0, 2, 0, 1, 70, 1, False),
    ]
    fail_once(monkeypatch, hourly_speeds, "replace_partitions", after_call=1)
    with pytest.raises(RuntimeError, match="stopped by the test"):
        upsert_deliveries(create_reports_df(spark, late_delivery), table_path, 50)
    for _ in range(2):
        assert collect_sorted_rows(
            upsert_deliveries(
                create_reports_df(spark, first_delivery + late_delivery), table_path, 50
            )
        ) == [
            (0, 1, 0, 2, 60, 2, False),
            (0, 2, 0, 1, 70, 1, True),
        ]


def test_partial_rerun_overwrites_only_selected_hours(spark, tmp_path):
    def create_hourly_reports_df(spd: int):
        return create_reports_df(
            spark, [report(time_s=time_s, spd=spd) for time_s in (0, 3600, 10_799)]
        )

    store_vehicle_speeds(create_hourly_reports_df(50), str(tmp_path / "speeds"))
    stored_df = store_vehicle_speeds(
        create_hourly_reports_df(70), str(tmp_path / "speeds"), hours=[0, 7200]
    )

    assert collect_sorted_rows(stored_df.select("hour_start", "avg_spd")) == [
        (0, 70),
        (3600, 50),
        (7200, 70),
    ]

    without_first_hour_df = store_vehicle_speeds(
        create_hourly_reports_df(90).filter("time_s > 0"),
        str(tmp_path / "speeds"),
        hours=[0, 3600],
    )
    assert collect_sorted_rows(
        without_first_hour_df.select("hour_start", "avg_spd")
    ) == [(3600, 90), (7200, 70)]


def test_output_is_partitioned_by_zone_and_invalid_zones_are_reported(
    spark, tmp_path, caplog
):
    zones = [
        (1, 49, 51, 60, 60),
        (2, 0, 99, 40, 60),
        (3, 0, 99, 40, 0),
        (4, 0, None, 40, 60),
    ]
    reports_df = create_reports_df(
        spark, [report(vid=10, spd=61, time_s=61), report(vid=2, spd=60, time_s=62)]
    )

    run_zone_reports(
        reports_df,
        create_df(spark, zones, TABLE_SCHEMAS["speed_zones"]),
        str(tmp_path / "out"),
    )

    assert read_csv_lines(tmp_path / "out" / "zone_id=1") == ["60,0,61,1,[ 10 ]"]
    assert read_csv_lines(tmp_path / "out" / "zone_id=2") == ["60,0,61,2,[ 2 - 10 ]"]
    skipped_zones = read_csv_lines(tmp_path / "out_skipped_zones")
    assert skipped_zones == [
        "3,0,99,40,0,window_not_positive",
        "4,0,,40,60,missing_setting",
    ]
    assert "out_skipped_zones" in caplog.text
