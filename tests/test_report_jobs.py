import random

import pytest

from milepost import reports
from milepost.jobs.reports import (
    run_all_reports,
    run_exit_lane_counts,
    run_segment_speeds,
    run_speeding_report,
)
from milepost.operators.aggregates import hourly_speeds, passages
from milepost.operators.parsing import parse_lines, filter_valid_reports
from milepost.reports import SpeedZone
from milepost.sources.quarantine import InvalidLineError
from tests import worked_example as example
from tests.support import (
    read_csv_lines,
    create_df,
    report,
    create_reports_df,
    collect_sorted_rows,
    write_lines,
)

# Synthetic malformed line that would not match any report's filter even if it were valid.
CORRUPT_LINE = "1,2,x,0,1,1,5,6"


@pytest.fixture
def feed(tmp_path):
    write_lines(tmp_path / "feed" / "a.txt", example.FEED[::2])
    write_lines(
        tmp_path / "feed" / "nested" / "b.txt", [*example.FEED[1::2], CORRUPT_LINE]
    )
    return str(tmp_path / "feed")


def test_run_all_reports_writes_four_reports_and_quarantines_each_invalid_line_once(
    spark, feed, tmp_path
):
    run_all_reports(spark, feed, str(tmp_path / "out"), example.ZONE, example.SEGMENT)

    assert read_csv_lines(tmp_path / "out" / "exit_counts") == example.EXIT_COUNTS
    assert read_csv_lines(tmp_path / "out" / "speeders") == example.SPEEDERS
    assert read_csv_lines(tmp_path / "out" / "vehicle_averages") == example.AVERAGES
    assert read_csv_lines(tmp_path / "out" / "fastest_vehicles") == example.FASTEST
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    ) == [(CORRUPT_LINE, "not_integer", 3)]


def test_empty_feed_writes_empty_reports(spark, tmp_path):
    run_all_reports(
        spark,
        write_lines(tmp_path / "empty.csv", []),
        f"{tmp_path}/out",
        example.ZONE,
        example.SEGMENT,
    )
    assert len(list((tmp_path / "out").glob("*/_SUCCESS"))) == 5
    assert read_csv_lines(tmp_path / "out") == []


def test_strict_mode_fails_before_writing_anything(spark, feed, tmp_path):
    with pytest.raises(InvalidLineError, match="not_integer in field 3"):
        run_exit_lane_counts(spark, feed, str(tmp_path / "out" / "counts"), strict=True)
    assert not (tmp_path / "out").exists()


def test_strict_mode_accepts_single_valid_file(spark, tmp_path):
    file = write_lines(tmp_path / "clean.csv", example.FEED)
    run_speeding_report(
        spark, file, str(tmp_path / "speeders"), example.ZONE, strict=True
    )
    assert read_csv_lines(tmp_path / "speeders") == example.SPEEDERS


def test_rejects_existing_output_before_writing_anything(spark, feed, tmp_path):
    (tmp_path / "out" / "fastest_vehicles").mkdir(parents=True)
    with pytest.raises(FileExistsError, match="fastest_vehicles"):
        run_all_reports(
            spark, feed, str(tmp_path / "out"), example.ZONE, example.SEGMENT
        )
    assert [path.name for path in (tmp_path / "out").rglob("*")] == ["fastest_vehicles"]


def test_rejects_duplicate_output_paths(spark, feed, tmp_path):
    with pytest.raises(ValueError, match="must differ"):
        run_segment_speeds(
            spark, feed, f"{tmp_path}/out", f"{tmp_path}/out/", example.SEGMENT
        )


@pytest.mark.parametrize("window_s", [0, -60])
def test_speed_zone_requires_positive_window(window_s):
    with pytest.raises(ValueError, match="window"):
        SpeedZone(60, window_s, 10, 12)


def test_speed_zone_with_reversed_bounds_matches_no_rows(spark):
    assert (
        SpeedZone(0, 60, 51, 49)
        .passages(create_reports_df(spark, [report(seg=50)]))
        .isEmpty()
    )


def test_reports_do_not_depend_on_order_or_partitioning(spark):
    lines = random.Random(0).sample(example.FEED, len(example.FEED))
    reports_df = filter_valid_reports(
        parse_lines(create_df(spark, zip(lines), "raw_line string"))
    ).repartition(5)
    definitions = (
        reports.exit_lane_report(),
        reports.speeding_report(example.ZONE),
        reports.segment_report(11),
    )

    output_dfs = [
        df for definition in definitions for df in definition.over(reports_df)
    ]

    csv_lines = [
        sorted(",".join(map(str, row)) for row in df.collect()) for df in output_dfs
    ]
    assert csv_lines == [
        example.EXIT_COUNTS,
        example.SPEEDERS,
        example.AVERAGES,
        example.FASTEST,
    ]


@pytest.mark.parametrize("window_s", [3600, 2**31, 2**62])
def test_first_and_last_reports_are_ordered_by_time_then_expressway(spark, window_s):
    sort_keys = [(-2, 2**31 - 1), (-2, 7), (-1, -(2**31)), (-1, -5)]
    reports_df = create_reports_df(
        spark,
        [report(time_s=time_s, xway=xway, spd=time_s) for time_s, xway in sort_keys],
    )

    assert collect_sorted_rows(passages(reports_df, window_s)) == [
        (-window_s, 1, -2, 7, -1)
    ]
    assert collect_sorted_rows(hourly_speeds(reports_df)) == [(-3600, 1, -5, -1, 4, -1)]
