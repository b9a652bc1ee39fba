import pytest
from pyspark.errors import StreamingQueryException

from milepost.sources import storage
from milepost.sources.quarantine import InvalidLineError
from milepost.streaming import reports as streams
from tests import worked_example as example
from tests.support import read_csv_lines, fail_once, collect_sorted_rows, write_lines


def make_exit_line(time_s: int) -> str:
    return f"{time_s},1,50,0,4,0,5,1"


@pytest.fixture
def feed(tmp_path):
    (tmp_path / "feed").mkdir()
    return tmp_path / "feed"


def write_delivery(feed_dir, delivery_no: int, lines: list[str]) -> None:
    """Write a delivery partition with one file per line."""
    for index, line in enumerate(lines):
        write_lines(feed_dir / f"delivery_no={delivery_no}" / f"{index}.txt", [line])


def test_appends_closed_hourly_windows_and_drops_late_reports(spark, feed, tmp_path):
    def run_stream(**options) -> list[str]:
        streams.stream_exit_lane_counts(
            spark, str(feed), str(tmp_path / "counts"), **options
        )
        return read_csv_lines(tmp_path / "counts")

    non_exit_line = "99999,1,50,0,1,0,5,1"
    write_delivery(
        feed,
        1,
        [
            make_exit_line(3600),
            make_exit_line(10),
            make_exit_line(0),
            make_exit_line(-1),
            non_exit_line,
            "junk",
        ],
    )
    assert run_stream(end_of_input=False) == ["0,0,4,2"]

    write_delivery(feed, 2, [make_exit_line(20), make_exit_line(3700)])
    assert run_stream() == ["0,0,4,2", "3600,0,4,2"]
    assert run_stream() == ["0,0,4,2", "3600,0,4,2"]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/counts_quarantine")) == [
        ("junk", "too_few_fields", None, 1, 0)
    ]

    write_delivery(feed, 3, [make_exit_line(7200)])
    with pytest.raises(ValueError, match="after the end of the input"):
        run_stream()


def test_processes_backlog_in_numeric_order_with_allowed_lateness(
    spark, feed, tmp_path
):
    write_delivery(feed, 11, [make_exit_line(3)])
    write_delivery(feed, 10, [make_exit_line(2), make_exit_line(3660)])
    write_delivery(feed, 9, [make_exit_line(1), make_exit_line(3659)])
    write_lines(feed / "delivery_no=9" / "_uploading" / "part.txt", [make_exit_line(0)])
    (feed / "delivery_no=8").mkdir()
    original_conf = spark.conf.getAll

    streams.stream_exit_lane_counts(
        spark, str(feed), str(tmp_path / "counts"), allowed_lateness_s=60
    )

    assert read_csv_lines(tmp_path / "counts") == ["1,0,4,2", "3659,0,4,2"]
    assert spark.conf.getAll == original_conf


def test_stream_matches_batch_result_for_ordered_feed(spark, feed, tmp_path):
    write_delivery(feed, 1, example.FEED[:13])
    write_delivery(feed, 2, example.FEED[13:])
    streams.stream_speeding_report(
        spark, str(feed), str(tmp_path / "speeders"), example.ZONE, strict=True
    )
    assert read_csv_lines(tmp_path / "speeders") == example.SPEEDERS


# Each micro-batch writes twice: call 3 is in the batch that emits the first hourly windows, call 5 the last.
@pytest.mark.parametrize("failing_call", [3, 5])
def test_failure_between_output_writes_does_not_lose_or_duplicate_rows(
    spark, feed, tmp_path, monkeypatch, failing_call
):
    write_delivery(feed, 1, example.FEED)
    write_delivery(feed, 2, ["40,99,100,0,1,0,11,58000"])
    paths = str(feed), str(tmp_path / "averages"), str(tmp_path / "fastest")
    fail_once(monkeypatch, streams, "append_report_batch", after_call=failing_call)

    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        streams.stream_segment_speeds(spark, *paths, example.SEGMENT)
    streams.stream_segment_speeds(spark, *paths, example.SEGMENT)

    assert read_csv_lines(tmp_path / "averages") == example.AVERAGES
    assert read_csv_lines(tmp_path / "fastest") == example.FASTEST


@pytest.mark.parametrize(
    ("module", "function"), [(streams, "replace_partitions"), (storage, "move")]
)
def test_recovers_from_failure_while_staging_or_moving_deliveries(
    spark, feed, tmp_path, monkeypatch, module, function
):
    write_delivery(feed, 1, [make_exit_line(0), make_exit_line(3600)])
    write_delivery(feed, 2, [make_exit_line(1), make_exit_line(3601)])
    fail_once(monkeypatch, module, function, after_call=1)

    with pytest.raises(
        (StreamingQueryException, RuntimeError), match="stopped by the test"
    ):
        streams.stream_exit_lane_counts(spark, str(feed), str(tmp_path / "counts"))
    write_delivery(feed, 3, [make_exit_line(2), make_exit_line(3602)])
    streams.stream_exit_lane_counts(spark, str(feed), str(tmp_path / "counts"))

    assert read_csv_lines(tmp_path / "counts") == ["0,0,4,1", "3600,0,4,3"]


def test_drops_late_reports_when_event_times_exceed_timestamp_range(
    spark, feed, tmp_path
):
    epoch_micros = 1_700_000_000_000_000
    write_delivery(feed, 1, [make_exit_line(epoch_micros)])
    write_delivery(
        feed,
        2,
        [
            make_exit_line(1_600_000_000_000_000),
            make_exit_line(epoch_micros + 1),
            make_exit_line(2**63 - 1),
        ],
    )
    streams.stream_exit_lane_counts(spark, str(feed), str(tmp_path / "counts"))
    assert read_csv_lines(tmp_path / "counts") == [
        f"{epoch_micros},0,4,2",
        f"{2**63 - 1},0,4,1",
    ]


def test_rejects_out_of_order_delivery_until_renumbered(spark, feed, tmp_path):
    def run_stream(**options) -> None:
        streams.stream_exit_lane_counts(
            spark, str(feed), str(tmp_path / "counts"), **options
        )

    write_delivery(feed, 2, [make_exit_line(3600)])
    run_stream(end_of_input=False)
    write_delivery(feed, 1, [make_exit_line(3601)])
    with pytest.raises(ValueError, match="delivery 1 came after delivery 2"):
        run_stream()

    (feed / "delivery_no=1").rename(feed / "delivery_no=3")
    run_stream()
    assert read_csv_lines(tmp_path / "counts") == ["3600,0,4,2"]


def test_treats_single_file_as_one_delivery(spark, tmp_path):
    file = write_lines(tmp_path / "reports, day [1].txt", reversed(example.FEED))
    streams.stream_speeding_report(
        spark, file, str(tmp_path / "speeders"), example.ZONE
    )
    assert read_csv_lines(tmp_path / "speeders") == example.SPEEDERS


def test_unpartitioned_feed_drops_no_reports_as_late_across_runs(spark, feed, tmp_path):
    write_lines(feed / "a.txt", [make_exit_line(7200), make_exit_line(1)])
    streams.stream_exit_lane_counts(
        spark, str(feed), str(tmp_path / "counts"), end_of_input=False
    )
    write_lines(feed / "b.txt", [make_exit_line(0), "junk"])
    streams.stream_exit_lane_counts(spark, str(feed), str(tmp_path / "counts"))
    assert read_csv_lines(tmp_path / "counts") == ["0,0,4,2", "7200,0,4,1"]


def test_strict_mode_fails_on_invalid_line(spark, feed, tmp_path):
    write_delivery(feed, 1, [make_exit_line(0), "junk"])
    with pytest.raises(InvalidLineError, match="too_few_fields"):
        streams.stream_exit_lane_counts(
            spark, str(feed), str(tmp_path / "counts"), strict=True
        )


def test_rejects_existing_output_with_new_checkpoint(spark, feed, tmp_path):
    (tmp_path / "counts").mkdir()
    with pytest.raises(FileExistsError):
        streams.stream_exit_lane_counts(spark, str(feed), str(tmp_path / "counts"))


def test_rejects_files_outside_delivery_partitions(spark, feed, tmp_path):
    write_delivery(feed, 1, [make_exit_line(0)])
    write_lines(feed / "stray.txt", [make_exit_line(0)])
    with pytest.raises(ValueError, match="stray.txt"):
        streams.stream_exit_lane_counts(spark, str(feed), str(tmp_path / "counts"))
