"""Tests for streams with unbounded allowed lateness, using out-of-order batches and injected failures."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from milepost.plans import ingestion, live
from milepost.sources import storage, upsert
from milepost.sources.quarantine import InvalidLineError
from milepost.sources.tables import TABLE_SCHEMAS, load_table, stream_reports
from milepost.streaming import distinct
from milepost.streaming.journeys import stream_journeys
from milepost.streaming.live_tables import (
    stream_incident_warnings,
    stream_last_positions,
    stream_speed_map,
)
from milepost.streaming.stops import stream_stop_alerts
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    fail_once,
    report,
    collect_sorted_rows,
    write_lines,
)


def append_reports(data_dir, table) -> None:
    reports_dir = data_dir / "position_reports.parquet"
    reports_dir.mkdir(exist_ok=True)
    pq.write_table(
        table, reports_dir / f"part-{len(list(reports_dir.iterdir()))}.parquet"
    )


@pytest.mark.parametrize(
    ("plan", "stream", "static_tables"),
    [
        (live.sliding_segment_speeds_stream, stream_speed_map, []),
        (live.latest_vehicle_position_stream, stream_last_positions, []),
        (live.entry_exit_match_stream, stream_journeys, []),
        (live.stopped_vehicles_stream, stream_stop_alerts, []),
        (live.incident_warnings_stream, stream_incident_warnings, ["incident_log"]),
    ],
)
def test_output_matches_sql_after_out_of_order_input_and_restart(
    spark, awkward_dir, tmp_path, monkeypatch, plan, stream, static_tables
):
    def run_stream():
        static_dfs = [load_table(spark, awkward_dir, name) for name in static_tables]
        return stream(
            stream_reports(spark, str(tmp_path), batch_bytes=1),
            *static_dfs,
            str(tmp_path / "table"),
        )

    monkeypatch.setattr(upsert, "MAX_DELTAS", 1)
    unordered_reports = pq.read_table(f"{awkward_dir}/position_reports.parquet")
    midpoint = len(unordered_reports) // 2
    append_reports(tmp_path, unordered_reports[:midpoint])
    run_stream()

    append_reports(tmp_path, unordered_reports[midpoint:-100])
    append_reports(tmp_path, unordered_reports[-100:])
    fail_once(monkeypatch, storage, "write_marker", after_call=1)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        run_stream()

    assert_matches_sql(run_stream(), plan, awkward_dir)


@pytest.fixture
def send(spark, tmp_path):
    """Return a helper that appends reports, runs a stream over the available input and collects its output table."""

    def append_and_process(stream, rows: list[tuple]) -> list[tuple]:
        append_reports(
            tmp_path, create_arrow_table(rows, TABLE_SCHEMAS["position_reports"])
        )
        return collect_sorted_rows(
            stream(stream_reports(spark, str(tmp_path)), str(tmp_path / "table"))
        )

    return append_and_process


def test_late_report_updates_matches_in_other_hours(send):
    def get_travel_times(rows: list[tuple]) -> dict[int, int | None]:
        return {row[1]: row[-1] for row in rows}

    first_batch = [
        report(time_s=3599, lane=0),
        report(time_s=10_799, lane=0),
        report(time_s=17_999, lane=4),
    ]
    assert get_travel_times(send(stream_journeys, first_batch)) == {
        3599: None,
        10_799: 7200,
    }
    assert get_travel_times(send(stream_journeys, [report(time_s=10_799, lane=4)])) == {
        3599: 7200,
        10_799: 7200,
    }


def test_late_report_merges_multi_hour_stop_with_short_stop(send):
    def send_stopped_reports(event_times) -> list[tuple]:
        rows = send(
            stream_stop_alerts, [report(time_s=time_s, spd=0) for time_s in event_times]
        )
        return [row[-4:] for row in rows]

    long_stop = range(0, 10_621, 90)
    assert send_stopped_reports([*long_stop, 10_800, 10_890, 10_980]) == [
        (0, 10_620, 270, len(long_stop))
    ]
    assert send_stopped_reports([10_710, 10_710]) == [
        (0, 10_980, 270, len(long_stop) + 4)
    ]


def test_late_report_updates_stop_start_without_duplicating_alert(send):
    send(
        stream_stop_alerts,
        [report(time_s=time_s, spd=0) for time_s in (90, 120, 150, 180)],
    )
    assert [
        row[-4:] for row in send(stream_stop_alerts, [report(time_s=0, spd=0)])
    ] == [(0, 180, 150, 5)]


@pytest.mark.parametrize("stream", [stream_last_positions, stream_stop_alerts])
def test_small_upsert_into_large_table_writes_only_changed_rows(send, tmp_path, stream):
    def list_data_files() -> set:
        return set((tmp_path / "table").rglob("*.parquet"))

    send(
        stream,
        [
            report(vid=vid, time_s=time_s, spd=0)
            for vid in range(2000)
            for time_s in (0, 30, 60, 90)
        ],
    )
    files_before = list_data_files()
    assert (
        len(send(stream, [report(vid=vid, time_s=120, spd=0) for vid in range(35)]))
        == 2000
    )

    assert files_before <= list_data_files()
    assert (
        sum(
            pq.read_metadata(file).num_rows for file in list_data_files() - files_before
        )
        == 35
    )


def test_deduplicates_reports_across_batches_and_restarts(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def run_stream(**options):
        return distinct.stream_distinct_reports(
            spark, str(tmp_path / "feed"), str(tmp_path / "table"), **options
        )

    raw_lines = pq.read_table(f"{awkward_dir}/report_lines.parquet")[
        "raw_line"
    ].to_pylist()
    lines = [line.replace("\r", "?").replace("\n", "?") for line in raw_lines]
    write_lines(
        tmp_path / "feed" / "first.txt",
        ["junk", *random.Random(0).sample(lines, len(lines) // 2)],
    )
    run_stream()

    write_lines(tmp_path / "feed" / "second.txt", ["junk", *lines])
    with pytest.raises(InvalidLineError, match="invalid report line"):
        run_stream(strict=True)
    fail_once(monkeypatch, distinct, "replace_partitions", after_call=1)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        run_stream()

    assert_matches_sql(run_stream(), ingestion.distinct_reports_stream, awkward_dir)
    quarantine_df = spark.read.parquet(str(tmp_path / "table_quarantine"))
    assert collect_sorted_rows(
        quarantine_df.filter("raw_line = 'junk'").select("batch_id")
    ) == [(0,), (1,)]


def test_stream_with_new_checkpoint_fails_when_table_exists(send, tmp_path):
    (tmp_path / "table").mkdir()
    with pytest.raises(FileExistsError):
        send(stream_last_positions, [report()])
