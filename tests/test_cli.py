import pytest

from milepost import cli
from milepost.plans.standing_reports import speeding_report
from tests import worked_example as example
from tests.support import assert_matches_sql, read_csv_lines, write_lines

ZONE_FLAGS = "--speed-limit 60 --window 1800 --start-segment 10 --end-segment 12"


@pytest.fixture
def milepost(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda command_line: cli.main(command_line.split())


@pytest.fixture
def feed(tmp_path):
    write_lines(tmp_path / "feed" / "delivery_no=1" / "reports.csv", example.FEED)
    return tmp_path / "feed"


def test_job_rerun_fails_when_output_exists(milepost, feed, tmp_path, capsys):
    command_line = f"speeders --input {feed} --output {tmp_path}/out {ZONE_FLAGS}"
    assert milepost(command_line) == 0
    assert milepost(command_line) == 1
    assert "already exists" in capsys.readouterr().err
    assert read_csv_lines(tmp_path / "out") == example.SPEEDERS


def test_invalid_input_prints_single_line_error(milepost, feed, tmp_path, capsys):
    write_lines(feed / "delivery_no=2" / "reports.csv", ["junk"])
    assert milepost(f"exit-counts --input {feed} --output {tmp_path}/out --strict") == 1
    assert (
        milepost(f"exit-counts --input {tmp_path}/nowhere --output {tmp_path}/out") == 1
    )
    invalid_line_error, missing_input_error = capsys.readouterr().err.splitlines()
    assert invalid_line_error == "milepost: invalid report line, too_few_fields: 'junk'"
    assert "does not exist" in missing_input_error


def test_keep_open_flag_leaves_last_window_open(milepost, feed, tmp_path):
    assert (
        milepost(
            f"stream-exit-counts --input {feed} --output {tmp_path}/out --keep-open"
        )
        == 0
    )
    assert read_csv_lines(tmp_path / "out") == example.EXIT_COUNTS[:1]


def test_plan_command_writes_parquet(spark, milepost, traffic_dir, tmp_path):
    assert (
        milepost(f"plan speeding_report --data {traffic_dir} --output {tmp_path}/out")
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"), speeding_report, traffic_dir
    )


@pytest.mark.parametrize("command", [*cli.BATCH_COMMANDS, *cli.STREAM_COMMANDS])
def test_paths_are_required(milepost, command, capsys):
    with pytest.raises(SystemExit):
        milepost(command)
    assert "required: --input" in capsys.readouterr().err
