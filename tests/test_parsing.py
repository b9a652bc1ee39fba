import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import functions as F

from milepost.operators.parsing import (
    parse_suspect_lines,
    parse_lines,
    get_rejected_lines,
    parse_matching_reports,
    filter_valid_reports,
)
from milepost.sources import feed
from tests.support import (
    create_df,
    report,
    create_reports_df,
    collect_sorted_rows,
    write_lines,
)

VALID_LINES = {
    "1,2,3,0,4,0,5,6": (1, 2, 3, 0, 4, 0, 5, 6),
    "+1,-2,+3,-0,04,0,5,6": (1, -2, 3, 0, 4, 0, 5, 6),
    "1,2,3,0,4,0,5,6,": (1, 2, 3, 0, 4, 0, 5, 6),
    '1,2,3,0,4,0,5,6,"a, b",junk': (1, 2, 3, 0, 4, 0, 5, 6),
    f"1,{'0' * 20_000}2,3,0,4,0,5,6": (1, 2, 3, 0, 4, 0, 5, 6),
    f"{2**63 - 1},{-(2**63)},{2**31 - 1},{-(2**31)},4,0,5,6": (
        2**63 - 1,
        -(2**63),
        2**31 - 1,
        -(2**31),
        4,
        0,
        5,
        6,
    ),
}

# Synthetic test data, deliberately malformed.
INVALID_LINES = {
    "": ("too_few_fields", None),
    "1,2,3,0,4,0,5": ("too_few_fields", None),
    "1;2;3;0;4;0;5;6": ("too_few_fields", None),
    "time,vid,spd,xway,lane,dir,seg,pos": ("not_integer", 1),
    "1,2,,0,4,0,5,6": ("not_integer", 3),
    "1,2, 3,0,4,0,5,6": ("not_integer", 3),
    "1,2,3.5,0,4,0,5,6": ("not_integer", 3),
    '1,2,"3",0,4,0,5,6': ("not_integer", 3),
    "1,2,+-3,0,4,0,5,6": ("not_integer", 3),
    "1,2,\N{FULLWIDTH DIGIT THREE},0,4,0,5,6": ("not_integer", 3),
    "1,2,3,0,4,0,5,": ("not_integer", 8),
    "1,2,3,0,4,0,5,6\n": ("not_integer", 8),
    "1,2,3,0,4,0,5,6\N{LINE SEPARATOR}": ("not_integer", 8),
    f"{2**63},2,3,0,4,0,5,6": ("overflow", 1),
    f"1,2,{2**31},0,4,0,5,x": ("overflow", 3),
    f"1,x,{2**31},0,4,0,5,6": ("not_integer", 2),
}


@pytest.fixture(scope="module")
def parsed(spark):
    return parse_lines(
        create_df(
            spark,
            ((line, line) for line in VALID_LINES | INVALID_LINES),
            "key string, raw_line string",
        )
    )


def test_parses_valid_lines(parsed):
    assert {
        row[0]: row[1:] for row in collect_sorted_rows(filter_valid_reports(parsed))
    } == VALID_LINES


def test_rejected_lines_include_raw_text_and_first_invalid_field(parsed):
    assert {
        row[1]: row[2:] for row in collect_sorted_rows(get_rejected_lines(parsed))
    } == INVALID_LINES


def test_suspect_lines_include_all_invalid_lines(parsed):
    suspect_df = parse_suspect_lines(parsed.select("key", "raw_line"))
    assert collect_sorted_rows(get_rejected_lines(suspect_df)) == collect_sorted_rows(
        get_rejected_lines(parsed)
    )
    assert suspect_df.count() < parsed.count()


@pytest.mark.parametrize(
    "selection", ["lane = 4", "time_s = 1 AND pos = 6", "vid < 0 OR spd > 3"]
)
def test_filtering_before_parsing_matches_filtering_after(parsed, selection):
    filtered_df = parse_matching_reports(
        parsed.select("key", "raw_line"), F.expr(selection)
    )
    assert (
        collect_sorted_rows(filtered_df)
        == collect_sorted_rows(filter_valid_reports(parsed).filter(selection))
        != []
    )


def test_accepts_crlf_line_endings(spark, tmp_path):
    path = write_lines(tmp_path / "feed.txt", ["1,2,3,0,4,0,5,6\r"] * 2)
    assert (
        collect_sorted_rows(
            filter_valid_reports(parse_lines(feed.read_lines(spark, path)))
        )
        == [(1, 2, 3, 0, 4, 0, 5, 6)] * 2
    )


def test_export_writes_nulls_as_empty_fields_and_rejects_existing_path(spark, tmp_path):
    reports_df = create_reports_df(
        spark, [report(time_s=7, vid=2**40, spd=None, pos=None, delivery_no=4)]
    )
    feed.export_reports(reports_df, str(tmp_path / "feed"))
    (file,) = (tmp_path / "feed" / "delivery_no=4").glob("part-*")
    assert file.read_text() == f"7,{2**40},,0,1,0,50,\n"
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        feed.export_reports(reports_df, str(tmp_path / "feed"))


@pytest.mark.parametrize(
    "line",
    [
        "",
        "  ",
        "1,2,3,0,4,0,5",
        "1,2,3,0,4,0,5,6,7",
        "1,2,x,0,4,0,5,6",
        "1,2,3.5,0,4,0,5,6",
        '1,2,"3",0,4,0,5,6',
    ]
    + [f"1,2,3,0,4,0,5,{2**31}"],
)
def test_typed_scan_fails_on_malformed_line_regardless_of_column_pruning(
    spark, tmp_path, line
):
    write_lines(tmp_path / "delivery_no=1" / "reports.csv", ["1,2,3,0,4,0,5,6", line])
    reports_df = feed.scan_reports(spark, str(tmp_path))
    for action in (
        reports_df.collect,
        reports_df.select("vid").collect,
        reports_df.count,
    ):
        with pytest.raises(SparkRuntimeException, match="MALFORMED"):
            action()


def test_typed_scan_reads_file_without_delivery_partition(spark, tmp_path):
    file = write_lines(tmp_path / "reports.csv", ["1,2,+3,0,4,0,5,"])
    assert collect_sorted_rows(feed.scan_reports(spark, file)) == [
        (1, 2, 3, 0, 4, 0, 5, None, None)
    ]
