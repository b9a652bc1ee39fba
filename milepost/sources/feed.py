"""Read and write the text feed: headerless files with one report per line.

The collector publishes the feed in numbered deliveries. Each is a ``delivery_no=<n>`` partition directory
with any number of files, moved into the feed directory once complete. A single file or an unpartitioned
directory is treated as one delivery.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.operators.parsing import matches_schema
from milepost.schema import REPORT_DDL, REPORT_FIELDS
from milepost.sources import storage
from milepost.sources.scratch import get_scratch_dir
from milepost.sources.tables import UNLIMITED_FILE_AGE, load_table

DELIVERY_FOLDER_PATTERN = re.compile(r"delivery_no=(-?\d+)")
# Delivery number assigned to an unpartitioned feed.
DEFAULT_DELIVERY_NO = 0

# Line terminators and the byte order mark do not survive a round trip through a text file.
UNSAFE_LINE_CHARS = ("\n", "\r", "\N{ZERO WIDTH NO-BREAK SPACE}")


def list_deliveries(spark: SparkSession, feed_path: str) -> list[int]:
    """Return the sorted delivery numbers, or an empty list for an unpartitioned feed. Fail on a mixed layout."""
    if not storage.exists(spark, feed_path):
        raise FileNotFoundError(f"no feed at {feed_path}")
    matches = {
        name: DELIVERY_FOLDER_PATTERN.fullmatch(name)
        for name in storage.list_names(spark, feed_path)
    }
    unmatched = [name for name, match in matches.items() if not match]
    if 0 < len(unmatched) < len(matches):
        raise ValueError(
            f"{feed_path} mixes folders named delivery_no=<n> with other entries, such as {unmatched[0]}"
        )
    return sorted(int(match[1]) for match in matches.values() if match)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, or a directory recursively, into a ``raw_line`` column."""
    return spark.read.schema("raw_line string").text(path, recursiveFileLookup=True)


def stream_lines(
    spark: SparkSession, path: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream a text file, or a directory recursively, into a ``raw_line`` column.

    Each micro-batch reads all new files, limited by ``batch_bytes`` if set. Files whose names start with
    an underscore or a dot are in-progress uploads and are ignored.
    """
    reader = spark.readStream.schema("raw_line string").option(
        "maxFileAge", UNLIMITED_FILE_AGE
    )
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.text(storage.to_glob_pattern(spark, path), recursiveFileLookup=True)


def extract_delivery_no() -> Column:
    """Extract the innermost ``delivery_no`` from each row's file path. Rows must come directly from a file source."""
    return F.regexp_extract(
        "_metadata.file_path", f".*/{DELIVERY_FOLDER_PATTERN.pattern}/", 1
    ).cast("int")


def export_lines(lines: DataFrame, feed_path: str, *, by_delivery: bool = True) -> None:
    """Export stored raw lines as a feed, optionally partitioned by delivery. Fail if the path already exists.

    Characters that would split a line or be dropped on read are replaced, so invalid lines stay invalid.
    """
    line_col = F.col("raw_line")
    partition_cols = ["delivery_no"] if by_delivery else []
    for char in UNSAFE_LINE_CHARS:
        line_col = F.replace(line_col, F.lit(char), F.lit("\N{REPLACEMENT CHARACTER}"))
    lines.select(line_col.alias("raw_line"), *partition_cols).write.partitionBy(
        *partition_cols
    ).text(feed_path)


@contextmanager
def replayed_feed(
    spark: SparkSession, data_dir: str, *, by_delivery: bool = True
) -> Iterator[str]:
    """Export the ``report_lines`` table as a temporary feed and yield its path. The feed is deleted on exit."""
    with storage.temporary_folder(spark, get_scratch_dir(spark)) as temp_dir:
        export_lines(
            load_table(spark, data_dir, "report_lines"),
            f"{temp_dir}/feed",
            by_delivery=by_delivery,
        )
        yield f"{temp_dir}/feed"


def export_reports(reports: DataFrame, feed_path: str) -> None:
    """Export typed reports as a feed partitioned by delivery. Fail if the path already exists.

    Nulls are written as empty fields.
    """
    reports.select(*REPORT_FIELDS, "delivery_no").write.partitionBy("delivery_no").csv(
        feed_path
    )


def scan_reports(spark: SparkSession, path: str) -> DataFrame:
    """Parse trusted files into the eight typed columns, plus the ``delivery_no`` partition value, if any.

    Empty fields are read as null. A malformed line (blank, wrong field count or type mismatch) fails the job
    regardless of which columns are selected. For a raw feed, use a job that quarantines invalid lines
    instead.
    """
    lines = spark.read.schema("raw_line string").text(path)
    malformed_error = F.raise_error(
        F.format_string("MALFORMED report line: '%s'", "raw_line")
    )
    delivery_no = (
        F.col("delivery_no") if "delivery_no" in lines.columns else F.lit(None)
    )
    reports = lines.filter(
        F.when(matches_schema(), True).otherwise(malformed_error)
    ).select(
        F.from_csv("raw_line", REPORT_DDL).alias("report"),
        delivery_no.cast("int").alias("delivery_no"),
    )
    return reports.select("report.*", "delivery_no")
