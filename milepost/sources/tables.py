"""Readers and writers for the Parquet input and output tables."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from milepost.functions.predicates import is_complete
from milepost.schema import REPORT_DDL
from milepost.sources import storage

TABLE_SCHEMAS = {
    "position_reports": f"{REPORT_DDL}, received_s bigint, delivery_no int",
    "report_lines": "line_id bigint, raw_line string, received_s bigint, delivery_no int",
    "speed_zones": "zone_id bigint, start_seg int, end_seg int, speed_limit int, window_s bigint",
    "vehicle_checks": "vid bigint, checked_s bigint, vehicle_class string",
    "incident_log": (
        "incident_id bigint, xway int, dir int, seg int, start_s bigint, end_s bigint, "
        "kind string, remark string"
    ),
}

# Default input size limit per micro-batch when a stream processes a backlog.
BATCH_BYTES = 64 * 2**30
# By default a file stream ignores files a week older than the newest, which would skip backfilled data.
UNLIMITED_FILE_AGE = "36500d"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load an input table from the file or folder ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def load_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the position reports that have no missing fields."""
    return load_table(spark, data_dir, "position_reports").filter(is_complete())


def stream_reports(
    spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the complete position reports, picking up files as they are added to the table.

    Each micro-batch reads up to ``batch_bytes`` of new files, but always at least one file.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS["position_reports"])
    reader = reader.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=UNLIMITED_FILE_AGE
    )
    return reader.parquet(
        storage.to_glob_pattern(spark, f"{data_dir}/position_reports.parquet")
    ).filter(is_complete())


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    return spark.createDataFrame([], schema).limit(0)


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a table with its columns in schema order, or return an empty DataFrame if the path does not exist."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if not storage.exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def rebalance_partitions(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Shuffle rows by the partition columns, splitting skewed partitions across several tasks."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a new table. Fails if the path already exists."""
    rebalance_partitions(df, partition_by).write.partitionBy(*partition_by).parquet(
        path
    )


def replace_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str], file_format: str = "parquet"
) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite), so reruns are idempotent."""
    if not partition_by:
        raise ValueError("replacing partitions needs at least one partition column")
    writer = df.write.format(file_format).partitionBy(*partition_by)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(path)


@contextmanager
def replacing(
    spark: SparkSession, path: str, partitions: Iterable[str]
) -> Iterator[None]:
    """Truncate any of the given Parquet partitions that the ``with`` block does not overwrite.

    :func:`replace_partitions` skips partitions with no new rows, which would leave stale data. ``partitions`` are
    folders relative to ``path`` and may contain wildcards.
    """
    old_files = [
        file
        for folder in partitions
        for file in storage.glob_paths(spark, f"{path}/{folder}/part-*")
    ]
    yield
    for folder, old_file in {
        file.rpartition("/")[0]: file for file in old_files
    }.items():
        if storage.exists(spark, old_file):
            create_empty_df(spark, spark.read.parquet(old_file).schema).write.mode(
                "overwrite"
            ).parquet(folder)
