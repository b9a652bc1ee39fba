"""Read and write CSV reports: directories of headerless, unquoted files with fields in column order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.sources.tables import rebalance_partitions, replace_partitions


def write_report(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a complete report as CSV. Fail if the path already exists."""
    rebalance_partitions(df, partition_by).write.partitionBy(*partition_by).csv(path)


def append_report_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Append a micro-batch to a report idempotently by overwriting its ``batch_id=<n>`` partition."""
    replace_partitions(
        df.withColumn("batch_id", F.lit(batch_id)),
        path,
        ["batch_id"],
        file_format="csv",
    )


def read_report(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV report written either in full or in micro-batches."""
    return spark.read.csv(
        path, schema=schema, mode="FAILFAST", recursiveFileLookup=True
    )
