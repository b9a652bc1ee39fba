"""Estimate row counts from Parquet footer metadata to avoid a full table scan."""

from contextlib import closing
from math import ceil

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

# Footers are read sequentially, so sample at most this many files and extrapolate.
MAX_FOOTERS = 64


def estimate_rows(df: DataFrame) -> int:
    """Return an approximate upper bound on the row count. Use it only to size shuffles; results must not depend on it.

    For a Parquet scan with only projections and filters, the estimate covers all rows in the partitions left after
    pruning. Other sources, and plans with a join, union or generator, fall back to ``count()``.
    """
    node = df._jdf.queryExecution().sparkPlan()
    while node.nodeName() in ("Project", "Filter"):
        node = node.child()
    if not node.nodeName().startswith("Scan parquet"):
        return df.count()

    listing = node.selectedPartitions()
    files = listing.toPartitionArray()
    total_bytes = listing.totalFileSize()
    if not total_bytes:
        return 0
    step = ceil(len(files) / MAX_FOOTERS)
    sampled_files = [files[i] for i in range(0, len(files), step)]
    sampled_bytes = sum(file.fileSize() for file in sampled_files)
    # Small files have fewer rows per byte, so they are not a representative sample of much larger ones.
    if sampled_bytes * step < total_bytes / 2:
        return df.count()
    try:
        return (
            _estimate_rows_in_files(df.sparkSession, sampled_files)
            * total_bytes
            // sampled_bytes
        )
    except Py4JJavaError:
        # Fall back to count() so the session config determines whether corrupt or missing files fail the job.
        return df.count()


def _estimate_rows_in_files(spark: SparkSession, files: list) -> int:
    parquet = spark._jvm.org.apache.parquet
    hadoop_conf = spark._jsc.hadoopConfiguration()
    to_input_file = parquet.hadoop.util.HadoopInputFile.fromPath
    open_reader = parquet.hadoop.ParquetFileReader.open
    options = parquet.HadoopReadOptions.builder(hadoop_conf).build()
    n_rows = 0
    for file in files:
        with closing(
            open_reader(to_input_file(file.toPath(), hadoop_conf), options)
        ) as reader:
            n_rows += reader.getRecordCount()
    return n_rows
