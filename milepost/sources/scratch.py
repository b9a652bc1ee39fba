"""Scratch storage in a directory shared across the cluster, so that data survives executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from milepost.session import is_local_mode
from milepost.sources import storage

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
WAREHOUSE_SETTING = "spark.sql.warehouse.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Store = Callable[[DataFrame], DataFrame]


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, or else one in the session's warehouse."""
    scratch_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if not scratch_dir:
        scratch_dir = f"{spark.conf.get(WAREHOUSE_SETTING)}/milepost_scratch"
        if scratch_dir.startswith("file:") and not is_local_mode(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory for a single run's files."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the scratch directory, truncating the lineage."""
    get_scratch_dir(rows.sparkSession)
    with _enable_shuffle_cleanup(rows.sparkSession):
        # The cleanup setting is only read when a DataFrame is created, so create a new one with select("*").
        return rows.select("*").checkpoint()


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that writes a DataFrame to a temporary Parquet table and reads it back.

    This suits large intermediate tables: reads benefit from column pruning, and the files are deleted when the
    ``with`` block exits. Call :func:`materialize` on any result that is needed after the block.
    """
    with storage.temporary_folder(spark, get_scratch_dir(spark)) as temp_dir:

        def write_temp_table(rows: DataFrame) -> DataFrame:
            path = f"{temp_dir}/{uuid4().hex}"
            with _enable_shuffle_cleanup(spark):
                rows.write.parquet(path)
            return spark.read.schema(rows.schema).parquet(path)

        yield write_temp_table


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost cached partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup on query completion, unless the session already configures it.

    Shuffle files are not needed once a result is written, but would fill executor disks until garbage collection.
    """
    is_unset = spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
    if is_unset:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(SHUFFLE_CLEANUP_SETTING)
