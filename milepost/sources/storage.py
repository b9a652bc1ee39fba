"""Directory operations on any Hadoop-compatible file system."""

import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if the folder is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def glob_paths(spark: SparkSession, pattern: str) -> set[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return {status.getPath().toString() for status in fs.globStatus(hadoop_path) or []}


def to_glob_pattern(spark: SparkSession, path: str) -> str:
    """Return a glob matching only ``path``. A file stream can read a single file by glob, but not by plain path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    hadoop_path = fs.makeQualified(hadoop_path)
    escaped_name = re.sub(r"[\\,*?{}\[\]]", r"\\\g<0>", hadoop_path.getName())
    return f"{hadoop_path.getParent().toString()}/{{{escaped_name}}}"


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a folder with a single rename. Fails if ``new_path`` already exists."""
    fs, target = _resolve_hadoop_path(spark, new_path)
    fs.mkdirs(fs.makeQualified(target).getParent())
    if fs.exists(target) or not fs.rename(_resolve_hadoop_path(spark, path)[1], target):
        raise OSError(f"could not move {path} to {new_path}")


def get_total_bytes(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def write_marker(spark: SparkSession, path: str) -> None:
    """Create a one-line marker file. Fails if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.writeBytes(hadoop_path.getName() + "\n")
    finally:
        stream.close()


def require_new_paths(spark: SparkSession, paths: Iterable[str]) -> None:
    """Raise an error if any path is duplicated or already exists."""
    paths = [path.rstrip("/") for path in paths]
    if len(set(paths)) < len(paths):
        raise ValueError(
            f"output paths must differ from one another: {', '.join(paths)}"
        )
    existing_paths = [path for path in paths if exists(spark, path)]
    if existing_paths:
        raise FileExistsError(f"output already exists: {', '.join(existing_paths)}")


def get_sibling_path(path: str, suffix: str) -> str:
    """The path of a companion folder: ``out/counts`` has ``out/counts_quarantine`` beside it."""
    return f"{path.rstrip('/')}_{suffix}"


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new, uniquely named folder under ``parent`` and delete it on exit."""
    folder = f"{parent}/tmp-{uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def staged_rows(rows: DataFrame, folder: str, partition_by: str) -> Iterator[None]:
    """Overwrite a staging folder with ``rows``, and delete any leftover files if the ``with`` block succeeds."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        partition_by
    ).parquet(folder)
    fs, hadoop_path = _resolve_hadoop_path(rows.sparkSession, folder)
    staged_paths = [status.getPath() for status in fs.listStatus(hadoop_path)]
    yield
    for staged_path in staged_paths:
        fs.delete(staged_path, True)


@contextmanager
def published_at_once(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path and atomically rename it to ``path`` on success, so readers never see partial output."""
    require_new_paths(spark, [path])
    fs, target = _resolve_hadoop_path(spark, path)
    target = fs.makeQualified(target)
    with temporary_folder(spark, f"{target.getParent().toString()}/_drafts") as folder:
        staging_path = f"{folder}/{target.getName()}"
        yield staging_path
        move(spark, staging_path, path)
