"""Crash-safe upserts into Parquet tables. Each table supports one writer at a time.

:class:`UpsertTable` is copy-on-write: it rewrites whole partitions and stays readable as plain Parquet. It suits
changes that touch few partitions. :class:`ChangeTable` is merge-on-read: it writes only deltas, however scattered.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.session import derive_session
from milepost.sources import storage
from milepost.sources.tables import (
    create_empty_df,
    rebalance_partitions,
    read_table,
    replace_partitions,
)

# Compact from MIN_DELTAS deltas onward if their total size reaches that of the base, and always at MAX_DELTAS.
MIN_DELTAS, MAX_DELTAS = 10, 1000
# Keep splits small: a partitioned write sorts each task's rows, which take about 10x their Parquet size in memory.
COPY_SETTINGS = {"spark.sql.files.maxPartitionBytes": "16m"}


def prune_partitions(df: DataFrame, partitions_df: DataFrame) -> DataFrame:
    """Filter a table to the partitions in ``partitions_df``, which must contain only the partition column.

    The values are collected into a literal filter so that no other files are opened. Collecting is cheap: one
    number per partition, whereas Spark's own file index already holds a path for each.
    """
    (column,) = partitions_df.columns
    partition_values = [row[0] for row in partitions_df.distinct().collect()]
    # Sending one SQL expression to the JVM is much faster than sending thousands of literals.
    values_sql = ", ".join(
        str(value) for value in partition_values if value is not None
    )
    predicate = F.expr(f"{column} IN ({values_sql or 'NULL'})")
    return df.filter(
        predicate | F.isnull(column) if None in partition_values else predicate
    )


@dataclass(frozen=True)
class UpsertTable:
    """A copy-on-write table, partitioned by an integer column and updated by recomputing whole partitions.

    A revision first writes its partitions under ``_staged``. New partitions are then moved into place, so new
    hours of a feed are written only once; existing partitions are overwritten. If a revision is interrupted, the
    next one completes it from the staged copy before reusing the staging folder for its own rows.
    An interrupted revision may therefore be committed and still be retried, so revisions must be idempotent.

    Rows are shuffled by partition before writing. Disable ``gathers_rows`` if they are already partitioned that way.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: str
    gathers_rows: bool = True

    def read(self) -> DataFrame:
        return read_table(self.spark, self.path, self.schema)

    def create(self, df: DataFrame) -> None:
        """Create the table atomically from ``df``. Fails if the path already exists."""
        with storage.published_at_once(self.spark, self.path) as staging_path:
            self._gathered(df).write.partitionBy(self.partition_by).parquet(
                staging_path
            )

    def revise(self, update_fn: Callable[[DataFrame], DataFrame]) -> None:
        """Apply ``update_fn`` to the current table and overwrite the partitions it returns."""
        n_staged = len(storage.list_names(self.spark, f"{self.path}/_revisions/staged"))
        if n_staged > len(
            storage.list_names(self.spark, f"{self.path}/_revisions/installed")
        ):
            self._install(n_staged)
        updated_df = self._gathered(update_fn(self.read()))
        with storage.staged_rows(updated_df, f"{self.path}/_staged", self.partition_by):
            storage.write_marker(
                self.spark, f"{self.path}/_revisions/staged/{n_staged + 1}"
            )
            self._install(n_staged + 1)

    def _gathered(self, df: DataFrame) -> DataFrame:
        return (
            rebalance_partitions(df, [self.partition_by]) if self.gathers_rows else df
        )

    def _install(self, revision: int) -> None:
        staging_path = f"{self.path}/_staged"
        staged, existing = (
            set(storage.list_names(self.spark, folder))
            for folder in (staging_path, self.path)
        )
        for partition in sorted(staged - existing):
            storage.move(
                self.spark, f"{staging_path}/{partition}", f"{self.path}/{partition}"
            )
        if staged & existing:
            staged_df = read_table(
                derive_session(self.spark, COPY_SETTINGS), staging_path, self.schema
            )
            replace_partitions(staged_df, self.path, [self.partition_by])
        storage.write_marker(self.spark, f"{self.path}/_revisions/installed/{revision}")


@dataclass(frozen=True)
class ChangeTable:
    """A merge-on-read table stored as a base plus one delta per later micro-batch, each applied exactly once.

    ``combine`` aggregates to one row per key and must be able to re-aggregate its own output. Compaction normally
    waits until the deltas are as large as the base, so a batch's amortized cost is proportional to its size. Bases
    alternate between two folders, so the active one is never overwritten. Commit markers under ``_batches``
    identify the valid parts.
    """

    spark: SparkSession
    path: str
    schema: str
    combine: Callable[[DataFrame], DataFrame]

    def read(self) -> DataFrame:
        return self.combine(self.versions())

    def versions(self) -> DataFrame:
        """Return the committed base and delta rows without merging them."""
        _, side, n_parts = self._last_batch()
        part_paths = [f"{self.path}/side-{side}/part-{part}" for part in range(n_parts)]
        return (
            self.spark.read.schema(self.schema).parquet(*part_paths)
            if part_paths
            else create_empty_df(self.spark, self.schema)
        )

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Upsert ``df``, which must have the table's columns, unless this batch or a later one is committed."""
        last_batch_id, side, n_parts = self._last_batch()
        if batch_id <= last_batch_id:
            return
        if self._needs_new_base(side, n_parts):
            df = self.versions().unionByName(df)
            side = 1 - side
            n_parts = 0
        self.combine(df).write.mode("overwrite").parquet(
            f"{self.path}/side-{side}/part-{n_parts}"
        )
        storage.write_marker(
            self.spark, f"{self.path}/_batches/{batch_id}-{side}-{n_parts + 1}"
        )

    def _last_batch(self) -> tuple[int, ...]:
        """Return the batch id, active side and number of valid parts from the latest commit marker."""
        markers = storage.list_names(self.spark, f"{self.path}/_batches")
        return max(
            (tuple(map(int, marker.split("-"))) for marker in markers),
            default=(-1, 0, 0),
        )

    def _needs_new_base(self, side: int, n_parts: int) -> bool:
        if not MIN_DELTAS < n_parts <= MAX_DELTAS:
            return n_parts > MAX_DELTAS
        base_size, *delta_sizes = (
            storage.get_total_bytes(self.spark, f"{self.path}/side-{side}/part-{n}")
            for n in range(n_parts)
        )
        return sum(delta_sizes) >= base_size
