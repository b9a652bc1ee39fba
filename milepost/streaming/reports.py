"""Streaming versions of the standard reports, which read deliveries of text files and write CSV.

Each window is appended once, when the watermark closes it. With no lateness allowed, a report is dropped
if an earlier delivery contained a selected report for a later window. Reports with a negative event time
precede the initial watermark and are also dropped.

A stream consists of two queries, each reading one fixed path. The ingestion query reads new text once, quarantines
invalid lines and stages each delivery's selected reports. The windowed query then consumes one delivery per
micro-batch, so results depend neither on row order within a delivery nor on when the job was running.

Each call processes the available input and returns. Pass ``end_of_input=False`` if more input is expected.
A single file or a flat folder counts as one delivery, which is complete only at the end of the input.
"""

import logging
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.operators.parsing import (
    parse_suspect_lines,
    filter_valid_reports,
    nullify_valid_raw_lines,
)
from milepost.operators.windows import is_late, with_watermark
from milepost.reports import (
    Report,
    SpeedZone,
    exit_lane_report,
    segment_report,
    speeding_report,
)
from milepost.schema import REPORT_SCHEMA
from milepost.session import SHUFFLE_PARTITIONS, derive_session
from milepost.sources import feed, storage
from milepost.sources.csv_reports import append_report_batch
from milepost.sources.quarantine import quarantine_invalid_lines
from milepost.sources.scratch import cached
from milepost.sources.tables import (
    UNLIMITED_FILE_AGE,
    rebalance_partitions,
    replace_partitions,
)
from milepost.streaming.micro_batches import (
    resolve_checkpoint_path,
    process_available,
    running,
)

logger = logging.getLogger(__name__)

# With a single stateful operator, Spark filters late rows using the watermark from all earlier micro-batches. When
# chained operators are allowed, that watermark lags by one batch and would accept reports for a closing window.
EAGER_WATERMARK_SETTINGS = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false"
}
# Emit closed windows with the next delivery instead of in a separate no-data micro-batch.
SKIP_NO_DATA_BATCH_SETTINGS = {
    "spark.sql.streaming.noDataMicroBatches.enabled": "false"
}

# State holds one row per vehicle and open window, which would exhaust executor heap long before local disk.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count metric would cost a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

STAGING_PARTITION_COLUMNS = ("delivery_no", "batch_id")
# Only a row can advance the watermark, so a sentinel row with a null time marks the end of the input. A second
# sentinel triggers the micro-batch that emits the windows closed by the first.
END_OF_INPUT_MARKERS = ("end_of_input", "after_the_end")


def _create_stream_session(
    spark: SparkSession, state_partitions: int | None, end_of_input: bool
) -> SparkSession:
    """Create a session for one stream, using RocksDB unless ``spark`` configures another state store."""
    settings = EAGER_WATERMARK_SETTINGS | {
        key: spark.conf.get(key, value) for key, value in ROCKSDB_STATE_SETTINGS.items()
    }
    if state_partitions:
        settings[SHUFFLE_PARTITIONS] = str(state_partitions)
    return derive_session(
        spark, settings | SKIP_NO_DATA_BATCH_SETTINGS if end_of_input else settings
    )


@dataclass(frozen=True)
class ReportStream:
    """The streaming queries for one report. Besides their own checkpoints, the checkpoint folder holds:

    - ``staged``: the selected reports of pending deliveries;
    - ``admitted``: the deliveries released to the windowed query, followed by the end-of-input sentinels;
    - ``seen`` and ``newest``: markers recording delivery numbers and the maximum selected event time of each.
    """

    spark: SparkSession
    report: Report
    output_paths: Sequence[str]
    checkpoint_path: str
    allowed_lateness_s: int

    def take_in(
        self, feed_path: str, quarantine_path: str, *, is_plain: bool, strict: bool
    ) -> None:
        """Validate the feed's new files, and stage the reports that are selected and not late."""

        def stage_batch(parsed_df: DataFrame, batch_id: int) -> None:
            with cached(parsed_df.withColumn("batch_id", F.lit(batch_id))) as parsed_df:
                quarantine_invalid_lines(
                    parsed_df,
                    quarantine_path,
                    strict=strict,
                    partition_by=STAGING_PARTITION_COLUMNS,
                )
                selected_df = (
                    filter_valid_reports(parsed_df)
                    .filter(self.report.selection)
                    .filter("time_s >= 0")
                )
                on_time_df = selected_df.filter(
                    ~is_late(self.report.window_s, self._watermarks(selected_df))
                )
                replace_partitions(
                    rebalance_partitions(on_time_df, STAGING_PARTITION_COLUMNS),
                    self._folder("staged"),
                    STAGING_PARTITION_COLUMNS,
                )

        delivery_no = (
            F.lit(feed.DEFAULT_DELIVERY_NO) if is_plain else feed.extract_delivery_no()
        )
        lines = feed.stream_lines(self.spark, feed_path).withColumn(
            "delivery_no", delivery_no
        )
        parsed_stream = nullify_valid_raw_lines(
            parse_suspect_lines(lines, also=self.report.selection)
        )
        process_available(parsed_stream, self._folder("intake"), stage_batch)

    def check_order(self, deliveries: Sequence[int]) -> None:
        """Note the deliveries as seen, unless one has arrived after a higher one or after the end of the input."""
        admitted = self._deliveries("admitted")
        staged = self._deliveries("staged")
        seen = set(map(int, storage.list_names(self.spark, self._folder("seen"))))
        new = sorted(set(deliveries) - seen)
        if (new or staged) and self._is_closed():
            raise ValueError(
                f"deliveries {new + staged} came after the end of the input of {self.checkpoint_path}"
            )
        if new and seen and new[0] < max(seen):
            raise ValueError(
                f"delivery {new[0]} came after delivery {max(seen)}; give it a higher number"
            )
        if staged and admitted and staged[0] <= admitted[-1]:
            raise ValueError(
                f"delivery {staged[0]} got more files after it had been streamed"
            )
        for delivery_no in new:
            storage.write_marker(self.spark, self._folder(f"seen/{delivery_no}"))

    def advance(self, *, end_of_input: bool) -> None:
        """Run the windowed query on one staged delivery at a time, and write the windows that close."""
        storage.make_folder(self.spark, self._folder("admitted"))
        reader = self.spark.readStream.schema(REPORT_SCHEMA).option(
            "maxFileAge", UNLIMITED_FILE_AGE
        )
        reports = reader.parquet(self._folder("admitted"), recursiveFileLookup=True)
        summaries = self.report.summarise(
            with_watermark(reports, self.report.window_s, self.allowed_lateness_s)
        )
        with running(
            summaries, self._folder("windows"), self._append, processingTime="0 seconds"
        ) as query:
            # Drain any delivery admitted just before a restart, so it does not share a batch with the next.
            query.processAllAvailable()
            for delivery_no in self._deliveries("staged"):
                name = f"delivery_no={delivery_no}"
                storage.move(
                    self.spark,
                    self._folder(f"staged/{name}"),
                    self._folder(f"admitted/{name}"),
                )
                query.processAllAvailable()
                logger.info(
                    "took delivery %d into %s", delivery_no, self.checkpoint_path
                )
            for name in END_OF_INPUT_MARKERS if end_of_input else ():
                self._admit_end_mark(self._folder(f"admitted/{name}"))
                query.processAllAvailable()

    def _admit_end_mark(self, path: str) -> None:
        if not storage.exists(self.spark, path):
            with storage.published_at_once(self.spark, path) as staging_path:
                self.spark.sql("SELECT CAST(NULL AS BIGINT) AS time_s").write.parquet(
                    staging_path
                )

    def _folder(self, name: str) -> str:
        return f"{self.checkpoint_path}/{name}"

    def _deliveries(self, folder: str) -> list[int]:
        matches = map(
            feed.DELIVERY_FOLDER_PATTERN.fullmatch,
            storage.list_names(self.spark, self._folder(folder)),
        )
        return sorted(int(match[1]) for match in matches if match)

    def _is_closed(self) -> bool:
        return storage.exists(
            self.spark, self._folder(f"admitted/{END_OF_INPUT_MARKERS[0]}")
        )

    def _watermarks(self, selected_df: DataFrame) -> Column:
        """Record each new delivery's maximum event time, and return a watermark column based on earlier deliveries."""
        stored_maxima = {
            tuple(map(int, name.split("_")))
            for name in storage.list_names(self.spark, self._folder("newest"))
        }
        batch_maxima = set(
            map(
                tuple, selected_df.groupBy("delivery_no").agg(F.max("time_s")).collect()
            )
        )
        for delivery_no, max_time_s in batch_maxima - stored_maxima:
            storage.write_marker(
                self.spark, self._folder(f"newest/{delivery_no}_{max_time_s}")
            )
        deliveries = [delivery_no for delivery_no, _ in batch_maxima]
        prior_max_times = [
            max(
                (
                    time_s
                    for other_no, time_s in stored_maxima | batch_maxima
                    if other_no < n
                ),
                default=0,
            )
            for n in deliveries
        ]
        prior_max_by_delivery = F.map_from_arrays(
            F.lit(deliveries).cast("array<int>"),
            F.lit(prior_max_times).cast("array<bigint>"),
        )
        return prior_max_by_delivery[F.col("delivery_no")] - self.allowed_lateness_s

    def _append(self, summaries: DataFrame, batch_id: int) -> None:
        """Append closed windows to each output. A window is emitted in one batch, so rollups need no extra state."""
        with cached(summaries) if len(self.output_paths) > 1 else nullcontext():
            for output_fn, path in zip(
                self.report.outputs, self.output_paths, strict=True
            ):
                append_report_batch(output_fn(summaries), path, batch_id)


def stream_report(
    spark: SparkSession,
    input_path: str,
    report: Report,
    output_paths: Sequence[str],
    *,
    checkpoint_path: str | None = None,
    quarantine_path: str | None = None,
    strict: bool = False,
    allowed_lateness_s: int = 0,
    end_of_input: bool = True,
    state_partitions: int | None = None,
) -> None:
    """Run a report's stream on the data added to ``input_path`` since the last checkpoint.

    The checkpoint and quarantine paths default to siblings of the first output. With ``strict``, an invalid line
    fails the call before any new delivery is aggregated. ``end_of_input`` permanently closes all open windows.
    ``state_partitions`` applies only to the first call, and defaults to the session's shuffle partitions.
    """
    checkpoint_path = resolve_checkpoint_path(spark, output_paths, checkpoint_path)
    quarantine_path = quarantine_path or storage.get_sibling_path(
        output_paths[0], "quarantine"
    )
    session = _create_stream_session(spark, state_partitions, end_of_input)
    stream = ReportStream(
        session, report, output_paths, checkpoint_path, allowed_lateness_s
    )

    deliveries = feed.list_deliveries(spark, input_path)
    stream.check_order(deliveries)
    if storage.list_names(spark, input_path):
        stream.take_in(
            input_path, quarantine_path, is_plain=not deliveries, strict=strict
        )
        # Check again, as ingestion may have picked up files that arrived after the first listing.
        stream.check_order(feed.list_deliveries(spark, input_path))
    if deliveries or end_of_input:
        stream.advance(end_of_input=end_of_input)


def stream_exit_lane_counts(
    spark: SparkSession, input_path: str, output_path: str, **options
) -> None:
    """Append hourly counts of exit-lane reports. ``options`` are passed to :func:`stream_report`."""
    # The state is one row per open hour, regardless of feed size.
    options["state_partitions"] = options.get("state_partitions") or 1
    stream_report(spark, input_path, exit_lane_report(), [output_path], **options)


def stream_speeding_report(
    spark: SparkSession, input_path: str, output_path: str, zone: SpeedZone, **options
) -> None:
    """Append the speeding vehicles per window and expressway. ``options`` are passed to :func:`stream_report`."""
    stream_report(spark, input_path, speeding_report(zone), [output_path], **options)


def stream_segment_speeds(
    spark: SparkSession,
    input_path: str,
    averages_path: str,
    fastest_path: str,
    segment: int,
    **options,
) -> None:
    """Append each vehicle's hourly average speed on a segment, and the fastest vehicles per expressway.

    ``options`` are passed to :func:`stream_report`.
    """
    stream_report(
        spark,
        input_path,
        segment_report(segment),
        [averages_path, fastest_path],
        **options,
    )
