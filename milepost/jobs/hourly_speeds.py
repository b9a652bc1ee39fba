"""Incrementally maintain a table of hourly average vehicle speeds for one segment as deliveries arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.arithmetic import floor_to, int_div
from milepost.functions.predicates import on_segment
from milepost.operators.aggregates import fastest_per_expressway, time_xway_sort_key
from milepost.schema import HOUR
from milepost.sources import storage
from milepost.sources.feed import list_deliveries
from milepost.sources.tables import rebalance_partitions, read_table, replace_partitions
from milepost.sources.upsert import prune_partitions

TABLE_SCHEMA = (
    "hour_start bigint, vid bigint, xway int, n_reports bigint, avg_spd bigint, last_delivery_no int, "
    "is_fastest boolean"
)


def upsert_deliveries(reports: DataFrame, table_path: str, segment: int) -> DataFrame:
    """Upsert the deliveries in ``reports`` in order and return the table.

    Unlike the streaming job, this never drops late data: a late report updates the hour it belongs to. Subtotals
    per delivery are stored in a sibling directory, and only the affected hours are re-aggregated and rewritten.
    Deliveries that were already applied are skipped, so rerunning an interrupted job resumes it.
    """
    spark = reports.sparkSession
    delivery_col = F.col("delivery_no")
    applied = set(map(int, storage.list_names(spark, f"{table_path}/_applied")))

    subtotals_path = storage.get_sibling_path(table_path, "subtotals")
    new_subtotals = _compute_subtotals(
        reports.filter(on_segment(segment) & ~delivery_col.isin(applied))
    )
    replace_partitions(
        rebalance_partitions(new_subtotals, ["delivery_no", "hour_start"]),
        subtotals_path,
        ["delivery_no"],
    )
    subtotals = read_table(spark, subtotals_path, new_subtotals.schema)

    for delivery_no in sorted(set(list_deliveries(spark, subtotals_path)) - applied):
        applied.add(delivery_no)
        affected_hours = subtotals.filter(delivery_col == delivery_no).select(
            "hour_start"
        )
        speeds = _merge_subtotals(
            prune_partitions(
                subtotals.filter(delivery_col.isin(applied)), affected_hours
            )
        )
        replace_partitions(
            rebalance_partitions(speeds, ["hour_start"]), table_path, ["hour_start"]
        )
        storage.write_marker(spark, f"{table_path}/_applied/{delivery_no}")
    return read_table(spark, table_path, TABLE_SCHEMA)


def _compute_subtotals(reports: DataFrame) -> DataFrame:
    return reports.groupBy(
        "delivery_no", floor_to("time_s", HOUR).alias("hour_start"), "vid"
    ).agg(
        F.max_by("xway", time_xway_sort_key(HOUR)).alias("xway"),
        F.max("time_s").alias("time_s"),
        F.count("*").alias("n"),
        F.sum("spd").alias("spd_sum"),
    )


def _merge_subtotals(subtotals: DataFrame) -> DataFrame:
    speeds = subtotals.groupBy("hour_start", "vid").agg(
        F.max_by("xway", time_xway_sort_key(HOUR)).alias("xway"),
        F.sum("n").alias("n_reports"),
        int_div(F.sum("spd_sum"), F.sum("n")).alias("avg_spd"),
        F.max("delivery_no").alias("last_delivery_no"),
    )
    # A struct key makes the join null-safe: hour_start is null for the one hour whose start underflows BIGINT.
    join_key = F.struct("hour_start", "vid").alias("key")
    fastest = fastest_per_expressway(speeds).select(
        join_key, F.lit(True).alias("is_fastest")
    )
    return (
        speeds.select("*", join_key)
        .join(fastest, "key", "left")
        .drop("key")
        .fillna({"is_fastest": False})
    )
