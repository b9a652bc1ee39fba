"""Toll billing job that builds prices, itemised charges and daily statements from position reports."""

from pyspark.sql import DataFrame

from milepost.analytics.tolls import (
    charge_entries,
    build_daily_statements,
    price_segments,
)
from milepost.operators.tracks import build_track_points
from milepost.sources import storage
from milepost.sources.footers import estimate_rows
from milepost.sources.scratch import scratch_tables
from milepost.sources.tables import read_table, write_table


def bill_tolls(reports: DataFrame, output_path: str) -> DataFrame:
    """Write the ``prices``, ``charges`` and ``statements`` tables to a new directory and return the statements.

    The directory is published atomically, so readers always see statements that reconcile with the charges.
    """
    spark = reports.sparkSession
    with storage.published_at_once(spark, output_path) as staging_path, scratch_tables(
        spark
    ) as materialize:
        points = materialize(build_track_points(reports, estimate_rows(reports)))
        n_points = estimate_rows(points)
        prices = price_segments(points, n_points)
        write_table(prices, f"{staging_path}/prices")
        entries = materialize(
            charge_entries(
                points,
                read_table(spark, f"{staging_path}/prices", prices.schema),
                n_points,
            )
        )
        write_table(entries.filter("toll_cents > 0"), f"{staging_path}/charges")
        statements = build_daily_statements(entries)
        write_table(statements, f"{staging_path}/statements")
    return read_table(spark, f"{output_path}/statements", statements.schema)
