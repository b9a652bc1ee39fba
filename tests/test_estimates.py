"""Tests that compare approximate and sampling plans with exact results."""

import math

import numpy as np
from pyspark.sql import functions as F

from milepost.analytics.vehicles import sample_vehicles
from milepost.plans.flows import approx_distinct_vehicles
from milepost.plans.identities import vehicle_sample
from milepost.plans.quality import approx_arrival_delays
from tests.support import query_tables, collect_sorted_rows

COMPLETE_REPORTS_SQL = "SELECT * FROM position_reports WHERE COLUMNS(*) IS NOT NULL"


def test_hourly_and_daily_approx_distinct_counts_are_within_tolerance(
    spark, traffic_dir
):
    reports = query_tables(traffic_dir, COMPLETE_REPORTS_SQL).to_pandas()
    exact_counts = {
        (xway, span_s, start): (len(vids), vids.nunique())
        for span_s in (3600, 86400)
        for (xway, start), vids in reports.vid.groupby(
            [reports.xway, reports.time_s // span_s * span_s]
        )
    }

    estimates = collect_sorted_rows(approx_distinct_vehicles(spark, traffic_dir))

    assert [row[:4] for row in estimates] == sorted(
        (*key, n_reports) for key, (n_reports, _) in exact_counts.items()
    )
    for *key, _, estimate in estimates:
        n_vehicles = exact_counts[tuple(key)][1]
        assert abs(estimate - n_vehicles) <= max(0.03 * n_vehicles, 1)


def test_delay_percentiles_are_observed_values_within_rank_tolerance(
    spark, traffic_dir
):
    reports = query_tables(traffic_dir, COMPLETE_REPORTS_SQL).to_pandas()
    delays = {
        xway: np.sort(group.received_s - group.time_s)
        for xway, group in reports.groupby("xway")
    }

    estimates = collect_sorted_rows(approx_arrival_delays(spark, traffic_dir))

    assert [row[:2] for row in estimates] == [
        (xway, p) for xway in delays for p in (500, 900, 970, 990, 999)
    ]
    for xway, permille, n_reports, delay_s in estimates:
        n_below, n_at_or_below = (
            np.searchsorted(delays[xway], delay_s, side) for side in ("left", "right")
        )
        assert n_reports == len(delays[xway])
        assert n_below < n_at_or_below
        assert n_below <= (permille + 1) / 1000 * n_reports
        assert n_at_or_below >= (permille - 1) / 1000 * n_reports


def test_sample_keeps_all_rows_for_ten_percent_of_vehicles(spark, traffic_dir):
    table = query_tables(
        traffic_dir, "SELECT vid FROM position_reports WHERE vid IS NOT NULL"
    )
    row_counts = table.to_pandas().vid.value_counts()

    sample = dict(collect_sorted_rows(vehicle_sample(spark, traffic_dir)))

    assert sample == row_counts[list(sample)].to_dict()
    assert abs(len(sample) - 0.1 * len(row_counts)) <= 1.2 * math.sqrt(len(row_counts))


def test_sampling_depends_only_on_vehicle_id_and_seed(spark):
    def collect_sample(n_vehicles: int, seed: int) -> set[tuple]:
        vehicles_df = spark.range(n_vehicles).select((F.col("id") * 2**32).alias("vid"))
        return set(collect_sorted_rows(sample_vehicles(vehicles_df, 0.1, seed)))

    baseline_sample = collect_sample(10_000, seed=1)

    assert 880 < len(baseline_sample) < 1120
    assert collect_sample(1000, seed=1) == {
        row for row in baseline_sample if row[0] < 1000 * 2**32
    }
    assert len(collect_sample(10_000, seed=2) & baseline_sample) < 200
