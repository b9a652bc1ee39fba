"""Test the distributed operators against plain Python reference implementations."""

import math
import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from milepost.operators import intervals as interval_joins
from milepost.operators.components import connected_components
from milepost.operators.intervals import join_intervals
from milepost.operators.joins import join_lookup
from milepost.operators.percentiles import compute_exact_percentiles
from milepost.operators.running import with_preceding_aggregates
from milepost.operators.runs import find_runs
from milepost.session import derive_session
from tests.support import create_df, collect_sorted_rows

SERIES_SCHEMA = "key int, time_s bigint, value bigint"


@pytest.fixture(scope="module")
def series() -> list[tuple]:
    rng = random.Random(0)
    return [
        (key, time_s, rng.randrange(4))
        for key in range(3)
        for time_s in sorted(rng.sample(range(-90, 90), 110))
    ]


@pytest.mark.parametrize("block_s", [1, 2, 7, 1000])
def test_find_runs_is_independent_of_block_size(spark, series, block_s):
    runs = [[series[0]]]
    for prev, curr in pairwise(series):
        if prev[0] == curr[0] and curr[1] - prev[1] <= 3 and curr[2] >= prev[2] - 1:
            runs[-1].append(curr)
        else:
            runs.append([curr])

    runs_df = find_runs(
        create_df(spark, series, SERIES_SCHEMA),
        ["key"],
        max_gap_s=3,
        ends=["value"],
        continues=lambda prev, curr: curr.value >= prev.value - 1,
        measures={"total": (F.sum, F.col("value"))},
        block_s=block_s,
    )

    expected = [
        (run[0][0], run[0][1:], run[-1][1:], len(run), sum(row[2] for row in run))
        for run in runs
    ]
    assert collect_sorted_rows(runs_df) == expected


@pytest.mark.parametrize("keys", [["key"], []])
def test_preceding_aggregates_include_only_strictly_earlier_rows(spark, series, keys):
    expected = []
    for key, time_s, value in series:
        preceding_values = [
            row[2] for row in series if row[1] < time_s and (row[0] == key or not keys)
        ]
        expected.append(
            (
                key,
                time_s,
                value,
                sum(preceding_values),
                max(preceding_values, default=None),
            )
        )

    totals_df = with_preceding_aggregates(
        create_df(spark, series, SERIES_SCHEMA),
        keys,
        "time_s",
        sums={"sum": "value"},
        maxima={"max": "value"},
        block_s=7,
    )

    assert collect_sorted_rows(totals_df) == expected


def test_exact_percentiles_use_nearest_rank(spark, series):
    expected = []
    for key in range(3):
        values = sorted(row[1] for row in series if row[0] == key)
        ranks = (math.ceil(len(values) * percent / 100) for percent in (1, 50, 100))
        expected.append(
            (key, len(values), sum(values), *(values[rank - 1] for rank in ranks))
        )

    result_df = compute_exact_percentiles(
        create_df(spark, series, SERIES_SCHEMA),
        ["key"],
        "time_s",
        {"low": 10, "mid": 500, "top": 1000},
    )

    assert collect_sorted_rows(result_df) == expected


@pytest.mark.usefixtures("either_join")
def test_interval_join_matches_each_row_once_for_any_interval_length(
    spark, series, either_join
):
    bounds = [
        (0, 0),
        (-5, 5),
        (-5, 5),
        (5, -5),
        (None, 5),
        (-80, 80),
        (-(2**40), -1),
        (-(2**63), 2**63 - 1),
    ]
    intervals = [
        (interval_id % 3, interval_id, start, end)
        for interval_id, (start, end) in enumerate(bounds)
    ]
    expected = [
        (interval_id, time_s)
        for key, interval_id, start, end in intervals
        for row_key, time_s, _ in series
        if row_key == key and start is not None and start <= time_s <= end
    ]

    lookup_df = create_df(
        spark, intervals, "key int, number int, first_s bigint, last_s bigint"
    )
    joined_df = join_intervals(
        create_df(spark, series, SERIES_SCHEMA),
        lookup_df,
        ["key"],
        at="time_s",
        first="first_s",
        last="last_s",
        bucket_bits=0,
    )

    assert collect_sorted_rows(joined_df.select("number", "time_s")) == expected


def test_long_interval_adds_probe_rows_only_for_its_join_key(
    spark, series, monkeypatch, either_join
):
    probe_dfs = []

    def spy_join_lookup(df, *args, **kwargs):
        probe_dfs.append(df)
        return join_lookup(df, *args, **kwargs)

    monkeypatch.setattr(interval_joins, "join_lookup", spy_join_lookup)
    lookup_df = create_df(
        spark,
        [(0, 0, 5), (1, 0, 5), (1, 0, 10**9)],
        "key int, first_s bigint, last_s bigint",
    )
    series_df = create_df(spark, series, SERIES_SCHEMA)
    join_intervals(
        series_df,
        lookup_df,
        ["key"],
        at="time_s",
        first="first_s",
        last="last_s",
        bucket_bits=0,
    )

    keys = [key for key, *_ in series]
    assert collect_sorted_rows(probe_dfs[-1].groupBy("key").count()) == [
        (0, keys.count(0)),
        (1, 2 * keys.count(1)),
    ]


def test_join_lookup_broadcasts_only_small_tables(spark, series, capsys, either_join):
    names = {0: "zero", 2: "two", 9: "nine"}
    lookup_df = create_df(spark, names.items(), "key int, name string")

    joined_df = join_lookup(
        create_df(spark, series, SERIES_SCHEMA),
        lookup_df,
        ["key"],
        "left",
        salt_by="time_s",
    )

    assert collect_sorted_rows(joined_df) == [
        (*row, names.get(row[0])) for row in series
    ]
    joined_df.explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == (
        either_join == "broadcast"
    )


def test_connected_components_handles_path_star_and_random_graphs_across_partitions(
    spark,
):
    rng = random.Random(0)
    path_edges = list(pairwise(rng.sample(range(-50, 50), 100)))
    star_edges = [(2**63 - 1, leaf) for leaf in range(1000, 1200)]
    random_edges = [
        (rng.randrange(2000, 2100), rng.randrange(2000, 2100)) for _ in range(70)
    ]
    edges = rng.sample(
        path_edges + star_edges + random_edges + random_edges + [(5000, 5000)], 440
    )

    labels = {node: node for edge in edges for node in edge}
    while unmerged_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in unmerged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])

    no_coalesce_session = derive_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    result_df = connected_components(
        create_df(no_coalesce_session, edges, "one bigint, other bigint").repartition(6)
    )

    assert collect_sorted_rows(result_df) == sorted(
        (node, root) for node, root in labels.items() if node != root
    )
