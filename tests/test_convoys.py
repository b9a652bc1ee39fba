from pyspark.sql import functions as F

from milepost.analytics import convoys
from milepost.analytics.convoys import find_convoys
from milepost.plans.movements import convoy_groups
from milepost.sources.tables import load_reports
from tests.support import (
    assert_matches_sql,
    report,
    create_reports_df,
    collect_sorted_rows,
)


def test_deferring_hot_key_reports_preserves_all_edges(spark, awkward_dir):
    groups_df = find_convoys(load_reports(spark, awkward_dir), crowd_size=1)
    assert_matches_sql(groups_df, convoy_groups, awkward_dir)


def test_hot_key_counts_as_encounter_without_full_self_join(spark):
    hot_key_rows = [report(vid=vid, seg=0, pos=0) for vid in range(60_000)]

    def make_trajectory(vid: int, delay_s: int, miles: int) -> list[tuple]:
        return [
            report(vid=vid, time_s=60 * seg + delay_s, seg=seg, pos=5280 * seg)
            for seg in range(1, miles + 1)
        ]

    # Four shared segments plus the hot key give five encounters. Vehicles 7 and 9 are connected only through 8.
    rows = (
        hot_key_rows
        + make_trajectory(7, 0, miles=4)
        + make_trajectory(8, 2, miles=4)
        + make_trajectory(9, 4, miles=4)
        + make_trajectory(10, 0, miles=3)
    )

    assert collect_sorted_rows(find_convoys(create_reports_df(spark, rows))) == [
        (7, 7, 3, 1),
        (8, 7, 3, 2),
        (9, 7, 3, 1),
    ]


def test_large_convoy_join_is_exact_and_distributed_across_tasks(spark, monkeypatch):
    find_encounters = convoys._meetings
    encounter_dfs = []
    monkeypatch.setattr(
        convoys,
        "_meetings",
        lambda *args: encounter_dfs.append(find_encounters(*args)) or encounter_dfs[-1],
    )
    rows = [
        report(vid=vid, time_s=60 * seg, seg=seg, pos=5280 * seg)
        for vid in range(2000)
        for seg in range(5)
    ]

    assert collect_sorted_rows(find_convoys(create_reports_df(spark, rows))) == [
        (vid, 0, 2000, 1999) for vid in range(2000)
    ]

    pairs_per_task_df = encounter_dfs[0].groupBy("seg", F.spark_partition_id()).count()
    assert pairs_per_task_df.agg(F.max("count")).first()[0] < 0.6 * 2000 * 1999 / 2
