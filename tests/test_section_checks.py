"""Test section speed checks when the crossings table is too large to broadcast."""

from pyspark.sql import functions as F

from milepost.operators import joins
from milepost.plans.enforcement import section_speed_checks
from tests.support import assert_matches_sql, count_shuffles, executed_plans


def test_finds_reports_near_crossings_without_shuffling_reports(
    spark, awkward_dir, either_join
):
    with executed_plans(spark) as plans:
        assert_matches_sql(
            section_speed_checks(spark, awkward_dir), section_speed_checks, awkward_dir
        )

    assert count_shuffles(plans, "salt") == 0
    assert not any("SortMergeJoin" in plan for plan in plans)


def test_prefilter_keeps_all_matching_rows_with_few_false_positives(spark):
    df = spark.range(200_000).withColumn("key", F.col("id") % 100_000)

    key_counts_pdf = (
        joins.prefilter(df, df.where("id < 10000"), ["key"])
        .groupBy("key")
        .count()
        .toPandas()
    )

    assert (
        set(range(10_000)) <= set(key_counts_pdf["key"])
        and len(key_counts_pdf) < 11_000
    )
    assert set(key_counts_pdf["count"]) == {2}
    assert joins.prefilter(df, df.where("id < 0"), ["key"]).isEmpty()
