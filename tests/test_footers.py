"""Tests for row count estimation from Parquet footers and the fallback to a Spark count."""

import pytest
from pyspark.sql import functions as F

from milepost.sources import footers
from milepost.sources.footers import estimate_rows
from tests.support import executed_plans


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("footers") / "with a blank")
    spark.range(0, 1000, 1, 1).withColumn("part", F.col("id") % 10).write.partitionBy(
        "part"
    ).parquet(path)
    return spark.read.parquet(path)


def test_counts_rows_in_scanned_partitions_without_running_query(spark, table):
    with executed_plans(spark) as plans:
        assert estimate_rows(table.filter("id > 5").select("id")) == 1000
        assert estimate_rows(table.filter("part IN (1, 2)")) == 200
        assert estimate_rows(table.filter("part = 10")) == 0
    assert not plans


def test_extrapolates_row_count_from_sampled_footers(table, monkeypatch):
    monkeypatch.setattr(footers, "MAX_FOOTERS", 3)
    assert estimate_rows(table.filter("id = 0")) == pytest.approx(1000, rel=0.02)


def test_estimate_is_accurate_with_skewed_file_sizes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(footers, "MAX_FOOTERS", 1)
    row_counts_by_path = {
        str(tmp_path / name): n_rows
        for name, n_rows in [("a", 1), ("b", 50_000), ("c", 1)]
    }
    for path, n_rows in row_counts_by_path.items():
        spark.range(0, n_rows, 1, 1).write.parquet(path)
    assert estimate_rows(spark.read.parquet(*row_counts_by_path)) == pytest.approx(
        50_002, rel=0.02
    )


def test_falls_back_to_count_when_plan_is_not_a_simple_scan(spark, table):
    assert estimate_rows(table.withColumn("copy", F.explode(F.lit([1, 2, 3])))) == 3000
    assert estimate_rows(table.union(table)) == 2000
    assert estimate_rows(spark.range(7)) == 7


def test_falls_back_to_count_on_corrupt_file(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "table"))
    # Simulate a corrupt Parquet file.
    (tmp_path / "table" / "broken.parquet").write_text("this is not a Parquet file")
    reader = spark.read.schema("id bigint").option("ignoreCorruptFiles", True)
    assert estimate_rows(reader.parquet(str(tmp_path / "table"))) == 5
