"""Helpers for building small inputs and comparing results."""

import itertools
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from milepost.plans.catalog import Plan, get_sql_definition
from milepost.sources.tables import TABLE_SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
}
DEFAULT_REPORT = dict(
    time_s=0,
    vid=1,
    spd=50,
    xway=0,
    lane=1,
    dir=0,
    seg=50,
    pos=264_000,
    received_s=0,
    delivery_no=1,
)


def create_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = pa.schema(
        (name, ARROW_TYPES[type_name])
        for name, type_name in map(str.split, schema.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema))


def report(**overrides) -> tuple:
    """Build a ``position_reports`` row from the defaults, overriding the given fields."""
    return tuple((DEFAULT_REPORT | overrides).values())


def create_reports_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, rows, TABLE_SCHEMAS["position_reports"])


def round_trip_parquet(df: DataFrame, path: Path) -> DataFrame:
    """Write the DataFrame to a new Parquet table and read it back."""
    df.write.parquet(str(path))
    return df.sparkSession.read.schema(df.schema).parquet(str(path))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def write_lines(path: Path, lines: Iterable[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def read_csv_lines(directory: Path | str) -> list[str]:
    """Return the sorted lines of all CSV part files under a directory."""
    return sorted(
        line
        for file in Path(directory).rglob("part-*.csv")
        for line in file.read_text().splitlines()
    )


def query_tables(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the tables in a data directory."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, plan: Plan, data_dir: str) -> None:
    """Assert that the result matches the plan's SQL definition in columns, types and rows, including duplicates.

    An empty result fails, since the comparison would pass trivially.
    """

    def to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
        sort_keys = [
            (field.name, "ascending")
            for field in table.schema
            if not pa.types.is_floating(field.type)
        ]
        return table.sort_by(sort_keys).to_pandas(types_mapper=pd.ArrowDtype)

    actual = to_sorted_pandas(result_df.toArrow())
    expected = to_sorted_pandas(query_tables(data_dir, get_sql_definition(plan)))
    assert len(actual) == len(expected) > 0
    assert list(actual.dtypes.items()) == list(expected.dtypes.items())
    for name, dtype in expected.dtypes.items():
        if dtype.kind == "f":
            pd.testing.assert_series_equal(
                actual[name].astype(float), expected[name].astype(float), rtol=1e-9
            )
        else:
            pd.testing.assert_series_equal(
                actual[name], expected[name], check_exact=True
            )


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list populated on exit with every physical plan run in the block, including writes and micro-batches."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def iter_executions_newest_first() -> Iterator:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return (executions.apply(i) for i in reversed(range(executions.size())))

    plans = []
    last_id = next(
        (execution.executionId() for execution in iter_executions_newest_first()), -1
    )
    yield plans
    new_executions = itertools.takewhile(
        lambda execution: execution.executionId() > last_id,
        iter_executions_newest_first(),
    )
    plans += [execution.physicalPlanDescription() for execution in new_executions]


@contextmanager
def rows_read(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list populated on exit with the input row count of each stage run in the block.

    A cached batch counts as one row.
    """
    sc = spark.sparkContext
    job_group = uuid4().hex
    counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    counts += [
        status_store.lastStageAttempt(stage_id).inputRecords()
        for stage_id in sorted(stage_ids)
    ]


def count_shuffles(physical_plans: Iterable[str], key: str) -> int:
    """Count the shuffles whose partitioning columns include ``key``. Duplicate entries within a plan count once."""
    shuffle_pattern = (
        rf"Arguments: ((?:hash|range)partitioning\(.*\b{key}#.*\)), [A-Z_]+, \[plan_id"
    )
    return sum(len(set(re.findall(shuffle_pattern, plan))) for plan in physical_plans)


def fail_once(monkeypatch, module, function_name: str, *, after_call: int) -> None:
    """Patch a function in ``module`` to raise once, right after its ``after_call``-th call completes."""
    original = getattr(module, function_name)
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(call_counter) == after_call:
            raise RuntimeError("stopped by the test")
        return result

    monkeypatch.setattr(module, function_name, wrapper)
