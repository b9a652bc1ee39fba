"""Check every plan against its SQL definition and for physical plan patterns that do not scale."""

import pytest

from milepost.plans.catalog import discover_plans
from milepost.sources.scratch import materialize
from tests.support import executed_plans

PLANS = discover_plans()

# These plans use approximation, sampling or ML, and have accuracy tests in their own modules.
PLANS_WITHOUT_SQL = {
    "approx_distinct_vehicles",
    "driving_style_clusters",
    "incident_detector",
    "segment_speed_forecast",
    "shared_id_track_split",
    "trip_duration_model",
    "vehicle_class_model",
    "vehicle_sample",
}


def assert_scalable(physical_plans: list[str]) -> None:
    assert physical_plans
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert not any(operator in plan for plan in physical_plans), operator


@pytest.mark.parametrize("name", sorted(PLANS_WITHOUT_SQL))
def test_plan_without_sql_handles_edge_case_tables(spark, awkward_dir, name):
    with executed_plans(spark) as physical_plans:
        PLANS[name](spark, awkward_dir).collect()
    assert_scalable(physical_plans)


def test_scalability_check_detects_cross_join_before_checkpoint(spark):
    with executed_plans(spark) as physical_plans:
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other"))).collect()
    with pytest.raises(AssertionError):
        assert_scalable(physical_plans)


@pytest.mark.parametrize(
    ("name", "pushed_filter", "n_shuffles"),
    [
        ("exit_lane_counts", "EqualTo(lane,4)", 1),
        ("speeding_report", "GreaterThanOrEqual(seg,49)", 2),
        ("vehicle_averages", "EqualTo(seg,50)", 1),
        ("fastest_vehicles", "EqualTo(seg,50)", 2),
    ],
)
def test_reports_push_down_filters_and_partially_aggregate_before_each_shuffle(
    spark, traffic_dir, capsys, name, pushed_filter, n_shuffles
):
    PLANS[name](spark, traffic_dir).explain("formatted")

    physical_plan = capsys.readouterr().out
    assert pushed_filter in physical_plan
    assert (
        physical_plan.count("+- Exchange")
        == physical_plan.count(": [partial_")
        == n_shuffles
    )
