"""Test the execution plan properties that query scalability depends on."""

import re

import pyarrow.parquet as pq
import pytest

from tests.helpers import logged_tasks
from tremorwatch import plans

QUERIES = plans.get_queries_by_name()


def executed_plan(spark, folder, name):
    result_df = QUERIES[name](spark, folder)
    result_df.toArrow()
    return (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("horizontal_acceleration", 0),
        ("decode_readings", 0),
        ("flatten_records", 0),
        ("peak_per_second", 1),
        ("stagger_peaks", 1),
        ("first_warning_per_device", 1),
        ("contiguous_warnings", 2),
        ("onset_triggers", 2),
        ("rolling_min_peak", 2),
        ("stuck_sensors", 2),
        ("shaking_warnings", 3),
        ("shaking_episodes", 3),
        ("three_axis_comparison", 4),
        ("threshold_backtest", 5),
    ],
)
def test_final_plan_has_one_scan_expected_shuffles_and_no_python_udfs(
    spark, captured, name, shuffles
):
    plan = executed_plan(spark, captured, name)
    assert plan.count("FileScan") == 1
    assert len(re.findall(r"- Exchange ", plan)) == shuffles
    assert not re.search("Python|Pandas|Arrow", plan)


@pytest.mark.parametrize(
    ("name", "table", "passes"),
    [
        ("shaking_warnings", "readings", 1),
        ("ingest_lateness", "readings", 1),
        ("adaptive_thresholds", "stored_peaks", 1),
        # These count or sample a few columns first to detect skewed keys or balance range partitions.
        ("stagger_peaks", "readings", 2),
        ("rolling_min_peak", "stored_peaks", 3),
    ],
)
def test_source_scans_are_bounded_across_all_jobs(spark, captured, name, table, passes):
    with logged_tasks(spark) as tasks:
        QUERIES[name](spark, captured).toArrow()
    row_count = pq.read_metadata(f"{captured}/{table}.parquet").num_rows
    assert row_count <= sum(task.scanned_rows for task in tasks) <= passes * row_count


@pytest.mark.parametrize(
    "name",
    [
        "locate_warnings",
        "network_events",
        "neighbor_confirmation",
        "warning_lead_times",
    ],
)
def test_range_and_distance_joins_are_equi_joins(spark, captured, name):
    plan = executed_plan(spark, captured, name)
    assert not re.search("Cartesian|NestedLoop|SinglePartition", plan)


def test_filters_on_decoded_values_do_not_reparse_json(spark, captured):
    decoded_df = QUERIES["decode_readings"](spark, captured).where(
        "y > 0 AND device_id = '005'"
    )
    plan = decoded_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(StructField(Index,IntegerType") == 1


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, captured):
    plan = executed_plan(spark, captured, "shaking_warnings")
    assert (
        "ReadSchema: struct<device_id:string,y:double,z:double,sample_t:double>" in plan
    )
    assert "GreaterThanOrEqual(sample_t,0.0)" in plan
    assert "EqualTo(acceleration_time," in executed_plan(
        spark, captured, "network_snapshot"
    )


def test_daily_ranking_applies_group_limit_before_shuffle(spark, captured):
    plan = executed_plan(spark, captured, "strongest_devices_per_day")
    assert re.search(r"WindowGroupLimit .*Partial", plan)
