"""Test the physical plan properties that determine how the jobs scale."""

import re

import pytest

from ductflow.jobs.sensor_table import SensorTable
from ductflow.operators import dashboard
from ductflow.plans.common import read_parsed_messages
from ductflow.plans.listing import discover_queries
from ductflow.sources.inputs import read_input
from ductflow.sources.table import Batch
from ductflow.sources.scratch import checkpointed
from tests.support import at, get_physical_plan

QUERIES = discover_queries()

SHUFFLE_FREE_QUERIES = (
    "decode_topics",
    "filter_subscriptions",
    "message_trail",
    "decode_registers",
)
PAYLOAD_FREE_QUERIES = (
    *(
        "decode_topics",
        "filter_subscriptions",
        "rate_alerts",
        "heavy_topics",
        "node_state",
    ),
    *(
        "node_sessions",
        "unregistered_data",
        "stale_nodes",
        "stale_periods",
        "crash_loops",
    ),
)
SINGLE_PARSE_QUERIES = (
    *("explode_metrics", "type_metrics", "threshold_alerts"),
    *("parse_failures", "arrival_lag"),
)
OTHER_QUERIES = (
    *("alarm_context", "control_write_checks", "resample_series", "sensor_anomalies"),
    *("undeclared_metrics", "node_availability", "series_datapoints", "co2_forecast"),
)


@pytest.mark.parametrize(
    "name",
    sorted(
        {
            *SHUFFLE_FREE_QUERIES,
            *PAYLOAD_FREE_QUERIES,
            *SINGLE_PARSE_QUERIES,
            *OTHER_QUERIES,
        }
    ),
)
def test_physical_plan_avoids_expensive_operations(spark, odd_dir, name, monkeypatch):
    checkpoint_plans = []

    def checkpoint_spy(df):
        checkpoint_plans.append(get_physical_plan(df))
        return checkpointed(df)

    monkeypatch.setattr("ductflow.operators.histogram.checkpointed", checkpoint_spy)
    plan = get_physical_plan(QUERIES[name](spark, odd_dir)) + "".join(checkpoint_plans)
    assert not re.search("Python|Pandas|CartesianProduct|Broadcast", plan)
    if name in SHUFFLE_FREE_QUERIES:
        assert "Exchange" not in plan
    if name in PAYLOAD_FREE_QUERIES:
        assert "payload" not in plan
    if name in SINGLE_PARSE_QUERIES:
        single_parse_plan = get_physical_plan(read_parsed_messages(spark, odd_dir))
        assert plan.count("from_json") == single_parse_plan.count("from_json")


def test_time_range_query_prunes_partitions_and_columns(spark, tmp_path, odd_dir):
    table = SensorTable(spark, tmp_path)
    table.append(read_input(spark, odd_dir, "sensor_data"), Batch("all"))
    time_range = dashboard.TimeRange.requested(now=at())
    plan = get_physical_plan(dashboard.sensor_timeseries(table.read(), "m", time_range))
    assert re.search(
        r"PartitionFilters: .*day#\d+ >= 2025-03-08.*day#\d+ <= 2025-03-09", plan
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(ts.*EqualTo\(metric_name,m\)", plan
    )
    assert (
        "ReadSchema: struct<ts:timestamp,metric_name:string,metric_value:double>"
        in plan
    )


def test_latest_readings_avoids_global_sort(spark, odd_dir):
    plan = get_physical_plan(
        dashboard.latest_readings(read_input(spark, odd_dir, "sensor_data"))
    )
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_only_slice_boundary_rows_are_shuffled_twice(spark, odd_dir):
    sessions_df = QUERIES["node_sessions"](spark, odd_dir)
    sessions_df.collect()
    plan = (
        sessions_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan")[0]
    )
    assert len(re.findall(r"- Exchange ", plan)) == 2 and "ReusedExchange" in plan
    second_shuffle = plan.split("Exchange hashpartitioning(group_id")[1].split(
        "Window"
    )[0]
    assert re.search(r"Filter \(isnull\(\S+\) OR isnull\(\S+\)\)", second_shuffle), plan
