"""Test that rerunning a job against an existing store is incremental and idempotent."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ductflow.jobs.tagged_tables import TaggedTables, escape_name
from ductflow.plans.dashboard.queries import dashboard_refresh
from ductflow.plans.ingest import queries as ingest
from ductflow.plans.monitor.queries import write_audit_log
from ductflow.plans.records.queries import grow_tagged_tables
from ductflow.plans.sensors.queries import sensor_rollups
from ductflow.sources.store import Store
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    at,
    metric,
    payload,
    get_physical_plan,
    collect_rows,
    topic,
)

ROOM_TEMP_PAYLOAD = payload(metric("Inputs/Room_temp", 21.5))


def write_input_file(data_dir: Path, table_name: str, *rows: tuple) -> None:
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part [{len(list(table_dir.iterdir()))}] 100%.parquet"
    pq.write_table(create_arrow_table(rows, table_name), table_dir / file_name)


@pytest.fixture
def data(tmp_path):
    write_input_file(tmp_path / "data", "known_tables", ("fan_rpm", "INT", at(days=-9)))
    write_input_file(tmp_path / "data", "subscriptions", ("fleet", "#"))
    return tmp_path / "data"


def test_subscriber_processes_new_files_once_regardless_of_path_format(
    spark, tmp_path, data
):
    def run_and_collect_counts(input_path):
        counts_df = ingest.run_subscriber(spark, input_path, "fleet", tmp_path)
        return sorted(collect_rows(counts_df, "ingest_id", "events", "readings"))

    write_input_file(
        data, "messages", (1, at(seconds=5), topic("NDATA"), ROOM_TEMP_PAYLOAD)
    )
    assert run_and_collect_counts(data) == [(1, 2, 1)]
    write_input_file(
        data,
        "messages",
        (2, at(), topic("NBIRTH"), payload()),
        (3, at(), topic("DDATA"), ROOM_TEMP_PAYLOAD),
    )
    # The late-arriving NBIRTH also retracts the first message's unregistered-data warning.
    assert (
        run_and_collect_counts(data)
        == run_and_collect_counts(f"{data.as_uri()}/")
        == [(1, 1, 1), (2, 2, 0), (3, 1, 1)]
    )
    with pytest.raises(ValueError, match="started with subscriber fleet"):
        dashboard_refresh(spark, data, tmp_path)


def test_text_logs_get_new_version_only_for_new_input_files(spark, tmp_path, data):
    def run_and_collect_rules(output_dir):
        return sorted(collect_rows(write_audit_log(spark, data, output_dir), "rule"))

    write_input_file(
        data, "messages", (1, at(seconds=5), topic("NDATA"), ROOM_TEMP_PAYLOAD)
    )
    assert ("unregistered_data",) in run_and_collect_rules(tmp_path)
    write_input_file(data, "messages", (2, at(), topic("NBIRTH"), payload()))
    assert ("unregistered_data",) not in run_and_collect_rules(tmp_path)
    assert run_and_collect_rules(tmp_path) == run_and_collect_rules(tmp_path / "fresh")
    assert sorted(path.name for path in tmp_path.glob("logs*")) == ["logs", "logs-1"]


def test_jobs_on_overlapping_routes_share_a_store(spark, tmp_path, data):
    write_input_file(
        data,
        "messages",
        (1, at(), topic("DDATA"), ROOM_TEMP_PAYLOAD),
        (2, at(), topic("NDATA"), ROOM_TEMP_PAYLOAD),
    )
    assert ingest.ingest_device_data(spark, data, tmp_path).count() == 1
    assert dashboard_refresh(spark, data, tmp_path).count() == 1
    store = Store(spark, tmp_path)
    assert sorted(collect_rows(store.readings.read(), "scope")) == [
        ("device",),
        ("node",),
    ]
    assert store.receipts.read().count() == 1

    plan = get_physical_plan(ingest.recent_metric_rows(spark, data, output=tmp_path))
    partition_filters = next(
        line for line in plan.splitlines() if line.startswith("PartitionFilters")
    )
    assert "= device" in partition_filters and ">= 2025-03-09" in partition_filters
    assert "EqualTo(table_name,room_temp)" in plan and "from_json" not in plan


def test_node_ingest_requires_only_messages_and_creates_no_catalog(spark, tmp_path):
    write_input_file(
        tmp_path / "data", "messages", (1, at(), topic("NDATA"), ROOM_TEMP_PAYLOAD)
    )
    assert ingest.ingest_node_data(spark, tmp_path / "data", tmp_path).count() == 1
    assert not (tmp_path / "catalog").exists()


def test_rollups_include_late_arriving_file(spark, tmp_path, data):
    write_input_file(
        data,
        "sensor_data",
        (at(days=-1), "n", "d", "m", 9.0),
        (at(), "n", "d", "m", 1.0),
    )
    sensor_rollups(spark, data, tmp_path)
    write_input_file(data, "sensor_data", (at(minutes=1), "n", "d", "m", 3.0))
    daily_df = sensor_rollups(spark, data, tmp_path).filter("grain = 'day'")
    assert sorted(collect_rows(daily_df, "mean_value")) == [(2.0,), (9.0,)]


def test_replay_interrupted_between_commits_creates_no_duplicates(
    spark, tmp_path, data, stop_at_commit
):
    def run_replay():
        replay_df = ingest.quarantine_replay(
            spark, data, tmp_path, {"fan_rpm": "LONG", "none": "INT"}
        )
        return sorted(
            collect_rows(replay_df, "ingest_id", "pos", "state", "reason", "value_long")
        )

    rpm_payload = payload(
        *(metric("Inputs/Fan_rpm", value) for value in (900, 2**40, 0.5))
    )
    write_input_file(
        data,
        "messages",
        (1, at(), topic("DDATA"), rpm_payload),
        (9, at(), topic("DDATA"), "{"),
    )
    ingest.ingest_device_data(spark, data, tmp_path)
    with stop_at_commit("quarantine"):
        run_replay()
    write_input_file(data, "messages", (2, at(), topic("DDATA"), rpm_payload))
    expected = [
        (1, 0, "kept", None, 900),
        (1, 1, "replayed", None, 2**40),
        (1, 2, "quarantined", "bad_value", None),
        (2, 0, "kept", None, 900),
        (2, 1, "kept", None, 2**40),
        (2, 2, "quarantined", "bad_value", None),
    ]
    assert run_replay() == run_replay() == expected
    assert Store(spark, tmp_path).quarantine.read().filter("pos IS NULL").count() == 1


def test_tagged_table_schema_evolution_adds_columns_and_preserves_types(
    spark, tmp_path, data, stop_at_commit
):
    def make_row(days, table_name, *fields):
        return (
            at(days=days),
            None,
            table_name,
            None,
            [(*field, None, None) for field in fields],
        )

    write_input_file(
        data,
        "tagged_rows",
        make_row(0, "t/1", ("ts", 1.5, None)),
        make_row(0, "T/1", ("ts", None, 2)),
    )
    with stop_at_commit(escape_name("t/1")):
        grow_tagged_tables(spark, data, tmp_path)
    next_day_row = make_row(1, "t/1", ("ts", None, 3), ("Ts", None, 4))
    write_input_file(
        data,
        "tagged_rows",
        next_day_row,
        make_row(0, "T/1", ("ts", 0.5, None)),
        make_row(0, "", ("a", 1.0, None)),
    )
    for _ in range(2):
        values_df = grow_tagged_tables(spark, data, tmp_path)
    assert_same_rows(
        collect_rows(
            values_df, "target_table", "column_name", "double_value", "long_value"
        ),
        [("t/1", "ts", 1.5, None), ("t/1", "ts", 3.0, None), ("t/1", "Ts", None, 4)]
        + [("T/1", "ts", None, 2)],
    )
    tables = TaggedTables(spark, f"{tmp_path}/tagged")
    new_column_rows = sorted(
        collect_rows(tables.table("t/1").read(), "day", escape_name("Ts"))
    )
    assert new_column_rows == [(date(2025, 3, 9), None), (date(2025, 3, 10), 4)]
    assert sorted(collect_rows(tables.quarantine.read(), "reason")) == [
        ("no_table",),
        ("wrong_type",),
    ]
