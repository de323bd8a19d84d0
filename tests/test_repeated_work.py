"""Test that jobs writing to a store avoid redundant computation and low parallelism."""

import re

from pyspark.sql import DataFrameWriter

from ductflow.jobs import ingest
from ductflow.jobs.sensor_table import SensorTable
from ductflow.jobs.subscriber import reconcile_messages, process_messages
from ductflow.session import MESSAGE_SPLIT_BYTES, overridden
from ductflow.sources.inputs import SCHEMAS
from ductflow.sources.store import Store
from ductflow.sources.table import Batch, Table
from ductflow.streaming import subscriber
from ductflow.streaming.ingest import IngestStream
from tests.support import (
    at,
    create_dataframe,
    messages,
    metric,
    payload,
    get_physical_plan,
    collect_rows,
    topic,
)

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def record_calls(monkeypatch, target, name: str) -> list[tuple]:
    """Spy on a callable and return a list that collects each call's positional arguments."""
    calls, original = [], getattr(target, name)

    def spy(*args, **kwargs):
        calls.append(args)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, spy)
    return calls


def make_ddata_message(*metric_names: str, minutes: int = 0) -> tuple:
    return (
        at(minutes=minutes),
        topic("DDATA"),
        payload(*(metric(name, 1.5) for name in metric_names)),
    )


def test_declaration_scan_skips_entries_for_existing_tables(
    spark, tmp_path, monkeypatch
):
    store = Store(spark, tmp_path)
    ingest.ingest_messages(
        messages(spark, make_ddata_message("old")), store, Batch("feed", 0)
    )
    scan_calls = record_calls(monkeypatch, ingest, "declared_tables")
    next_batch_df = messages(
        spark, make_ddata_message("old", "new", minutes=1), first_id=2
    )
    ingest.ingest_messages(next_batch_df, store, Batch("feed", 1))
    assert [collect_rows(entries_df, "table_name") for entries_df, _ in scan_calls] == [
        [("new",)]
    ]
    catalog_rows = collect_rows(store.catalog.read(), "table_name", "first_ingest_id")
    assert sorted(catalog_rows) == [("new", 2), ("old", 1)]


def test_stream_caps_split_size_and_preserves_smaller_settings(spark, tmp_path):
    for configured, expected in {
        "1g": MESSAGE_SPLIT_BYTES,
        "64KB": 65536,
        "500": 500,
    }.items():
        with overridden(spark, {MAX_PARTITION_BYTES_KEY: configured}):
            assert IngestStream(spark, tmp_path).spark_settings == {
                MAX_PARTITION_BYTES_KEY: str(expected)
            }


def test_logs_are_written_from_stored_events(spark, tmp_path, monkeypatch):
    subscriptions_df = create_dataframe(spark, [("all", "#")], "subscriptions")
    job = subscriber.SubscriberStream(spark, tmp_path, subscriptions_df, "all")
    write_calls = record_calls(monkeypatch, subscriber, "write_text_logs")
    job.take(messages(spark, make_ddata_message("m")), Batch("stream"))
    ((logged_df, _),) = write_calls
    assert collect_rows(logged_df, "rule", "topic") == [
        ("device_data_received", topic("DDATA"))
    ]
    assert set(logged_df.inputFiles()) <= set(job.store.events.read().inputFiles())


def test_last_added_excludes_compacted_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("ductflow.sources.table.MAX_SMALL_WRITES", 2)
    table = Table(spark, tmp_path)
    for batch_id in range(3):
        table.append(
            create_dataframe(spark, [(batch_id,)], "n int"), Batch("feed", batch_id)
        )
        assert collect_rows(table.last_added()) == [(batch_id,)]
    assert sorted(collect_rows(table.read())) == [(0,), (1,), (2,)]


def test_event_and_reading_counts_use_hash_aggregation(spark, tmp_path):
    store = Store(spark, tmp_path)
    split_bytes = spark.conf.get(MAX_PARTITION_BYTES_KEY)
    messages_df = messages(
        spark, make_ddata_message("a", "b"), (at(), topic("DDATA")), (at(), "other")
    )
    process_messages(messages_df, messages_df, store, Batch("feed"))
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == split_bytes
    reconciliation_df = reconcile_messages(messages_df, store)
    count_nodes = [
        node
        for node in get_physical_plan(reconciliation_df).split("\n\n")
        if "count(is_reading" in node
    ]
    assert count_nodes and all("HashAggregate" in node for node in count_nodes)
    assert sorted(collect_rows(reconciliation_df)) == [
        (1, "DDATA", 1, 2, None),
        (2, "DDATA", 2, 0, "bad_json"),
        (3, "UNKNOWN", 1, 0, None),
    ]


def test_backfill_shuffles_and_sorts_once(spark, tmp_path, monkeypatch):
    table = SensorTable(spark, tmp_path)
    existing = [("d", 1.0), ("d", 2.0), (None, 3.0), ("quiet", 4.0), ("quiet", 4.0)]
    rows = [(at(), "n", device, "m", value) for device, value in existing]
    table.append(create_dataframe(spark, rows, "sensor_data"), Batch("collector"))
    incoming = [
        ("d", 9.0),
        ("d", 5.0),
        (None, 6.0),
        ("new", 8.0),
        ("new", 7.0),
        ("quiet", None),
    ]
    readings_df = create_dataframe(
        spark,
        [
            (at(), "n", device, "m", value, at(), 1, pos)
            for pos, (device, value) in enumerate(incoming)
        ],
        f"{SCHEMAS['sensor_data']}, arrival_ts timestamp, ingest_id bigint, pos int",
    )
    write_calls = record_calls(monkeypatch, DataFrameWriter, "__init__")
    table.backfill(readings_df, Batch("fix"))
    ((_, written_df),) = write_calls
    assert re.findall(r"\(\d+\) (Exchange|Sort)\b", get_physical_plan(written_df)) == [
        "Exchange",
        "Sort",
    ]
    assert sorted(
        collect_rows(table.backfill_actions(Batch("fix")), "metric_value", "action")
    ) == [
        *((3, "kept"), (4, "kept"), (4, "kept")),
        *((5, "updated"), (6, "inserted"), (7, "inserted")),
    ]
