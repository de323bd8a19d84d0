"""End-to-end tests for the ingest and monitor jobs: stored output and idempotent reruns."""

from collections import Counter
from dataclasses import replace
from datetime import timedelta

import pytest

from ductflow.jobs.ingest import ingest_messages
from ductflow.operators.audit import audit_events
from ductflow.operators.catalog import TableNotFoundError
from ductflow.operators.views import metric_table
from ductflow.plans.ingest.queries import run_subscriber
from ductflow.plans.listing import build_expected_sql
from ductflow.plans.monitor import queries as monitor
from ductflow.settings import DEFAULTS
from ductflow.sources.inputs import read_input
from ductflow.sources.store import Store
from ductflow.sources.table import Batch
from tests import odd_tables
from tests.support import (
    assert_same_rows,
    at,
    messages,
    metric,
    payload,
    collect_rows,
    run_sql,
    topic,
    write_data_dir,
)

SHORT_SESSION_MESSAGES = (
    (
        at(),
        topic("NBIRTH"),
        payload(
            metric("bdSeq", 1, "UInt64"),
            metric("Node Control/Reboot", False, "Boolean"),
            metric("Properties/Hardware", "K2", "String"),
            metric("Inputs/Mode", "Auto", "String"),
            metric("Inputs/Fan_rpm", 0, "Int"),
        ),
    ),
    (
        at(seconds=1),
        topic("DDATA"),
        payload(metric("Inputs/Fan_rpm", 900.0), metric("Inputs/Mode", 1)),
    ),
    (at(seconds=2), topic("NDEATH")),
)


def test_short_session_is_ingested(spark, tmp_path):
    store = Store(spark, tmp_path)
    ingest_messages(messages(spark, *SHORT_SESSION_MESSAGES), store, Batch("life"))
    readings_df = store.readings.read()
    catalog_df = store.catalog.read()

    column_types = dict(collect_rows(catalog_df, "table_name", "column_type"))
    assert column_types == {"mode": "STRING", "fan_rpm": "INT"}
    fan_df = metric_table(readings_df, catalog_df, " Fan_RPM?")
    assert (collect_rows(fan_df), fan_df.dtypes[3]) == (
        [(at(), "n", "d", 900)],
        ("value", "int"),
    )
    assert metric_table(readings_df, catalog_df, "mode").isEmpty()
    with pytest.raises(TableNotFoundError):
        metric_table(readings_df, catalog_df, "fan-rpm")

    quarantined_rows = collect_rows(
        store.quarantine.read(), "pos", "value_sent", "reason"
    )
    assert quarantined_rows == [(1, "1", "wrong_column")]
    receipts = collect_rows(
        store.receipts.read(), "status", "tables_created", "inserted_metrics"
    )
    assert sorted(receipts) == [("ok", 2, None), ("partial", None, 1)]
    assert list(tmp_path.glob("readings/*/scope=device/day=2025-03-09/*.parquet"))


def test_short_session_emits_audit_events(spark):
    events_df = audit_events(messages(spark, *SHORT_SESSION_MESSAGES))
    assert sorted(collect_rows(events_df, "ts", "rule", "value_num")) == [
        (at(), "birth_control", None),
        (at(), "birth_hardware", None),
        (at(), "birth_received", None),
        (at(), "birth_sequence", None),
        (at(seconds=1), "device_data_received", None),
        (at(seconds=2), "death_received", None),
        (at(seconds=2), "unexpected_death", 0),
        (at(minutes=1), "periodic_check", 0),
    ]


def test_every_data_metric_is_stored_or_quarantined_once(spark, tmp_path, odd_dir):
    store = Store(spark, tmp_path)
    ingest_messages(read_input(spark, odd_dir, "messages"), store, Batch("all"))
    quarantine_df = store.quarantine.read()
    rejected_metrics_df = quarantine_df.filter("pos IS NOT NULL AND route != 'NBIRTH'")
    processed_df = store.readings.read().unionByName(
        rejected_metrics_df, allowMissingColumns=True
    )
    expected_sql = f"SELECT ingest_id, pos FROM ({build_expected_sql('valid_metrics')}) WHERE route != 'NBIRTH'"
    assert_same_rows(
        collect_rows(processed_df, "ingest_id", "pos"),
        collect_rows(run_sql(odd_dir, expected_sql)),
    )

    expected_rejections = run_sql(
        odd_dir,
        f"SELECT messages.*, reason FROM messages JOIN ({build_expected_sql('validate_payloads')})"
        " USING (ingest_id) WHERE NOT valid",
    )
    rejected_messages_df = quarantine_df.filter("pos IS NULL")
    assert_same_rows(
        collect_rows(rejected_messages_df, *expected_rejections.column_names),
        collect_rows(expected_rejections),
    )


def test_subscriber_reconciles_messages_after_interruption(
    spark, tmp_path, odd_dir, stop_at_commit
):
    with stop_at_commit("readings"):
        run_subscriber(spark, odd_dir, "fleet", tmp_path / "store")
    reconciliation_df = run_subscriber(spark, odd_dir, "fleet", tmp_path / "store")

    deliveries = collect_rows(
        run_sql(odd_dir, build_expected_sql("filter_subscriptions"))
    )
    received_ids = {
        ingest_id for subscriber, ingest_id, _ in deliveries if subscriber == "fleet"
    }
    tables = odd_tables.build_tables()
    tables["messages"] = [row for row in tables["messages"] if row[0] in received_ids]
    subscriber_dir = write_data_dir(tmp_path / "own", **tables)

    def get_expected_rows(query_name, *columns):
        return collect_rows(
            run_sql(subscriber_dir, build_expected_sql(query_name)).select(
                ["ingest_id", *columns]
            )
        )

    event_counts = Counter(get_expected_rows("audit_events"))
    reading_counts = Counter(get_expected_rows("ingest_stream"))
    reasons = dict(get_expected_rows("validate_payloads", "reason"))
    expected = [
        (n, route, event_counts[n,], reading_counts[n,], reasons.get(n))
        for n, route in get_expected_rows("decode_topics", "route")
    ]
    assert_same_rows(collect_rows(reconciliation_df), expected)


def test_audit_log_writes_one_line_per_event_in_time_order(spark, tmp_path):
    multiline_payload = payload(metric("Hardware\r\nrev", "a\u2028b", "String"))
    rows = [
        *odd_tables.build_tables()["messages"],
        (10**6, at(), topic("NBIRTH", "x\ny"), multiline_payload),
    ]
    data_dir = write_data_dir(tmp_path / "data", messages=rows)
    lines_df = monitor.write_audit_log(spark, data_dir, tmp_path)

    events = collect_rows(run_sql(data_dir, build_expected_sql("audit_events")))
    expected_headers = [
        (event[0].isoformat(" ", "milliseconds"), *event[1:4]) for event in events
    ]
    assert_same_rows(
        collect_rows(lines_df, "log_time", "channel", "level", "rule"), expected_headers
    )
    expected_message = (
        r"birth_hardware - Node: x\ny, Group: g, Metric: Hardware\n\nrev, Value: a\nb"
    )
    expected_message += r", Topic: spBv1.0/g/NBIRTH/x\ny"
    assert (
        f"[2025-03-09 00:00:00.000] [access] [info] {expected_message}",
    ) in collect_rows(lines_df, "line")
    for channel in ("security", "sparkplug", "access", "system"):
        files = [
            f.read_text().splitlines()
            for f in tmp_path.glob(f"logs/*{channel}/*/part-*")
        ]
        assert {line.split()[2] for file in files for line in file} == {f"[{channel}]"}
        assert all(file == sorted(file, key=lambda line: line[:25]) for file in files)


def test_audit_log_is_empty_for_empty_input(spark, empty_dir):
    assert monitor.write_audit_log(spark, empty_dir).isEmpty()


def test_rate_alerts_fire_only_above_threshold(spark, tmp_path):
    rows = [(at(), topic("NDATA"))] * 1000 + [(at(minutes=1), topic("DDATA"))] * 1001
    data_dir = write_data_dir(
        tmp_path, messages=[(n, *row) for n, row in enumerate(rows)]
    )
    columns = ("ts", "rule", "message_count")
    alerts_df = monitor.rate_alerts(spark, data_dir)
    assert collect_rows(alerts_df, *columns) == [(at(minutes=2), "data_rate", 1001)]

    hourly_settings = replace(
        DEFAULTS, check_interval=timedelta(hours=1), max_data_messages=2000
    )
    alerts_df = monitor.rate_alerts(spark, data_dir, hourly_settings)
    assert collect_rows(alerts_df, *columns) == [(at(hours=1), "data_rate", 2001)]


def test_alert_thresholds_and_metric_keywords_are_configurable(spark, tmp_path):
    text = payload(
        metric("Room_temp", 31), metric("Board_Temperature", 99), metric("CO2", 1201)
    )
    data_dir = write_data_dir(tmp_path, messages=[(1, at(), topic("NDATA"), text)])
    strict_settings = replace(
        DEFAULTS, max_temperature=30, max_co2=1200, temperature_words=("_temp",)
    )
    alerts_df = monitor.threshold_alerts(spark, data_dir, strict_settings)
    assert sorted(collect_rows(alerts_df, "pos", "rule")) == [
        (0, "node_temperature"),
        (2, "co2"),
    ]
