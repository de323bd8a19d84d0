"""Test that streaming jobs match batch results regardless of batch boundaries and restarts."""

from collections import Counter
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ductflow.plans.listing import build_expected_sql
from ductflow.plans.streams.queries import node_hourly_stream, subscriber_stream
from ductflow.sources.inputs import read_input
from ductflow.sources.text_logs import read_text_logs
from ductflow.streaming.alerts import AlertStream
from ductflow.streaming.carried import (
    CommandOutcomeStream,
    DeduplicationStream,
    MonitorStream,
    NodeCountStream,
)
from ductflow.streaming.ingest import IngestStream
from ductflow.streaming.job import OutOfOrderError
from ductflow.streaming.subscriber import SubscriberStream
from ductflow.streaming.upserts import CurrentValueStream, NodeHourlyStream
from ductflow.streaming.windows import RateStream, SilenceStream
from tests import odd_tables
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    at,
    metric,
    payload,
    collect_rows,
    run_sql,
    topic,
    write_data_dir,
)

JOBS = {
    "monitor_stream": MonitorStream,
    "registered_nodes_stream": NodeCountStream,
    "message_rates_stream": RateStream,
    "silent_nodes_stream": SilenceStream,
    "drop_redeliveries_stream": DeduplicationStream,
    "command_outcomes_stream": CommandOutcomeStream,
    "current_values_stream": CurrentValueStream,
    "node_hourly_stream": NodeHourlyStream,
}


def feed(job, rows):
    """Write the rows to a new landing file and process all available input."""
    landing_dir = Path(job.output) / "landing"
    landing_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(landing_dir.iterdir()))
    pq.write_table(
        create_arrow_table(rows, job.input_name), landing_dir / f"{file_index}.parquet"
    )
    job.catch_up(job.source(str(landing_dir)))


def build_edge_case_batches(input_name):
    """Split the edge-case input into three batches.

    Readings are unordered. Messages are ordered across batches, with each batch
    boundary falling between two messages that share a timestamp.
    """
    rows = odd_tables.build_tables()[input_name]
    boundaries = range(len(rows))
    if input_name == "messages":
        rows.sort(key=lambda row: (row[1], row[0]))
        boundaries = [n for n in boundaries if rows[n - 1][1] == rows[n][1]]
    first = boundaries[len(boundaries) // 5]
    second = boundaries[len(boundaries) * 3 // 4]
    return [batch[::-1] for batch in (rows[:first], rows[first:second], rows[second:])]


def assert_equals_sql(result_df, data_dir, query_name):
    expected = run_sql(data_dir, build_expected_sql(query_name))
    assert expected.num_rows > 0
    assert_same_rows(
        collect_rows(result_df, *expected.column_names), collect_rows(expected)
    )


def test_ingest_recovers_from_failure_between_catalog_and_readings_commits(
    spark, tmp_path, odd_dir, stop_at_commit
):
    def create_job():
        return IngestStream(spark, tmp_path, read_input(spark, odd_dir, "known_tables"))

    first, second, third = build_edge_case_batches("messages")
    with stop_at_commit("readings"):
        feed(create_job(), first)
    feed(create_job(), second + third)
    assert_equals_sql(create_job().results(), odd_dir, "ingest_stream")
    assert_equals_sql(create_job().store.catalog.read(), odd_dir, "metric_catalog")
    quarantined = collect_rows(create_job().store.quarantine.read(), "ingest_id", "pos")
    assert len(quarantined) == len(set(quarantined)) > 0


def test_alerts_are_emitted_per_batch_regardless_of_order(spark, tmp_path, odd_dir):
    expected = collect_rows(run_sql(odd_dir, build_expected_sql("alerts_stream")))
    ingested_ids = set()
    for batch in reversed(build_edge_case_batches("messages")):
        feed(AlertStream(spark, tmp_path), batch)
        ingested_ids.update(row[0] for row in batch)
        expected_so_far = [alert for alert in expected if alert[0] in ingested_ids]
        assert_same_rows(
            collect_rows(AlertStream(spark, tmp_path).results()), expected_so_far
        )


def test_node_death_before_next_check_retracts_stale_warning(spark, tmp_path):
    job = MonitorStream(spark, tmp_path)
    feed(job, [(1, at(), topic("NBIRTH")), (2, at(minutes=60, seconds=10), "other")])
    assert sorted(collect_rows(job.results(), "rule")) == [
        ("registered",),
        ("stale_node",),
    ]
    feed(job, [(3, at(minutes=60, seconds=20), topic("NDEATH"))])
    rules = {rule for (rule,) in collect_rows(job.results(), "rule")}
    assert rules == {"registered", "normal_shutdown", "deregistered"}
    assert job.cases.open_rows().isEmpty()


def test_detects_silence_with_microsecond_precision_without_node_reconnecting(
    spark, tmp_path
):
    job = SilenceStream(spark, tmp_path)
    messages = [
        (n, at(), topic("NDATA", node))
        for n, node in enumerate(("punctual", "late", "gone"))
    ]
    feed(job, [*messages, (3, at(hours=1), topic("NCMD", "gone"))])
    job.flush()
    assert job.results().isEmpty()

    after_timeout = at(hours=1, microseconds=1)
    on_time_message = (4, at(hours=1), topic("DDATA", "punctual"))
    feed(job, [on_time_message, (5, after_timeout, topic("NDEATH", "late"))])
    job.flush()
    assert sorted(collect_rows(job.results(), "node_id")) == [("gone",), ("late",)]

    feed(job, [(6, at(hours=1, minutes=1), "other")])
    assert sorted(collect_rows(job.windows.settled_rows(), "node_id")) == [
        ("gone",),
        ("late",),
    ]


def test_closed_windows_are_evicted_from_state_store(spark, tmp_path):
    job = RateStream(spark, tmp_path)
    feed(job, [(n, at(minutes=n, seconds=30), topic("NCMD")) for n in range(20)])
    assert job.results().count() == 19
    assert spark.read.format("statestore").load(job.checkpoint).count() == 1


def test_deduplicates_chained_redeliveries_across_batches_until_state_expires(
    spark, tmp_path
):
    job = DeduplicationStream(spark, tmp_path)
    feed(
        job, [(1, at(), "t", None), (2, at(), "t", ""), (3, at(minutes=10), "t", None)]
    )
    feed(
        job,
        [
            (4, at(minutes=20), "t", None),
            (5, at(minutes=30, microseconds=1), "t", None),
        ],
    )
    assert sorted(collect_rows(job.results(), "ingest_id", "payload")) == [
        (1, None),
        (2, ""),
        (5, None),
    ]
    assert job.cases.open_rows().count() == 1


def test_late_message_is_routed_to_late_table_after_restart(spark, tmp_path, caplog):
    feed(MonitorStream(spark, tmp_path), [(2, at(minutes=1), topic("NDEATH"))])
    assert "out of message order" not in caplog.text
    job = MonitorStream(spark, tmp_path)
    feed(
        job,
        [(1, at(), topic("NBIRTH")), (3, at(minutes=1), topic("NBIRTH", "punctual"))],
    )
    assert "out of message order" in caplog.text
    assert collect_rows(job.late.read(), "ingest_id") == [(1,)]
    assert collect_rows(job.results(), "rule", "node_id") == [
        ("registered", "punctual")
    ]


def test_rejects_changed_bucket_count_or_new_checkpoint(spark, tmp_path):
    job = CurrentValueStream(spark, tmp_path)
    feed(job, [(at(), "n", "d", "m", 1.0)])
    with pytest.raises(ValueError, match="buckets"):
        feed(CurrentValueStream(spark, tmp_path, buckets=3), [])
    job.checkpoint = f"{tmp_path}/another_checkpoint"
    with pytest.raises(ValueError, match="new checkpoint"):
        feed(job, [(at(), "n", "d", "m", 2.0)])


def test_interleaved_files_are_fully_counted_or_rejected(spark, tmp_path):
    job = RateStream(spark, tmp_path)
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    messages = [(n, at(seconds=3 * n), topic("NCMD")) for n in range(400)]
    for i in range(4):
        pq.write_table(
            create_arrow_table(messages[i::4], "messages"), landing_dir / f"{i}.parquet"
        )
    with pytest.raises(OutOfOrderError, match="overlaps in time"):
        job.source(str(landing_dir), max_bytes_per_batch=1)
    job.catch_up(job.source(str(landing_dir)))
    job.flush()
    assert (
        sum(commands for (commands,) in collect_rows(job.results(), "commands")) == 400
    )
    with pytest.raises(OutOfOrderError, match="windows that had closed"):
        feed(job, [(400, at(), topic("NCMD"))])
    restarted_job = RateStream(spark, job.output)
    with pytest.raises(OutOfOrderError, match="windows that had closed"):
        restarted_job.catch_up(restarted_job.source(str(landing_dir)))


def test_subscriber_stream_matches_batch_jobs(spark, tmp_path, odd_dir, stop_at_commit):
    def create_job():
        subscriptions_df, known_tables_df = (
            read_input(spark, odd_dir, n) for n in ("subscriptions", "known_tables")
        )
        return SubscriberStream(
            spark, tmp_path, subscriptions_df, "fleet", known_tables_df
        )

    first, second, third = build_edge_case_batches("messages")
    feed(create_job(), first)
    with stop_at_commit("cases"):
        feed(create_job(), second)
    feed(create_job(), third)
    create_job().flush()

    deliveries = collect_rows(
        run_sql(odd_dir, build_expected_sql("filter_subscriptions"))
    )
    received_ids = {
        ingest_id for subscriber, ingest_id, _ in deliveries if subscriber == "fleet"
    }
    tables = odd_tables.build_tables()
    tables["messages"] = [row for row in tables["messages"] if row[0] in received_ids]
    subscriber_dir = write_data_dir(tmp_path / "own", **tables)

    def query_subscriber_data(query_name, *columns):
        return collect_rows(
            run_sql(subscriber_dir, build_expected_sql(query_name)).select(
                ["ingest_id", *columns]
            )
        )

    topics = {row[0]: row[2] for row in tables["messages"]}
    causes = dict(query_subscriber_data("parse_failures", "cause"))
    receipts = {
        n: rest
        for n, *rest in query_subscriber_data(
            "ingest_receipts", "status", "tables_created"
        )
    }
    reading_counts = Counter(query_subscriber_data("ingest_stream"))
    expected = []
    for event in collect_rows(
        run_sql(subscriber_dir, build_expected_sql("audit_events"))
    ):
        rule, n = event[3], event[7]
        cause = causes[n] if rule == "parse_failure" else None
        count = reading_counts[n,]
        details = (
            (topics[n], cause, count, *receipts.get(n, (None, None)))
            if n in topics
            else None
        )
        expected.append((*event, *(details or [None] * 5)))
    assert_same_rows(collect_rows(create_job().results()), expected)

    log_dfs = (
        read_text_logs(spark, f"{tmp_path}/{name}")
        for name in ("logs", "provisional_logs")
    )
    lines = [
        line for log_df in log_dfs for line in collect_rows(log_df, "rule", "line")
    ]
    assert Counter(rule for rule, _ in lines) == Counter(event[3] for event in expected)
    assert all("Cause: bad_" in line for rule, line in lines if rule == "parse_failure")
    assert all("Topic: " in line for rule, line in lines if rule == "unexpected_death")


def test_subscriber_without_messages_has_no_events(spark, empty_dir):
    assert subscriber_stream(spark, empty_dir).isEmpty()


def test_command_stays_pending_until_response_or_timeout(spark, tmp_path):
    job = CommandOutcomeStream(spark, tmp_path)
    reboot = payload(metric("Reboot", True, "Boolean"))
    commands = [
        (1, at(), topic("NCMD", "a"), reboot),
        (2, at(), topic("NCMD", "b"), reboot),
    ]
    feed(job, [*commands, (3, at(minutes=5), "other")])
    assert job.cases.open_rows().count() == 2
    after_timeout = at(minutes=5, microseconds=1)
    feed(
        job,
        [
            (4, at(minutes=5), topic("NBIRTH", "a")),
            (5, after_timeout, topic("NBIRTH", "b")),
        ],
    )
    assert sorted(collect_rows(job.results(), "ingest_id", "birth_id")) == [
        (1, 4),
        (2, None),
    ]
    assert job.cases.open_rows().isEmpty()


def test_running_query_processes_files_on_arrival(spark, tmp_path):
    job = CurrentValueStream(spark, tmp_path / "output")
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    query = job.start(job.source(str(landing_dir)), timedelta(seconds=0.2))
    try:
        for hours, value in ((2, 21.0), (1, 99.0)):
            arrow_table = create_arrow_table(
                [(at(hours=hours), "n", "d", "m", value)], "sensor_data"
            )
            pq.write_table(arrow_table, tmp_path / "draft")
            (tmp_path / "draft").rename(landing_dir / f"{hours}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_rows(job.results()) == [("n", "d", "m", at(hours=2), 21.0)]


def test_interrupted_replay_resumes_from_checkpoint(
    spark, tmp_path, odd_dir, stop_at_commit
):
    with stop_at_commit("hours"):
        node_hourly_stream(spark, odd_dir, tmp_path)
    for _ in range(2):
        hourly_df = node_hourly_stream(spark, odd_dir, tmp_path)
        assert_equals_sql(hourly_df, odd_dir, "node_hourly_stream")
