"""Test that load and merge jobs quarantine bad records, preserve unaffected data and resume."""

import json
import math
from datetime import date

import pyarrow.parquet as pq
import pytest

from ductflow.jobs import loaders, summaries
from ductflow.jobs.inventory import HardwareHistory, NodeRegistry
from ductflow.jobs.sensor_table import SensorTable
from ductflow.operators.tagged import TaggedTable
from ductflow.plans.listing import build_expected_sql
from ductflow.plans.sensors.queries import compact_sensor_data
from ductflow.sources.inputs import SCHEMAS, read_input
from ductflow.sources.landed import read_landed
from ductflow.sources.table import Batch, Table
from tests import odd_tables
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    at,
    create_dataframe,
    collect_rows,
    topic,
)


def quarantined(spark, output_dir, *columns):
    return collect_rows(Table(spark, f"{output_dir}/quarantine").read(), *columns)


def test_landed_lines_are_archived_losslessly_or_quarantined(spark, tmp_path):
    payload_texts = (None, "", 'a\r\n"b": \\ ø😀\u2028\0', '{"cut": ')
    base_record = {
        "ingest_id": 1,
        "arrival_ts": "2025-03-09T00:00:00.000001Z",
        "topic": "t\n",
    }
    timestamps = ("2025-03-09 00:00:00.000001", "2025-03-09T01:00:00.000001+01:00")
    valid_records = [{**base_record, "payload": text} for text in payload_texts]
    valid_records += [{**base_record, "arrival_ts": ts} for ts in timestamps]
    # The malformed lines are synthetic test data.
    invalid_lines = dict.fromkeys(
        ("", "[]", "{torn", json.dumps(base_record) * 2), "bad_line"
    )
    invalid_fields = (
        {"ingest_id": None},
        {"arrival_ts": "today"},
        {"topic": 5},
        {"payload": {}},
    )
    invalid_lines |= dict.fromkeys(
        (json.dumps(base_record | field) for field in invalid_fields), "bad_field"
    )
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "a.json").write_text(
        "\n".join(json.dumps(row, ensure_ascii=False) for row in valid_records)
    )
    (landing_dir / "b.json").write_text("\n".join(invalid_lines))

    landed_df = read_landed(spark.read, str(landing_dir))
    archive = loaders.archive_messages(landed_df, tmp_path, Batch("landing"))
    expected = [
        (1, at(microseconds=1), "t\n", text, at().date())
        for text in (*payload_texts, None, None)
    ]
    assert_same_rows(collect_rows(archive.read()), expected)
    assert dict(quarantined(spark, tmp_path, "record", "reason")) == invalid_lines


def test_landed_parquet_requires_id_timestamp_and_topic(spark, tmp_path):
    arrow_table = create_arrow_table([(1, at(), "t"), (2, at(), None)], "messages")
    pq.write_table(arrow_table, tmp_path / "a.parquet")
    landed_df = read_landed(spark.read, str(tmp_path), "parquet")
    assert sorted(collect_rows(landed_df, "ingest_id", "reason")) == [
        (1, None),
        (2, "bad_field"),
    ]
    assert (
        read_landed(spark.readStream, str(tmp_path), "parquet").schema
        == landed_df.schema
    )


def test_tagged_rows_load_with_custom_schema(spark, tmp_path):
    field_types = {"pulses": "LONG", "on": "BOOLEAN", "note": "STRING"}
    schema = TaggedTable("meters", ["site.name"], field_types)
    fields = [("pulses", None, 7, None, None), ("on", None, None, True, None)]
    rows = [
        (at(), None, "meters", [("site.name", "a"), ("site.name", "b")], fields),
        (at(), None, "meters", [], [("pulses", 7.0, None, None, None)]),
        (at(), None, "meters", [], None),
        (at(), None, "", [], fields),
        (at(), None, "other", [], fields),
    ]
    tagged_df = create_dataframe(spark, rows, "tagged_rows")
    table = loaders.load_tagged_rows(tagged_df, schema, tmp_path, Batch("a"))
    assert collect_rows(table.read()) == [(at(), "a", 7, True, None, at().date())]
    assert sorted(quarantined(spark, tmp_path, "reason")) == [
        ("empty_row",),
        ("no_table",),
        ("wrong_type",),
    ]


@pytest.mark.parametrize(
    "tags, fields", [([], {"a": "FLOAT"}), (["a"], {"A": "LONG"}), (["ts"], {})]
)
def test_invalid_tagged_table_schema_is_rejected(tags, fields):
    with pytest.raises(ValueError):
        TaggedTable("t", tags, fields)


def test_truncated_and_orphaned_log_lines_are_quarantined(spark, tmp_path):
    # The truncated line is synthetic test data.
    lines = [
        "before",
        "[2025-03-09 00:00:00.000] [a] [info] First",
        "[2025-03-0",
        "",
        " more",
    ]
    rows = [("a.log", n, text) for n, text in enumerate(lines, 1)] + [
        ("b.log", 1, "other file")
    ]
    table = loaders.load_audit_logs(
        create_dataframe(spark, rows, "audit_lines"), tmp_path, Batch("logs")
    )
    assert collect_rows(table.read(), "line_no", "message") == [(2, "First\n more")]
    assert sorted(quarantined(spark, tmp_path, "file_name", "line_no", "reason")) == [
        ("a.log", 1, "orphaned_line"),
        ("a.log", 3, "torn_line"),
        ("b.log", 1, "orphaned_line"),
    ]


def test_backfill_resumes_after_interruption_and_preserves_other_partitions(
    spark, tmp_path, stop_at_commit
):
    table = SensorTable(spark, tmp_path)
    existing = [(at(), "n", "d", "m", 1.0)] * 2 + [(at(), "n", None, "m", 2.0)]
    existing.append((at(days=-1), "n", "d", "m", 3.0))
    table.append(create_dataframe(spark, existing, "sensor_data"), Batch("a"))
    unaffected_files = table.table.read(partitions=["day=2025-03-08"]).inputFiles()
    incoming = [("m", 9.0, 1), ("m", 5.0, 2), ("m", None, 3), ("new", 6.0, 4)]
    readings_df = create_dataframe(
        spark,
        [
            (at(), "n", "d", name, value, at(), ingest_id, 0)
            for name, value, ingest_id in incoming
        ],
        f"{SCHEMAS['sensor_data']}, arrival_ts timestamp, ingest_id bigint, pos int",
    )

    def run_backfill(batch):
        table.backfill(readings_df, batch)
        return sorted(
            collect_rows(table.backfill_actions(batch), "metric_value", "action")
        )

    with stop_at_commit():
        table.backfill(readings_df, Batch("fix"))
    assert run_backfill(Batch("fix")) == [
        (2, "kept"),
        (3, "kept"),
        (5, "updated"),
        (6, "inserted"),
    ]
    assert run_backfill(Batch("again")) == [
        (2, "kept"),
        (3, "kept"),
        (5, "updated"),
        (6, "updated"),
    ]
    assert (
        table.table.read(partitions=["day=2025-03-08"]).inputFiles() == unaffected_files
    )


def test_compaction_expires_partitions_and_drops_only_exact_duplicates(
    spark, tmp_path, stop_at_commit
):
    table = SensorTable(spark, tmp_path)
    retention_cutoff = at(days=-10)
    rows = [
        (retention_cutoff, "n", None, "m", value)
        for value in (1.0, 2.0, None, math.nan)
    ]
    rows += [
        (at(days=-10, microseconds=-1), "n", "d", "m", 1.0),
        (at(days=5), "n", "d", "m", 1.0),
    ]
    for batch_id in range(2):
        table.append(
            create_dataframe(spark, rows, "sensor_data"), Batch("collector", batch_id)
        )
    with stop_at_commit():
        table.compact(Batch("nightly", 0), now=at())
    assert table.read().count() == 12

    assert sorted(collect_rows(table.compact(Batch("nightly", 0), now=at()))) == [
        (date(2025, 2, 26), "expired", 2, 0, 0),
        (date(2025, 2, 27), "compacted", 8, 4, 1),
        (date(2025, 3, 14), "compacted", 2, 1, 1),
    ]
    compacted_files = set(table.read().inputFiles())
    rerun_report_df = table.compact(Batch("nightly", 1), now=at())
    assert sorted(collect_rows(rerun_report_df, "rows_before", "rows_after")) == [
        (1, 1),
        (4, 4),
    ]
    assert set(table.read().inputFiles()) == compacted_files

    table.append(
        create_dataframe(spark, rows[:1], "sensor_data"), Batch("collector", 2)
    )
    late_duplicate_report_df = table.compact(Batch("nightly", 2), now=at())
    assert sorted(
        collect_rows(late_duplicate_report_df, "rows_before", "rows_after")
    ) == [(1, 1), (5, 4)]
    assert len(compacted_files.intersection(table.read().inputFiles())) == 1


@pytest.mark.parametrize("folder", ["odd_dir", "fleet_dir", "empty_dir"])
def test_compaction_writes_one_deduplicated_file_per_retained_day(
    request, spark, folder
):
    data_dir = request.getfixturevalue(folder)
    expected_sql = """
        SELECT ts::DATE AS day, if(day < '2025-02-28', 'expired', 'compacted') AS action,
               count(*) AS rows_before,
               count(DISTINCT sensor_data) FILTER (ts >= '2025-02-28') AS rows_after,
               (action = 'compacted')::BIGINT AS files_after
        FROM sensor_data GROUP BY ALL"""
    assert_matches_sql(
        compact_sensor_data(spark, data_dir).toArrow(), data_dir, expected_sql
    )


def test_registry_resumes_without_reprocessing_merged_days(
    spark, tmp_path, odd_dir, stop_at_commit
):
    messages_df = read_input(spark, odd_dir, "messages")
    registry = NodeRegistry(spark, tmp_path)
    with stop_at_commit(after=True):
        registry.merge(messages_df)
    assert registry.merged_days() == [date(2025, 3, 6)]
    for _ in range(2):
        registry.merge(messages_df)
    assert_matches_sql(
        registry.read().toArrow(), odd_dir, build_expected_sql("node_registry")
    )
    with pytest.raises(ValueError, match="already merged"):
        registry.merge(
            create_dataframe(spark, [(1, at(days=-20), "a/g/NBIRTH/n")], "messages")
        )


def test_registry_merges_day_incrementally_and_rejects_late_messages(spark, tmp_path):
    registry = NodeRegistry(spark, tmp_path)

    def merge_and_collect(*rows):
        registry.merge(create_dataframe(spark, rows, "messages"))
        return sorted(collect_rows(registry.read(), "node_id", "birth_id", "births"))

    first_batch = [
        (1, at(hours=8), topic("NBIRTH", "a")),
        (2, at(hours=9), topic("NBIRTH", "b")),
    ]
    second_batch = [
        (3, at(hours=9), topic("NBIRTH", "b")),
        (4, at(hours=20), topic("NDEATH", "a")),
    ]
    assert merge_and_collect(*first_batch) == [("a", 1, 1), ("b", 2, 1)]
    assert (
        merge_and_collect(*second_batch)
        == merge_and_collect(*first_batch, *second_batch)
        == [("b", 3, 2)]
    )
    with pytest.raises(ValueError, match="already merged"):
        merge_and_collect(
            *first_batch, *second_batch, (5, at(hours=10), topic("NDEATH", "b"))
        )


def test_incremental_hardware_history_matches_full_load(spark, tmp_path, odd_dir):
    rows = sorted(
        odd_tables.build_tables()["messages"], key=lambda row: (row[1], row[0])
    )
    history = HardwareHistory(spark, tmp_path)
    for start in (0, 500, 500, 1000, 1500):
        history.merge(
            create_dataframe(spark, rows[start : start + 500], "messages"),
            Batch("feed", start),
        )
    assert_matches_sql(
        history.read().toArrow(), odd_dir, build_expected_sql("hardware_history")
    )


def test_rollups_overwrite_only_corrected_day_partition(spark, tmp_path):
    def write_rollups(batch_id, *readings):
        readings_df = create_dataframe(
            spark, [(ts, "n", "d", "m", value) for ts, value in readings], "sensor_data"
        )
        return summaries.store_rollups(
            readings_df, tmp_path, Batch("nightly", batch_id)
        )

    write_rollups(0, (at(days=-1), 1.0), (at(), 2.0))
    table = write_rollups(1, (at(), 2.0), (at(minutes=1), 4.0))
    means = sorted(collect_rows(table.read(), "mean_value", "grain"))
    assert means == [(1, "day"), (1, "hour"), (3, "day"), (3, "hour")]
