"""Test that tables commit each batch exactly once despite failures and retries."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, isnull, lit

from ductflow.sources.cases import CaseTable
from ductflow.sources.cases import CaseTable
from ductflow.sources.folder import Folder
from ductflow.sources.table import MAX_SMALL_WRITES, Batch, Table
from tests.support import at, create_dataframe, collect_rows

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, tmp_path / "table", ["day"])


def rows(spark, *values):
    return create_dataframe(spark, values, "value int, day date")


def read_sorted_rows(table, **read_options):
    return sorted(collect_rows(table.read(**read_options)))


def test_skips_already_committed_batches(spark, table):
    for batch_id in (0, 1, 0, 1, 2):
        table.append(rows(spark, (batch_id, MONDAY)), Batch("a", batch_id))
    table.append(rows(spark, (9, MONDAY)), Batch("b"))
    reopened = Table(spark, table.path, ["day"])
    assert [value for value, _ in read_sorted_rows(reopened)] == [0, 1, 2, 9]
    assert reopened.batches() == [Batch("a", 2), Batch("b", 0)]


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, table):
    table.append(rows(spark, (1, MONDAY)), Batch("a", 0))
    new_df = rows(spark, (2, MONDAY), (3, TUESDAY))
    with pytest.raises(PySparkException):
        table.replace(
            new_df.filter(isnull(assert_true(col("value") < 3))), Batch("a", 1)
        )
    assert read_sorted_rows(table) == [(1, MONDAY)]
    table.replace(new_df, Batch("a", 1))
    assert read_sorted_rows(table) == [(2, MONDAY), (3, TUESDAY)]


def test_uncommitted_files_are_never_read(spark, table, stop_at_commit):
    with stop_at_commit("table"):
        table.append(rows(spark, (1, MONDAY)), Batch("a"))
    table.append(rows(spark, (1, MONDAY)), Batch("a"))
    assert read_sorted_rows(table) == [(1, MONDAY)]
    assert len(table.unused_folders()) == 1


def test_partition_overwrite_preserves_files_in_other_partitions(spark, table):
    table.append(rows(spark, (1, MONDAY), (2, TUESDAY)), Batch("a", 0))
    original_files = set(Path(table.path).rglob("*.parquet"))
    monday_files = table.read(partitions=["day=2025-03-03"]).inputFiles()
    table.replace_partitions(rows(spark, (3, TUESDAY)), Batch("a", 1))

    assert read_sorted_rows(table) == [(1, MONDAY), (3, TUESDAY)]
    assert table.read(partitions=["day=2025-03-03"]).inputFiles() == monday_files
    assert [Path(folder).name for folder in table.unused_folders()] == [
        "day=2025-03-04"
    ]
    assert original_files < set(Path(table.path).rglob("*.parquet"))


def test_merge_reads_only_affected_partitions(spark, table):
    def sum_by_day(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        assert collect_rows(existing_df) == [(2, TUESDAY)]
        return (
            existing_df.union(updates_df)
            .groupBy("day")
            .agg(F.sum("value").cast("int").alias("value"))
        )

    table.append(rows(spark, (1, MONDAY), (2, TUESDAY)), Batch("a", 0))
    for _ in range(2):
        table.merge(rows(spark, (5, TUESDAY)), Batch("a", 1), sum_by_day)
    assert read_sorted_rows(table) == [(1, MONDAY), (7, TUESDAY)]


def test_empty_batch_creates_table(spark, table):
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(rows(spark), Batch("a"))
    assert table.read().dtypes == [("value", "int"), ("day", "date")]


def test_rejects_schema_mismatch(spark, table):
    table.append(rows(spark), Batch("a", 0))
    with pytest.raises(ValueError, match="holds"):
        table.append(rows(spark).withColumn("value", lit("text")), Batch("a", 1))


def test_second_writer_cannot_overwrite_commit(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


def test_overwrites_open_cases_and_appends_settled_cases(spark, tmp_path):
    cases = CaseTable(spark, tmp_path, "name string, ts timestamp", "ts")
    schema = "name string, ts timestamp, is_open boolean"
    assert collect_rows(cases.all_rows()) == []
    cases.advance(
        create_dataframe(spark, [("a", at(), False), ("b", at(), True)], schema),
        Batch("s", 0),
    )
    cases.advance(
        create_dataframe(spark, [("b", at(), False), ("c", at(), True)], schema),
        Batch("s", 1),
    )
    assert sorted(collect_rows(cases.settled_rows(), "name")) == [("a",), ("b",)]
    assert collect_rows(cases.open_rows(), "name") == [("c",)]
    cases.advance(create_dataframe(spark, [], schema), Batch("s", 2))
    assert sorted(collect_rows(cases.all_rows(), "name")) == [("a",), ("b",)]


def test_compacts_small_writes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("ductflow.sources.table.MAX_SMALL_WRITES", 6)
    table = Table(spark, tmp_path)
    for batch_id in range(40):
        table.append(
            spark.range(batch_id, batch_id + 1, numPartitions=1),
            Batch("stream", batch_id),
        )
    assert sorted(collect_rows(table.read())) == [(batch_id,) for batch_id in range(40)]
    assert len(table.read().inputFiles()) <= 6


def test_file_count_stays_within_default_limit_after_200_batches(spark, tmp_path):
    table = Table(spark, tmp_path)
    for batch_id in range(200):
        table.append(
            spark.range(batch_id, batch_id + 1, numPartitions=1),
            Batch("stream", batch_id),
        )
    assert sorted(collect_rows(table.read())) == [
        (batch_id,) for batch_id in range(200)
    ]
    assert len(table.read().inputFiles()) <= MAX_SMALL_WRITES


def test_compaction_does_not_restore_overwritten_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("ductflow.sources.table.MAX_SMALL_WRITES", 4)
    cases = CaseTable(spark, tmp_path, "n int, ts timestamp", "ts")
    for batch_id in range(1, 9):
        rows = [(batch_id, at(days=batch_id % 2), False), (-batch_id, at(), True)]
        batch_df = create_dataframe(spark, rows, "n int, ts timestamp, is_open boolean")
        cases.advance(batch_df, Batch("stream", batch_id))
    assert sorted(collect_rows(cases.all_rows(), "n")) == [
        (n,) for n in (-8, *range(1, 9))
    ]
