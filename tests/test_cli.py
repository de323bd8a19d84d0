"""Tests for the command-line interface."""

import json

import pyarrow.parquet as pq
import pytest

from ductflow.cli import main
from ductflow.operators.catalog import TableNotFoundError
from ductflow.streaming.archive import ArchiveStream
from ductflow.streaming.windows import RateStream
from tests.support import (
    START_SECONDS,
    create_arrow_table,
    at,
    metric,
    payload,
    collect_rows,
    topic,
    write_data_dir,
)


def test_list_prints_query_descriptions(capsys):
    main(["list"])
    assert "available_nodes: The nodes to offer.\n" in capsys.readouterr().out


def test_query_accepts_options_and_saves_result(spark, tmp_path):
    data_dir = write_data_dir(tmp_path, messages=[(1, at(), topic("NBIRTH"))])
    output_path = str(tmp_path / "saved")
    main(
        [
            "query",
            "stale_nodes",
            data_dir,
            "--now",
            "2025-03-09T02:00",
            "--save",
            output_path,
        ],
        spark,
    )
    assert collect_rows(spark.read.parquet(output_path)) == [("g", "n", at(), 120)]


def test_query_rejects_unsupported_option(capsys):
    with pytest.raises(SystemExit):
        main(["query", "decode_topics", "data", "--subscriber", "fleet"])
    assert "does not take subscriber" in capsys.readouterr().err


def test_stream_processes_available_data_and_stops(spark, tmp_path):
    (tmp_path / "in").mkdir()
    pq.write_table(
        create_arrow_table([(1, at(), topic("NCMD"))], "messages"),
        tmp_path / "in/a.parquet",
    )
    main(
        ["stream", "rates", f"{tmp_path}/in", f"{tmp_path}/out", "--max-bytes", "9"],
        spark,
    )
    assert collect_rows(RateStream(spark, tmp_path / "out").results()) == [
        (at(), 1, 0, False, False)
    ]


def test_each_input_file_is_archived_exactly_once(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for ingest_id in range(2):
        record = {
            "ingest_id": ingest_id,
            "arrival_ts": "2025-03-09T00:00:00Z",
            "topic": "t",
        }
        (tmp_path / f"in/{ingest_id}.json").write_text(json.dumps(record))
        main(["stream", "archive", f"{tmp_path}/in", f"{tmp_path}/out"], spark)
    archived_df = ArchiveStream(spark, tmp_path / "out").results()
    assert sorted(collect_rows(archived_df)) == [
        (n, at(), "t", None, at().date()) for n in range(2)
    ]


def test_ingested_data_supports_queries_and_type_correction(
    spark, tmp_path_factory, tmp_path
):
    def query_store(query_name, *args):
        output_path = str(tmp_path_factory.mktemp("answer") / "rows")
        main(
            ["ask", query_name, f"{tmp_path}/store", *args, "--save", output_path],
            spark,
        )
        return collect_rows(spark.read.parquet(output_path))

    def build_message(hours, device, value):
        payload_json = payload(
            metric("Inputs/Fan", value, "Int"), timestamp=START_SECONDS + 3600 * hours
        )
        return hours, at(hours=hours), topic("DDATA", device=device), payload_json

    (tmp_path / "in").mkdir()
    rows = [
        build_message(1, "a", 10),
        build_message(2, "b", 20),
        build_message(3, "a", 30),
        build_message(4, "a", 40.5),
    ]
    pq.write_table(create_arrow_table(rows, "messages"), tmp_path / "in/a.parquet")
    main(["stream", "ingest", f"{tmp_path}/in", f"{tmp_path}/store"], spark)

    files_before = set(tmp_path.rglob("*"))
    time_range_args = ("--from-ms", "1", "--to-ms", str(1000 * (START_SECONDS + 7200)))
    series = query_store(
        "sensor_timeseries", "--metric", "Inputs/Fan", "--device", "a", *time_range_args
    )
    assert series == [(at(hours=1), 10)]
    latest_row_args = (
        "--metric",
        "FAN",
        "--hours",
        "4",
        "--limit",
        "1",
        "--now",
        "2025-03-09T05:00",
    )
    assert query_store("recent_metric_rows", *latest_row_args) == [
        (1, at(hours=3), "n", "a", 30)
    ]
    with pytest.raises(TableNotFoundError):
        query_store("metric_table", "--metric", "pump")
    assert set(tmp_path.rglob("*")) == files_before

    main(["correct", "fan", "DOUBLE", f"{tmp_path}/store"], spark)
    assert query_store("recent_metric_rows", *latest_row_args) == [
        (1, at(hours=4), "n", "a", 40.5)
    ]
