"""Reader for message files landed by a broker bridge, in Parquet or JSON Lines format."""

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from ductflow.functions import json_tokens as token
from ductflow.sources.inputs import SCHEMAS

FORMATS = ("json", "parquet")
MESSAGE_COLUMNS = ("ingest_id", "arrival_ts", "topic", "payload")

# An ISO 8601 timestamp and its optional time zone suffix.
_LOCAL_TIME_PATTERN = r"^ \d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?"
_TIME_ZONE_PATTERN = r"(Z|[+-]\d\d:?\d\d)"


def read_landed(
    reader: DataFrameReader | DataStreamReader, path: str, file_format: str = "json"
) -> DataFrame:
    """Read all records with their source ``file``, using ``spark.read`` or ``spark.readStream``.

    Invalid records get a ``reason`` and retain their text in ``record``. ``bad_line`` means the
    line is not a JSON object. ``bad_field`` means the ID, timestamp or topic is missing or invalid,
    or the payload is not a string. Payloads themselves are not parsed.
    """
    if file_format not in FORMATS:
        raise ValueError(
            f"the file format must be one of {FORMATS}, not {file_format!r}"
        )
    if file_format == "json":
        records = _parse_lines(
            reader.text(path).selectExpr("value", "_metadata.file_path AS file")
        )
    else:
        raw_df = reader.schema(SCHEMAS["messages"]).parquet(path)
        records = raw_df.selectExpr(
            "*",
            "_metadata.file_path AS file",
            "to_json(struct(*)) AS record",
            "string(NULL) AS problem",
        )
    is_incomplete = "ingest_id IS NULL OR arrival_ts IS NULL OR topic IS NULL"
    return records.selectExpr(
        *MESSAGE_COLUMNS,
        "file",
        f"if(problem IS NOT NULL OR {is_incomplete}, record, NULL) AS record",
        f"coalesce(problem, if({is_incomplete}, 'bad_field', NULL)) AS reason",
    )


def _parse_lines(lines: DataFrame) -> DataFrame:
    fields = ", ".join(f"{name} string" for name in MESSAGE_COLUMNS)
    zoned_timestamp = rf"""CASE WHEN sent.arrival_ts RLIKE r'{_LOCAL_TIME_PATTERN}{_TIME_ZONE_PATTERN}\z' THEN sent.arrival_ts
        WHEN sent.arrival_ts RLIKE r'{_LOCAL_TIME_PATTERN}\z' THEN sent.arrival_ts || 'Z' END"""
    is_valid_payload = (
        f"{token.is_string('sent.payload')} OR {token.is_null('sent.payload')}"
    )
    parsed_df = lines.selectExpr(
        "*",
        f"explode(array({token.parse_object(token.tokenize_json('value'), fields)})) AS sent",
    )
    return parsed_df.selectExpr(
        f"{token.as_whole_number('sent.ingest_id')} AS ingest_id",
        f"try_cast({zoned_timestamp} AS TIMESTAMP) AS arrival_ts",
        f"{token.as_string('sent.topic')} AS topic",
        f"{token.as_string('sent.payload')} AS payload",
        "file",
        "value AS record",
        f"CASE WHEN sent IS NULL THEN 'bad_line' WHEN NOT ({is_valid_payload}) THEN 'bad_field' END"
        " AS problem",
    )
