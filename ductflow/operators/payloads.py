"""Parse and validate JSON message payloads.

Payload format: ``{"timestamp", "seq", "metrics": [{"name", "timestamp", "dataType", "value"}]}``.

Each payload is parsed once and validated twice. Ingest validation is strict and requires every
field. Monitor validation is lenient, so a message rejected by ingest can still raise an alert.
These transformations need no shuffle and support streaming DataFrames.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, when

from ductflow.functions import json_tokens as token
from ductflow.operators.skew import repartition_small_scan
from ductflow.operators.topics import decode_topics, is_on_route

INGESTED_ROUTES = ("NBIRTH", "DDATA", "NDATA")
MONITORED_ROUTES = ("NBIRTH", "DDATA", "NDATA", "NCMD")

# Valid timestamp range in epoch seconds: the start of year 1 to the end of year 9999.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799

_ENVELOPE_SCHEMA = "timestamp string, seq string"
_METRICS_SCHEMA = "metrics array<struct<name string, timestamp string, dataType string, value string>>"


def parse_messages(messages: DataFrame, *routes: str) -> DataFrame:
    """Decode topics and parse payloads, optionally filtering messages to ``routes``."""
    decoded = decode_topics(repartition_small_scan(messages, "ingest_id"))
    return parse_payloads(decoded.filter(is_on_route(*routes)) if routes else decoded)


def parse_payloads(messages: DataFrame) -> DataFrame:
    """Add the payload's fields as JSON tokens (see :mod:`ductflow.functions.json_tokens`).

    - ``is_object``: true if the payload is exactly one standard JSON object.
    - ``timestamp_token`` and ``seq_token``: null when the key is missing.
    - ``metrics``: null unless the field is an array; contains a null if any entry is not an object.
    - ``odd_metrics``: true if the metrics field is neither an array nor null.
    """
    document = token.tokenize_json("payload")
    primary_parse = token.parse_object(
        document, f"{_ENVELOPE_SCHEMA}, {_METRICS_SCHEMA}"
    )
    # Reparse only the few payloads that do not match the expected schema, to identify the cause.
    fallback_parse = token.parse_object(document, f"{_ENVELOPE_SCHEMA}, metrics string")
    reparsed = token.parse_object(
        """concat('{"metrics":', _irregular.metrics, '}')""", _METRICS_SCHEMA
    )
    is_list = token.is_list("_irregular.metrics")
    fields = f"""
        _regular IS NOT NULL OR _irregular IS NOT NULL AS is_object,
        coalesce(_regular.timestamp, _irregular.timestamp) AS timestamp_token,
        coalesce(_regular.seq, _irregular.seq) AS seq_token,
        if({is_list}, coalesce({reparsed}.metrics, array(NULL)), _regular.metrics) AS metrics,
        ({is_list} OR {token.is_null("_irregular.metrics")}) IS FALSE AS odd_metrics"""
    return (
        messages.selectExpr("*", f"{primary_parse} AS _regular")
        .selectExpr("*", f"if(_regular IS NULL, {fallback_parse}, NULL) AS _irregular")
        # The generator blocks predicate pushdown, which would duplicate the parse expressions.
        .selectExpr("*", f"inline(array(struct({fields})))")
        .drop("_regular", "_irregular")
    )


def has_escapes() -> Column:
    """Check for escape sequences, which could make a substring search miss a name in the payload."""
    return col("payload").contains("\\")


def parse_sequence_numbers(messages: DataFrame) -> DataFrame:
    """Add ``seq``, which is null unless the payload is a JSON object with a whole-number seq."""
    seq = token.parse_object(token.tokenize_json("payload"), "seq string") + ".seq"
    return (
        messages.selectExpr("*", f"explode(array({seq})) AS _seq")
        .selectExpr("*", f"{token.as_whole_number('_seq')} AS seq")
        .drop("_seq")
    )


def validate_payloads(parsed: DataFrame) -> DataFrame:
    """Filter to ingested routes and add a rejection ``reason``, which is null for valid messages.

    Valid messages get ``ts`` and ``seq`` from their envelope; rejected ones get null ``metrics``.
    A single invalid metric rejects the whole message. An empty metrics array is valid.
    """
    validated = with_validation_results(parsed.filter(is_on_route(*INGESTED_ROUTES)))
    return validated.withColumn("metrics", expr("if(reason IS NULL, metrics, NULL)"))


def with_validation_results(parsed: DataFrame) -> DataFrame:
    """Add the ingest validation columns ``reason``, ``ts`` and ``seq``, unless already present."""
    if "reason" in parsed.columns:
        return parsed
    is_valid_metric = f"""{token.is_string("m.name")} AND {token.is_string("m.dataType")}
        AND {token.is_scalar("m.value")} AND {token.as_integer_field("m.timestamp")} IS NOT NULL"""
    reason = f"""CASE
        WHEN group_id = '' OR node_id = '' OR (route = 'DDATA' AND device_id = '') THEN 'bad_topic'
        WHEN NOT is_object THEN 'bad_json'
        WHEN _seconds IS NULL OR _seq IS NULL OR metrics IS NULL THEN 'bad_envelope'
        WHEN exists(metrics, m -> ({is_valid_metric}) IS NOT TRUE) THEN 'bad_metric'
        WHEN _seconds < {MIN_EPOCH_SECONDS} OR _seconds > {MAX_EPOCH_SECONDS} THEN 'bad_time' END"""
    return (
        parsed.selectExpr(
            "*",
            f"{token.as_integer_field('timestamp_token')} AS _seconds",
            f"{token.as_integer_field('seq_token')} AS _seq",
        )
        .selectExpr("*", f"explode(array({reason})) AS reason")
        .selectExpr(
            "*",
            "if(reason IS NULL, timestamp_seconds(_seconds), NULL) AS ts",
            "if(reason IS NULL, _seq, NULL) AS seq",
        )
        .drop("_seconds", "_seq")
    )


def check_readable(parsed: DataFrame) -> DataFrame:
    """Apply monitor validation, adding the failure ``cause`` and nulling out unusable metrics.

    Missing keys are allowed. Deaths, device commands and unknown messages are not validated.
    """
    cause = f"""CASE
        WHEN NOT is_object THEN 'bad_json'
        WHEN route != 'NCMD' AND NOT {token.is_number("timestamp_token")} THEN 'bad_field'
        WHEN route = 'NBIRTH' AND NOT {token.is_number("seq_token")} THEN 'bad_field'
        WHEN odd_metrics OR exists(metrics, m -> m IS NULL OR NOT {token.is_string("m.name")})
            THEN 'bad_metrics' END"""
    is_monitored = is_on_route(*MONITORED_ROUTES)
    return parsed.withColumn("cause", when(is_monitored, expr(cause))).withColumn(
        "metrics", when(is_monitored & isnull("cause"), col("metrics"))
    )


def explode_metrics(parsed: DataFrame, *, keep_empty: bool = False) -> DataFrame:
    """Return one row per metric, with its array index ``pos``, name and typed value columns.

    Only the column matching the JSON type (``value_number``, ``value_boolean`` or ``value_string``)
    is populated, so "70" is not coerced to a number. With ``keep_empty``, a message without
    metrics produces one row with a null ``pos``.
    """
    generator = "posexplode_outer" if keep_empty else "posexplode"
    value = "_metric.value"
    name = f"if(pos IS NULL, NULL, coalesce({token.as_string('_metric.name')}, ''))"
    return (
        parsed.selectExpr("*", f"{generator}(metrics) AS (pos, _metric)")
        .selectExpr(
            "*",
            f"{name} AS metric_name",
            f"{token.as_string('_metric.dataType')} AS data_type",
            f"{value} AS value_token",
            f"{token.kind(value)} AS value_kind",
            f"{token.as_double(value)} AS value_number",
            f"{token.as_boolean(value)} AS value_boolean",
            f"{token.as_string(value)} AS value_string",
        )
        .drop("metrics", "_metric")
    )


def extract_first_metric(
    parsed: DataFrame,
    name_keywords: Sequence[str],
    value_predicate: Callable[[str], str],
) -> DataFrame:
    """Extract the first matching metric of each message as an exploded row.

    A metric matches if its name contains one of ``name_keywords`` and its value satisfies
    ``value_predicate``, a JSON token predicate. Messages without a match are dropped.
    """
    is_match = f"""exists(_words, word -> contains({token.as_string("m.name")}, word))
        AND {value_predicate("m.value")}"""
    return explode_metrics(
        parsed.withColumn("_words", lit(list(name_keywords)).cast("array<string>"))
        .withColumn("metrics", expr(f"slice(filter(metrics, m -> {is_match}), 1, 1)"))
        .drop("_words")
    ).drop("pos")


def with_value_text(metrics: DataFrame) -> DataFrame:
    """Add ``value_text``, the value of an exploded metric formatted for logging."""
    return metrics.withColumn("value_text", expr(token.as_text("value_token")))
