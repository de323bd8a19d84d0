"""Pure-Python reference implementation of per-message payload parsing, using the standard JSON parser."""

import json
import re
from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class NumberLiteral:
    """A JSON number that preserves its source text."""

    text: str

    @property
    def is_integer(self) -> bool:
        return re.fullmatch(r"-?\d+", self.text) is not None

    @property
    def whole(self) -> int | None:
        value = Decimal(self.text)
        return int(value) if -(2**63) <= value < 2**63 and value == int(value) else None


def parse_payload(payload: str | None) -> dict | None:
    """Parse the payload, returning None unless it is exactly one standard JSON object."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        decoder = json.JSONDecoder(
            parse_int=NumberLiteral,
            parse_float=NumberLiteral,
            parse_constant=reject_constant,
        )
        body = decoder.decode(payload or "")
    except ValueError:
        return None
    return body if isinstance(body, dict) else None


def parse_integer_field(value: object) -> int | None:
    """Parse an integral number or a string of ASCII digits as a 64-bit integer, or return None."""
    if isinstance(value, str) and re.fullmatch("[0-9]+", value):
        return NumberLiteral(value).whole
    return value.whole if isinstance(value, NumberLiteral) else None


def get_rejection_reason(payload: str | None) -> str | None:
    """Return the reason ingestion rejects the payload, or None if it is valid."""
    body = parse_payload(payload)
    if body is None:
        return "bad_json"
    epoch_seconds = parse_integer_field(body.get("timestamp"))
    seq = parse_integer_field(body.get("seq"))
    if (
        epoch_seconds is None
        or seq is None
        or not isinstance(body.get("metrics"), list)
    ):
        return "bad_envelope"
    for entry in body["metrics"]:
        if not (
            isinstance(entry, dict)
            and isinstance(entry.get("name"), str)
            and isinstance(entry.get("dataType"), str)
            and parse_integer_field(entry.get("timestamp")) is not None
            and isinstance(entry.get("value"), NumberLiteral | str | bool)
        ):
            return "bad_metric"
    return None if -62_135_596_800 <= epoch_seconds <= 253_402_300_799 else "bad_time"


def get_parse_failure_reason(route: str, payload: str | None) -> str | None:
    """Return the reason the monitor cannot parse the payload, or None if it can."""
    body = parse_payload(payload)
    if body is None:
        return "bad_json"
    numeric_fields = {"NBIRTH": ("timestamp", "seq"), "NCMD": ()}.get(
        route, ("timestamp",)
    )
    if any(
        key in body and not isinstance(body[key], NumberLiteral)
        for key in numeric_fields
    ):
        return "bad_field"
    metrics = [] if body.get("metrics") is None else body["metrics"]
    has_valid_metrics = isinstance(metrics, list) and all(
        isinstance(entry, dict) and isinstance(entry.get("name", ""), str)
        for entry in metrics
    )
    return None if has_valid_metrics else "bad_metrics"


def describe_value(value: object) -> tuple[str, str]:
    """Return the value's type label and its text as formatted in logs."""
    if isinstance(value, bool):
        return "boolean", str(value).lower()
    if isinstance(value, str):
        return "string", value
    if not isinstance(value, NumberLiteral):
        return "other", "unknown_type"
    return (
        ("integer", value.text)
        if value.is_integer
        else ("float", f"{float(value.text):.6f}")
    )


def explode_payload(route: str, payload: str | None) -> list[tuple]:
    """Return (position, name, data type, value type, value text) for each metric the monitor parses."""
    entries = (
        []
        if get_parse_failure_reason(route, payload)
        else parse_payload(payload).get("metrics") or []
    )
    return [
        (
            pos,
            entry.get("name", ""),
            entry["dataType"] if isinstance(entry.get("dataType"), str) else None,
            *describe_value(entry.get("value")),
        )
        for pos, entry in enumerate(entries)
    ]


def cast_to_column_type(column_type: str, value: object) -> object:
    """Cast the value to the column type, returning None if it is incompatible or out of range."""
    if not isinstance(value, NumberLiteral):
        return (
            value
            if {str: "STRING", bool: "BOOLEAN"}[type(value)] == column_type
            else None
        )
    if column_type == "DOUBLE":
        return float(value.text)
    bits = {"LONG": 63, "INT": 31}.get(column_type)
    in_range = bits and value.whole is not None and -(2**bits) <= value.whole < 2**bits
    return value.whole if in_range else None
