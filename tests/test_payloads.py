"""Compare payload parsing with the standard JSON parser. All malformed inputs are synthetic."""

import json
from itertools import product
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st

from ductflow.jobs.ingest import dry_run
from ductflow.operators import catalog, ingest, payloads, rules
from tests import payload_model as model
from tests.support import (
    assert_same_rows,
    at,
    create_dataframe,
    messages,
    metric,
    payload,
    collect_rows,
    topic,
)

NUMBERS = """0 -0 0.0 -0.0 5 5.0 5.5 -1 5e3 5E+3 50e-1 1e-7 -1e-7 0e99 0.0078125 0.0000005 2.5e-6
    1e22 1e23 1.7e308 1e400 1e-400 2147483647 2147483648 -2147483648 -2147483649 9007199254740993
    9007199254740993.0 9223372036854775807 9223372036854775807.0 9223372036854775808
    -9223372036854775808 -9223372036854775809 18446744073709551616.0 8589934592.123456789
    123456789012345678901234567890123456789012345 1.0000000000000000000000001 0.99999999999999999999
    253402300799 253402300800 -62135596800 -62135596801 1e999999999 120e-1 125e-1""".split()
STRINGS = [
    *(
        json.dumps(text)
        for text in ("", " ", "70", "007", "-7", "7\n", "٧", "true", "null", "😀")
    ),
    *(
        json.dumps(text)
        for text in ('a":1,"b', 'a": "b', "\\", '\\"', "$1 $2", "\0", "x" * 30_000)
    ),
    json.dumps('\\"' * 10_000),
    '"é\u2028"',
]
OTHER_JSON_VALUES = [
    "true",
    "false",
    "null",
    "[]",
    "[1]",
    "[null]",
    "[[]]",
    "[{}]",
    "{}",
    '{"value": 1}',
]
INVALID_JSON = """01 +1 1. .5 1e 0x10 nan NaN Infinity -Infinity True truex
    'a' "a "\\x" "\\u12" """.split()
FRAGMENTS = [
    *NUMBERS,
    *STRINGS,
    *OTHER_JSON_VALUES,
    *INVALID_JSON,
    '"a\tb"',
    '[""]',
    '["a"]',
    "",
]

TEMPLATE_DEFAULTS = {
    "ts": "1741478400",
    "seq": 1,
    "name": '"Inputs/A"',
    "at": 1,
    "type": '""',
    "value": 1,
}
METRIC_TEMPLATE = (
    '{"name":%(name)s,"timestamp":%(at)s,"dataType":%(type)s,"value":%(value)s}'
)
PAYLOAD_TEMPLATE = (
    '{"timestamp":%(ts)s, "seq" :\n%(seq)s,"metrics":[' + METRIC_TEMPLATE + "]}"
)
VALID_PAYLOAD = PAYLOAD_TEMPLATE % TEMPLATE_DEFAULTS

DOCUMENT_EDGE_CASES = [
    *(
        None,
        " ",
        f" \n{VALID_PAYLOAD}\r\n",
        f"\ufeff{VALID_PAYLOAD}",
        f"[{VALID_PAYLOAD}]",
        VALID_PAYLOAD + VALID_PAYLOAD,
        f"{VALID_PAYLOAD} x",
    ),
    *(
        f"{VALID_PAYLOAD},{VALID_PAYLOAD}",
        f"{VALID_PAYLOAD},",
        f"{VALID_PAYLOAD}]}}",
        f"{VALID_PAYLOAD} // x",
        VALID_PAYLOAD[:-1] + ",}",
    ),
    VALID_PAYLOAD + ',{"seal":"intact"}]}',
    VALID_PAYLOAD + ',{"se\\u0061l":"intact"}],"x":[{}',
    VALID_PAYLOAD.replace("timestamp", "Timestamp"),
    VALID_PAYLOAD.replace('"name"', '"nam\\u0065"'),
    VALID_PAYLOAD[:-1] + ',"corrupt":1,"seal":2,"parts":3}',
    *(
        VALID_PAYLOAD[:-1] + f',"{key}":{last}}}'
        for key in ("seq", "metrics")
        for last in OTHER_JSON_VALUES
    ),
    *(
        f'{{"{key}":{first},{VALID_PAYLOAD[1:]}'
        for key in ("seq", "metrics")
        for first in OTHER_JSON_VALUES
    ),
    VALID_PAYLOAD.replace('"value":1', '"value":1,"value":"last","name":"b"'),
]


def generate_mutations(count: int) -> list[str]:
    """Return variants of the valid payload with one character deleted, inserted or replaced."""
    rng = Random(5)
    positions = [rng.randrange(len(VALID_PAYLOAD)) for _ in range(count)]
    insertions = ["", *'{}[]",:\\ 0-.e']
    return [
        VALID_PAYLOAD[:pos]
        + rng.choice(insertions)
        + VALID_PAYLOAD[pos + rng.randrange(2) :]
        for pos in positions
    ]


PAYLOAD_CASES = [
    *(
        PAYLOAD_TEMPLATE % {**TEMPLATE_DEFAULTS, field: fragment}
        for field in TEMPLATE_DEFAULTS
        for fragment in FRAGMENTS
    ),
    *(f'{{"timestamp":1,"seq":1,"metrics":{fragment}}}' for fragment in FRAGMENTS),
    *FRAGMENTS,
    *DOCUMENT_EDGE_CASES,
    *(VALID_PAYLOAD[:end] for end in range(len(VALID_PAYLOAD))),
    *generate_mutations(1000),
]


def parse_test_messages(spark, inputs):
    """Parse ``(route, payload)`` pairs as messages, with ingest IDs starting at 0."""
    rows = [(at(), topic(route), text) for route, text in inputs]
    return payloads.parse_messages(messages(spark, *rows, first_id=0))


def assert_explode_matches_model(spark, inputs):
    metrics_df = payloads.explode_metrics(
        payloads.check_readable(parse_test_messages(spark, inputs))
    )
    columns = (
        "ingest_id",
        "pos",
        "metric_name",
        "data_type",
        "value_kind",
        "value_text",
    )
    expected = [
        (n, *row)
        for n, message in enumerate(inputs)
        for row in model.explode_payload(*message)
    ]
    assert_same_rows(
        collect_rows(payloads.with_value_text(metrics_df), *columns), expected
    )


def test_ingest_rejection_reasons_match_model(spark):
    validated_df = payloads.validate_payloads(
        parse_test_messages(spark, [("DDATA", text) for text in PAYLOAD_CASES])
    )
    reasons = {
        PAYLOAD_CASES[n]: reason
        for n, reason in collect_rows(validated_df, "ingest_id", "reason")
    }
    assert reasons == {text: model.get_rejection_reason(text) for text in PAYLOAD_CASES}


def test_monitor_parse_failures_match_model(spark):
    inputs = list(product(("NBIRTH", "NDATA", "NCMD"), PAYLOAD_CASES))
    checked_df = payloads.check_readable(parse_test_messages(spark, inputs))
    causes = {
        inputs[n]: cause for n, cause in collect_rows(checked_df, "ingest_id", "cause")
    }
    assert causes == {
        message: model.get_parse_failure_reason(*message) for message in inputs
    }


def test_explode_preserves_value_kind_and_exact_text(spark):
    assert_explode_matches_model(spark, [("NCMD", text) for text in PAYLOAD_CASES])


SCALARS = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(st.characters(codec="utf-8") | st.sampled_from('":,\\{}e '))
)
KEYS = st.sampled_from(("name", "dataType", "value")) | st.text('ae": \\', max_size=4)
METRIC_ENTRIES = st.dictionaries(
    KEYS, SCALARS | st.lists(SCALARS) | st.dictionaries(KEYS, SCALARS)
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(METRIC_ENTRIES, min_size=20, max_size=20))
def test_parsing_is_independent_of_json_formatting(spark, entries):
    compact = {"separators": (",", ":"), "ensure_ascii": False}
    format_options = [compact, {"indent": 2}, {"sort_keys": True}]
    texts = [
        json.dumps({"metrics": [entry]}, **options)
        for entry in entries
        for options in format_options
    ]
    assert_explode_matches_model(spark, [("NDATA", text) for text in texts])


def test_values_that_fit_column_type_are_stored_exactly(spark):
    data_types = {
        "DOUBLE": "Float",
        "LONG": "UInt64",
        "INT": "Int",
        "BOOLEAN": "Boolean",
        "STRING": "x",
    }
    cases = list(product(data_types, [*NUMBERS, *STRINGS, "true", "false"]))
    inputs = [
        (
            "DDATA",
            PAYLOAD_TEMPLATE
            % {
                **TEMPLATE_DEFAULTS,
                "name": f'"{column_type}"',
                "type": f'"{data_types[column_type]}"',
                "value": v,
            },
        )
        for column_type, v in cases
    ]
    entries_df = ingest.build_ingest_entries(parse_test_messages(spark, inputs))
    _, validated_df = dry_run(entries_df, create_dataframe(spark, [], "known_tables"))
    columns = ("ingest_id", "value_double", "value_long", "value_bool", "status")
    stored = dict.fromkeys(cases)
    for ingest_id, *values in collect_rows(ingest.to_readings(validated_df), *columns):
        (stored[cases[ingest_id]],) = (value for value in values if value is not None)
    assert stored == {
        (column_type, text): model.cast_to_column_type(
            column_type, model.parse_payload(f'{{"v":{text}}}')["v"]
        )
        for column_type, text in cases
    }


def test_birth_sequence_is_truncated_toward_zero(spark):
    expected = {
        "7": "7",
        "7.9": "7",
        "-7.9": "-7",
        "-0.5": "0",
        "1e20": str(10**20),
        "9" * 30: "9" * 30,
    }
    checked_df = payloads.check_readable(
        parse_test_messages(spark, [("NBIRTH", f'{{"seq":{n}}}') for n in expected])
    )
    events_df = rules.apply_rules(checked_df, rules.birth_rules())
    assert sorted(collect_rows(events_df, "ingest_id", "value_text")) == list(
        enumerate(expected.values())
    )


def test_table_names_keep_one_character_per_code_point(spark):
    expected_names = {
        "Inputs/A/B c": "a_b_c",
        "Inputs/Træk°": "tr_k_",
        "plain_1": "plain_1",
        "/x": "x",
        "Inputs/": "",
        "Inputs/😀": "_",
        "Inputs/\N{KELVIN SIGN}": "k",
        "Inputs/İ": "i_",
    }
    text = payload(*(metric(name, 1) for name in expected_names))
    typed_df = catalog.type_metrics(
        payloads.explode_metrics(parse_test_messages(spark, [("DDATA", text)]))
    )
    assert dict(collect_rows(typed_df, "metric_name", "table_name")) == expected_names


def test_raw_text_prefilter_handles_escapes_and_unicode_case(spark):
    escaped = payload(metric("temperature", 99)).replace("temper", "t\\u0065mper")
    kelvin = payload(metric("Inputs/TAN\N{KELVIN SIGN} level", 1)).replace(
        "\\u212a", "\u212a"
    )
    messages_df = messages(
        spark, (at(), topic("DDATA"), escaped), (at(), topic("DDATA"), kelvin)
    )
    assert collect_rows(rules.threshold_alerts(messages_df), "ingest_id") == [(1,)]
    entries_df = ingest.build_ingest_entries(payloads.parse_messages(messages_df))
    assert dict(collect_rows(entries_df, "table_name", "ingest_id")) == {
        "temperature": 1,
        "tank_level": 2,
    }
