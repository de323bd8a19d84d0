"""Stateless monitoring rules, evaluated on one message at a time.

Rules are declarative, and any set of them is applied to a batch or streaming DataFrame in a single
pass without a shuffle. They are evaluated independently, so one metric can emit several events.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    when,
)

from ductflow.functions import json_tokens as token
from ductflow.functions.values import contains_any
from ductflow.operators.payloads import (
    check_readable,
    explode_metrics,
    has_escapes,
    parse_messages,
)
from ductflow.operators.topics import DATA_ROUTES, is_on_route
from ductflow.settings import DEFAULTS, MonitorSettings

# Audit event schema.
EVENT_COLUMNS = {
    "ts": "timestamp",
    "channel": "string",
    "level": "string",
    "rule": "string",
    "group_id": "string",
    "node_id": "string",
    "device_id": "string",
    "ingest_id": "bigint",
    "pos": "int",
    "metric_name": "string",
    "value_text": "string",
    "value_num": "double",
}
# Additional source message columns included in stored events and logs.
ORIGIN_COLUMNS = {"topic": "string", "cause": "string"}

_DETAIL_COLUMNS = ("device_id", "pos", "metric_name", "value_text", "value_num")
_DEVICE_DETAILS = {"device_id": "device_id"}
_METRIC_DETAILS = {"pos": "pos", "metric_name": "metric_name"}
_METRIC_TEXT_DETAILS = {**_METRIC_DETAILS, "value_text": token.as_text("value_token")}
_METRIC_NUMBER_DETAILS = {
    **_DEVICE_DETAILS,
    **_METRIC_DETAILS,
    "value_num": "value_number",
}


@dataclass(frozen=True)
class Rule:
    """A rule that emits an event for each message on ``route`` matching an optional ``condition``.

    ``details`` maps optional event columns to SQL expressions. If it includes ``pos``, the rule is
    evaluated per metric (see :func:`~ductflow.operators.payloads.explode_metrics`).
    """

    name: str
    channel: str
    level: str
    route: str | None
    condition: Column | None = None
    details: Mapping[str, str] = field(default_factory=dict)

    @property
    def per_metric(self) -> bool:
        """Whether the rule is evaluated per metric rather than once per message."""
        return "pos" in self.details


def apply_rules(
    messages: DataFrame, rules: Sequence[Rule], extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Evaluate ``rules`` and return audit events, appending the message columns in ``extra_cols``.

    ``messages`` must be decoded. If any rule inspects payloads, they must also have been processed
    by :func:`~ductflow.operators.payloads.check_readable`.
    """
    has_metric_rules = any(rule.per_metric for rule in rules)
    df = explode_metrics(messages, keep_empty=True) if has_metric_rules else messages

    matches = []
    for index, rule in enumerate(rules):
        predicate = col("route") == rule.route if rule.route else lit(True)
        if has_metric_rules and not rule.per_metric:
            predicate &= expr("coalesce(pos, 0) = 0")
        if rule.condition is not None:
            predicate &= rule.condition
        matches.append(when(predicate, index))

    def get_rule_attribute(attribute: str) -> Column:
        return get(lit([getattr(rule, attribute) for rule in rules]), "_rule")

    columns = {
        "ts": col("arrival_ts"),
        "channel": get_rule_attribute("channel"),
        "level": get_rule_attribute("level"),
        "rule": get_rule_attribute("name"),
        **{name: _build_detail_column(name, rules) for name in _DETAIL_COLUMNS},
    }
    return (
        df.withColumn("_rule", explode(array(*matches)))
        .filter("_rule IS NOT NULL")
        .withColumns(columns)
        .select(*EVENT_COLUMNS, *extra_cols)
    )


def as_events(df: DataFrame, **overrides: Column | str) -> DataFrame:
    """Cast ``df`` to the audit event schema, applying ``overrides``. Missing columns are null."""
    values = {name: col(name) for name in df.columns} | overrides
    schema = EVENT_COLUMNS | ORIGIN_COLUMNS
    return df.select(
        *(lit(values.get(name)).cast(schema[name]).alias(name) for name in schema)
    )


def audit_trail_rules() -> list[Rule]:
    """Return rules that log the receipt of every non-command message, regardless of payload."""
    return [
        Rule("birth_received", "sparkplug", "info", "NBIRTH", details=_DEVICE_DETAILS),
        Rule("node_data_received", "access", "info", "NDATA", details=_DEVICE_DETAILS),
        Rule(
            "device_data_received", "access", "info", "DDATA", details=_DEVICE_DETAILS
        ),
        Rule(
            "death_received", "sparkplug", "warning", "NDEATH", details=_DEVICE_DETAILS
        ),
        Rule(
            "unknown_message", "system", "warning", "UNKNOWN", details=_DEVICE_DETAILS
        ),
    ]


def birth_rules(settings: MonitorSettings = DEFAULTS) -> list[Rule]:
    """Return rules that log the controls, hardware and sequence number in a birth message."""
    is_control = contains_any("metric_name", settings.control_words)
    is_hardware = contains_any("metric_name", settings.hardware_words)
    has_sequence = expr("cause IS NULL AND seq_token IS NOT NULL")
    sequence_details = {"value_text": token.as_truncated_text("seq_token")}
    return [
        Rule(
            "birth_control",
            "security",
            "info",
            "NBIRTH",
            is_control,
            _METRIC_TEXT_DETAILS,
        ),
        Rule(
            "birth_hardware",
            "access",
            "info",
            "NBIRTH",
            is_hardware,
            _METRIC_TEXT_DETAILS,
        ),
        Rule(
            "birth_sequence",
            "sparkplug",
            "info",
            "NBIRTH",
            has_sequence,
            sequence_details,
        ),
    ]


def node_limit_conditions(
    value_col: str, settings: MonitorSettings = DEFAULTS
) -> dict[str, Column]:
    """Map each node threshold to its violation predicate on ``metric_name`` and ``value_col``."""
    return {
        "node_temperature": contains_any("metric_name", settings.temperature_words)
        & _is_abnormal_temperature(value_col, settings),
        "co2": contains_any("metric_name", settings.co2_words)
        & (col(value_col) > settings.max_co2),
        "alarm_code": contains_any("metric_name", settings.alarm_code_words)
        & (F.abs(value_col) >= settings.min_alarm_code),
    }


def threshold_rules(settings: MonitorSettings = DEFAULTS) -> list[Rule]:
    """Return the temperature, CO2 and alarm code rules. Only JSON numbers can trigger them."""
    conditions = node_limit_conditions("value_number", settings)
    is_temperature = col("metric_name").isin(list(settings.device_temperature_names))
    device_condition = is_temperature & _is_abnormal_temperature(
        "value_number", settings
    )
    details = _METRIC_NUMBER_DETAILS
    alarm_details = {
        **details,
        "value_num": "nanvl(value_number - value_number % 1, value_number)",
    }
    return [
        Rule(
            "node_temperature",
            "security",
            "warning",
            "NDATA",
            conditions["node_temperature"],
            details,
        ),
        Rule("co2", "security", "error", "NDATA", conditions["co2"], details),
        Rule(
            "alarm_code",
            "security",
            "error",
            "NDATA",
            conditions["alarm_code"],
            alarm_details,
        ),
        Rule(
            "device_temperature",
            "security",
            "warning",
            "DDATA",
            device_condition,
            details,
        ),
    ]


def threshold_alerts(
    messages: DataFrame, settings: MonitorSettings = DEFAULTS
) -> DataFrame:
    """Apply :func:`threshold_rules`, parsing only payloads that may contain a relevant metric."""
    node_match = is_on_route("NDATA") & contains_any(
        "payload", settings.node_limit_words
    )
    device_match = is_on_route("DDATA") & contains_any(
        "payload", settings.device_temperature_names
    )
    parsed = parse_messages(messages, *DATA_ROUTES).filter(
        node_match | device_match | has_escapes()
    )
    return apply_rules(check_readable(parsed), threshold_rules(settings))


def critical_command_rule(settings: MonitorSettings = DEFAULTS) -> Rule:
    """Return a rule that flags node commands that can stop a node, regardless of their value."""
    is_critical = contains_any("metric_name", settings.critical_words)
    details = {**_DEVICE_DETAILS, **_METRIC_TEXT_DETAILS}
    return Rule(
        "critical_command", "security", "critical", "NCMD", is_critical, details
    )


def command_rules(settings: MonitorSettings = DEFAULTS) -> list[Rule]:
    """Return rules that log every command, regardless of payload, and also flag critical ones."""
    return [
        Rule("node_command", "security", "warning", "NCMD", details=_DEVICE_DETAILS),
        Rule("device_command", "security", "warning", "DCMD", details=_DEVICE_DETAILS),
        critical_command_rule(settings),
    ]


def parse_failure_rule() -> Rule:
    """Return a rule that reports payloads the monitor cannot parse."""
    return Rule("parse_failure", "security", "error", None, isnotnull("cause"))


def alert_rules(settings: MonitorSettings = DEFAULTS) -> list[Rule]:
    """Return the rules whose events require immediate attention."""
    return [
        *threshold_rules(settings),
        critical_command_rule(settings),
        parse_failure_rule(),
    ]


def all_rules(settings: MonitorSettings = DEFAULTS) -> list[Rule]:
    """Return all stateless rules. Every message matches at least one."""
    return [
        *audit_trail_rules(),
        *birth_rules(settings),
        *threshold_rules(settings),
        *command_rules(settings),
        parse_failure_rule(),
    ]


def _is_abnormal_temperature(value_col: str, settings: MonitorSettings) -> Column:
    return ~col(value_col).between(settings.min_temperature, settings.max_temperature)


def _build_detail_column(name: str, rules: Sequence[Rule]) -> Column:
    """Build an optional event column, sharing one branch among rules with identical SQL."""
    rules_by_sql = defaultdict(list)
    for index, rule in enumerate(rules):
        if name in rule.details:
            rules_by_sql[rule.details[name]].append(index)
    branches = [
        when(col("_rule").isin(indices), expr(sql))
        for sql, indices in rules_by_sql.items()
    ]
    return coalesce(*branches, lit(None)).cast(EVENT_COLUMNS[name])
