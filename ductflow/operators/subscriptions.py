"""Match message topics against subscription topic filters.

``+`` matches exactly one level and a trailing ``#`` matches zero or more remaining levels. A filter
with a wildcard anywhere else matches nothing, and one that starts with a wildcard never matches a
topic that starts with ``$``.

A short filter list is inlined as a scan predicate, which avoids shuffling messages. A long list
uses a join: each topic is masked with every distinct wildcard layout and equi-joined to the filters.
"""

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count_distinct,
    explode,
    expr,
    inline,
    lit,
    regexp_replace,
    split,
    struct,
    when,
)

from ductflow.functions.values import any_of
from ductflow.operators.skew import lookup_join
from ductflow.sources.scratch import checkpointed

MAX_INLINE_FILTERS = 128

_VALID_FILTER_PATTERN = r"^(?:(?:\+|[^/+#]*)/)*+(?:\+|#|[^/+#]*)\z"


def filter_subscriptions(
    messages: DataFrame,
    subscriptions: DataFrame,
    *,
    max_inline: int = MAX_INLINE_FILTERS,
) -> DataFrame:
    """Return one row per message and matching subscriber, with a ``matching_filters`` count."""
    filters_df = _filter_valid_subscriptions(subscriptions)
    filter_rows = filters_df.take(max_inline + 1)
    if len(filter_rows) > max_inline:
        return _match_by_join(messages, filters_df)
    return _match_inline(messages, filter_rows)


def delivered_to(
    messages: DataFrame,
    subscriptions: DataFrame,
    subscriber: str,
    *,
    max_inline: int = MAX_INLINE_FILTERS,
) -> DataFrame:
    """Return each message delivered to ``subscriber`` once, even if several filters match."""
    filters_df = _filter_valid_subscriptions(
        subscriptions.filter(col("subscriber") == subscriber)
    )
    filter_rows = filters_df.take(max_inline + 1)
    if len(filter_rows) > max_inline:
        return _match_by_join(messages, filters_df).select(*messages.columns)
    return messages.filter(
        any_of(_matches_topic_filter(row.topic_filter) for row in filter_rows)
    )


def subscription_coverage(messages: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Compute match counts per subscription to identify filters to fix or remove.

    ``own_messages`` counts messages that none of the subscriber's other filters match. ``status``
    is malformed, unused, covered (redundant with the subscriber's other filters) or needed.
    """
    subscription_keys = ["subscriber", "topic_filter"]
    is_only_match = F.count("*").over(Window.partitionBy("topic", "subscriber")) == 1
    match_counts_df = (
        _join_matching_filters(
            messages.groupBy("topic").count(),
            _filter_valid_subscriptions(subscriptions),
        )
        .withColumn("alone", is_only_match)
        .groupBy(*subscription_keys)
        .agg(
            F.count("*").alias("topics"),
            F.sum("count").alias("messages"),
            expr("sum(if(alone, count, 0)) AS own_messages"),
        )
    )
    status = (
        when(~col("topic_filter").rlike(_VALID_FILTER_PATTERN), "malformed")
        .when(col("messages") == 0, "unused")
        .when(col("own_messages") == 0, "covered")
        .otherwise("needed")
    )
    return (
        subscriptions.join(match_counts_df, subscription_keys, "left")
        .fillna(0)
        .withColumn("status", status)
    )


def _filter_valid_subscriptions(subscriptions: DataFrame) -> DataFrame:
    valid_df = subscriptions.filter(col("topic_filter").rlike(_VALID_FILTER_PATTERN))
    return valid_df.select("subscriber", "topic_filter")


def _matches_topic_filter(topic_filter: str) -> Column:
    """Build the predicate for a valid topic filter. A substring check short-circuits the regex."""
    topic = col("topic")
    levels = topic_filter.split("/")
    if "+" not in levels and "#" not in levels:
        return topic == topic_filter
    required_levels = [level for level in levels if level != "#"]
    pattern = "/".join(
        "[^/]*" if level == "+" else _quote_regex(level) for level in required_levels
    )
    if levels[-1] != "#":
        pattern += r"\z"
    elif required_levels:
        pattern += r"(?:/|\z)"
    if levels[0] in ("+", "#"):
        pattern = r"(?!\$)" + pattern
    literal_levels = [level for level in required_levels if level != "+"] or [""]
    return topic.contains(literal_levels[-1]) & topic.rlike("^" + pattern)


def _quote_regex(text: str) -> str:
    return r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"


def _match_inline(messages: DataFrame, filter_rows: list[Row]) -> DataFrame:
    match_counts = defaultdict(lambda: lit(0))
    for subscriber, topic_filter in sorted(set(filter_rows)):
        match_counts[subscriber] += _matches_topic_filter(topic_filter).cast("long")
    deliveries = array(
        *(struct(lit(name), count) for name, count in match_counts.items())
    )
    typed_deliveries = deliveries.cast(
        "array<struct<subscriber string, matching_filters bigint>>"
    )
    return messages.select("*", inline(typed_deliveries)).filter("matching_filters > 0")


def _match_by_join(messages: DataFrame, filters_df: DataFrame) -> DataFrame:
    deliveries_df = (
        _join_matching_filters(messages.select("topic").distinct(), filters_df)
        .groupBy("topic", "subscriber")
        .agg(count_distinct("topic_filter").alias("matching_filters"))
    )
    joined_df = lookup_join(
        messages, checkpointed(deliveries_df), ["topic"], spread_by="ingest_id"
    )
    return joined_df.filter("subscriber IS NOT NULL").select(
        *messages.columns, "subscriber", "matching_filters"
    )


def _join_matching_filters(topics_df: DataFrame, filters_df: DataFrame) -> DataFrame:
    """Join each topic to every matching filter. ``filters_df`` must contain only valid filters."""
    # A layout keeps a filter's wildcards and strips its literals, so "a/+/b/#" has layout "/+//#".
    # The number of distinct layouts depends on topic depth, not on the number of filters.
    layout = regexp_replace("topic_filter", "[^/+#]", "")
    layouts = filters_df.agg(collect_set(split(layout, "/"))).scalar()
    masked_topic_sql = """array_join(
        transform(layout, (level, place) -> if(level = '', get(levels, place), level)), '/')"""
    return (
        topics_df.withColumns({"levels": split("topic", "/"), "layouts": layouts})
        .withColumn("layout", explode("layouts"))
        .filter("NOT (startswith(topic, '$') AND layout[0] != '')")
        .filter(
            "if(element_at(layout, -1) = '#', "
            "size(levels) >= size(layout) - 1, size(levels) = size(layout))"
        )
        .selectExpr(*topics_df.columns, f"{masked_topic_sql} AS topic_filter")
        .join(filters_df, "topic_filter")
    )
