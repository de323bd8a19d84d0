"""Detect nodes that repeatedly fail together, which suggests shared power or network.

Two nodes at a site are *linked* if both sent NDEATH in the same epoch second at least twice. A
power cut can take down a whole site within one second, so a self-join on every second would not
scale. Seconds are therefore split by node count, and both paths give exact results:

- A *quiet* second has few nodes, so its self-join has a bounded fan-out.
- A *crowded* second is never self-joined. Nodes with the same set of crowded seconds form a
  *cohort*, links are found between cohorts, and link counts are sums of cohort sizes.

Two *regular* cohorts, which each failed in over half of their site's crowded seconds, are always
linked and need no comparison. Other pairs are compared using bitmasks and aggregated immediately.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    monotonically_increasing_id,
    nullif,
    row_number,
    sort_array,
    struct,
    unix_seconds,
)

from ductflow.operators.components import connected_components
from ductflow.operators.skew import (
    lookup_join,
    get_shuffle_partitions,
    with_shuffle_hint,
)
from ductflow.operators.topics import NODE_KEYS, is_on_route
from ductflow.sources.scratch import checkpointed, materialize_to_parquet

MAX_QUIET_NODES = 32
_COHORTS_PER_BLOCK = 256


def outage_groups(
    decoded: DataFrame, max_quiet_nodes: int = MAX_QUIET_NODES
) -> DataFrame:
    """Return each linked node with its number of ``links`` and its connected component.

    ``leader`` is the smallest node ID in the component and ``members`` is the component size.
    """
    deaths = checkpointed(
        decoded.filter(is_on_route("NDEATH"))
        .select(
            struct(*NODE_KEYS).alias("node"),
            struct("group_id", unix_seconds("arrival_ts").alias("epoch")).alias(
                "second"
            ),
        )
        .distinct()
    )
    counts = checkpointed(deaths.groupBy("second").count().filter("count > 1"))
    deaths_with_counts = lookup_join(deaths, counts, ["second"], spread_by="node")
    concurrent = checkpointed(deaths_with_counts.filter("count IS NOT NULL"))
    crowded_deaths = concurrent.filter(col("count") > max_quiet_nodes)
    cooccurrences = _count_quiet_cooccurrences(
        concurrent.filter(col("count") <= max_quiet_nodes)
    )
    if crowded_deaths.isEmpty():
        edges = cooccurrences.filter("meetings > 1").selectExpr(
            "node", "partner", "1L AS links"
        )
    else:
        edges = _build_cohort_edges(cooccurrences, crowded_deaths)

    edges = checkpointed(edges)
    degrees = edges.groupBy(col("node").alias("vertex")).agg(
        F.sum("links").alias("links")
    )
    components = connected_components(edges.select("node", "partner"))
    component_sizes = components.groupBy("root").agg(count("*").alias("members"))
    return (
        lookup_join(
            components, checkpointed(component_sizes), ["root"], spread_by="vertex"
        )
        .join(with_shuffle_hint(degrees), "vertex")
        .selectExpr("vertex.*", "root.node_id AS leader", "members", "links")
    )


def _count_quiet_cooccurrences(deaths: DataFrame) -> DataFrame:
    """Count the quiet seconds in which each ``node`` and ``partner`` pair failed together."""
    return (
        deaths.join(
            with_shuffle_hint(deaths.selectExpr("second", "node AS partner")), "second"
        )
        .filter("node != partner")
        .groupBy("node", "partner")
        .agg(count("*").alias("meetings"))
    )


def _build_cohort_edges(
    cooccurrences: DataFrame, crowded_deaths: DataFrame
) -> DataFrame:
    """Build ``node`` to ``partner`` edges with the same connectivity as the full link graph.

    Each edge represents ``links`` of its node's links, and each link is counted exactly once.
    """
    node_seconds = _crowded_seconds_by_node(crowded_deaths)
    cohorts = _find_linked_cohorts(
        node_seconds.filter("size(seconds) > 1")
        .groupBy("site", "seconds", "is_regular")
        .agg(F.min("node").alias("first_node"), count("*").alias("nodes"))
    )
    cohort_edges = (
        lookup_join(node_seconds, cohorts, ["site", "seconds"], spread_by="node")
        .filter("partner IS NOT NULL")
        .selectExpr("node", "partner", "reach - 1 AS links")
    )

    node_seconds = node_seconds.select("node", "seconds")
    crowded_overlap = (
        "coalesce(array_size(array_intersect(seconds, partner_seconds)), 0)"
    )
    pairwise_edges = (
        cooccurrences.join(with_shuffle_hint(node_seconds), "node", "left")
        .join(
            with_shuffle_hint(node_seconds.toDF("partner", "partner_seconds")),
            "partner",
            "left",
        )
        .withColumn("crowded_meetings", expr(crowded_overlap))
        .filter("crowded_meetings < 2 AND meetings + crowded_meetings >= 2")
        .selectExpr("node", "partner", "1L")
    )
    return cohort_edges.union(pairwise_edges)


def _crowded_seconds_by_node(crowded_deaths: DataFrame) -> DataFrame:
    """Collect each node's crowded ``seconds``, indexed per ``site`` by ascending node count."""
    site_window = Window.partitionBy("second.group_id")
    second_indices = (
        crowded_deaths.select("second", "count")
        .distinct()
        .select(
            "second",
            (row_number().over(site_window.orderBy("count", "second.epoch")) - 1).alias(
                "number"
            ),
            count("*").over(site_window).alias("site_seconds"),
        )
    )
    return checkpointed(
        lookup_join(
            crowded_deaths, checkpointed(second_indices), ["second"], spread_by="node"
        )
        .groupBy("node")
        .agg(
            sort_array(collect_list("number")).alias("seconds"),
            expr("2 * count(*) >= max(site_seconds) + 2 AS is_regular"),
        )
        .withColumn("site", col("node.group_id"))
    )


def _find_linked_cohorts(cohorts: DataFrame) -> DataFrame:
    """Return each cohort's ``reach`` and the representative node (``partner``) of its component.

    ``reach`` is the number of nodes in the cohort and in the cohorts directly linked to it.
    """
    masks = """map_from_entries(transform(
        array_distinct(transform(seconds, second -> shiftright(second, 6))),
        word -> (word, aggregate(filter(seconds, second -> shiftright(second, 6) = word), 0L,
                                 (mask, second) -> mask | shiftleft(1L, second)))))"""
    cohorts = materialize_to_parquet(
        cohorts.withColumns(
            {"cohort": monotonically_increasing_id(), "masks": expr(masks)}
        )
    )
    regular_stats = (
        cohorts.filter("is_regular")
        .groupBy("site", "is_regular")
        .agg(F.min("cohort").alias("label"), F.sum("nodes").alias("reach"))
    )
    cohorts = materialize_to_parquet(
        lookup_join(
            cohorts,
            checkpointed(regular_stats),
            ["site", "is_regular"],
            spread_by="cohort",
        )
        .withColumn("label", coalesce("label", "cohort"))
        .withColumn("reach", coalesce("reach", "nodes"))
    )
    initial_matches = matches = _compare_cohorts(cohorts)
    # Each iteration merges every label with one neighbour, at least halving the linked labels.
    while not (edges := matches.filter("other_label IS NOT NULL")).isEmpty():
        roots = connected_components(edges.select("label", "other_label")).toDF(
            "label", "root"
        )
        merged = lookup_join(
            cohorts, checkpointed(roots), ["label"], spread_by="cohort"
        )
        cohorts = materialize_to_parquet(
            merged.withColumn("label", coalesce("root", "label")).drop("root")
        )
        matches = _compare_cohorts(cohorts)
    representatives = cohorts.filter("cohort = label").selectExpr(
        "label", "first_node AS partner"
    )
    return checkpointed(
        lookup_join(cohorts, representatives, ["label"], spread_by="cohort")
        .join(
            with_shuffle_hint(initial_matches.select("cohort", "other_nodes")),
            "cohort",
            "left",
        )
        .selectExpr(
            "site", "seconds", "partner", "reach + coalesce(other_nodes, 0) AS reach"
        )
    )


def _compare_cohorts(cohorts: DataFrame) -> DataFrame:
    """Compare bitmasks to count each cohort's linked ``other_nodes`` and pick one ``other_label``.

    Seconds are packed into 64-bit words, and a pair is counted only in its first overlapping word.
    A linked pair's first shared second is never either cohort's most crowded one, so a site's
    largest outage generates no candidate pairs. Each word's cohorts are hashed into blocks to
    distribute the comparisons across tasks.
    """
    words = "transform(slice(seconds, 1, size(seconds) - 1), second -> shiftright(second, 6))"
    exploded = cohorts.selectExpr("*", f"explode(array_distinct({words})) AS word")
    num_blocks = ceil(count("*") / _COHORTS_PER_BLOCK).alias("blocks")
    blocks_per_word = checkpointed(exploded.groupBy("site", "word").agg(num_blocks))
    exploded = lookup_join(
        exploded, blocks_per_word, ["site", "word"], spread_by="cohort"
    )

    def repartition_by_block(df: DataFrame, block_expr: str, alias: str) -> DataFrame:
        cohort_struct = (
            "struct(cohort, label, nodes, is_regular, masks, masks[word] AS mask)"
        )
        keyed = df.selectExpr(
            "site", "word", f"{block_expr} AS block", f"{cohort_struct} AS {alias}"
        )
        return keyed.repartition(
            get_shuffle_partitions(df.sparkSession), "site", "word", "block"
        )

    irregular = repartition_by_block(
        exploded.filter("NOT is_regular"), "explode(sequence(0, blocks - 1))", "a"
    )
    all_cohorts = repartition_by_block(exploded, "pmod(hash(cohort), blocks)", "b")
    overlaps = "a.masks[other] & coalesce(b.masks[other], 0) != 0"
    overlaps_earlier = (
        f"exists(map_keys(a.masks), other -> other < word AND {overlaps})"
    )
    overlaps_later = f"exists(map_keys(a.masks), other -> other > word AND {overlaps})"
    symmetric_pairs = """stack(2,
        a.cohort, a.label, b.nodes, b.label,
        b.cohort, b.label, a.nodes, a.label
    ) AS (cohort, label, other_nodes, other_label)"""
    return materialize_to_parquet(
        irregular.join(with_shuffle_hint(all_cohorts), ["site", "word", "block"])
        .filter("a.mask & b.mask != 0 AND (b.is_regular OR a.cohort < b.cohort)")
        .filter(
            f"(bit_count(a.mask & b.mask) > 1 OR {overlaps_later}) AND NOT {overlaps_earlier}"
        )
        .selectExpr(symmetric_pairs)
        .groupBy("cohort", "label")
        .agg(
            F.sum("other_nodes").alias("other_nodes"),
            F.min(nullif("other_label", "label")).alias("other_label"),
        )
    )
