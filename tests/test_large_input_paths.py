"""Tests that the plans used above a size threshold return the same rows as the small-input plans."""

from random import Random

import numpy as np
import pytest

from ductflow.operators import subscriptions
from ductflow.operators.baselines import compute_sensor_baselines
from ductflow.operators.components import connected_components
from ductflow.operators.outages import outage_groups
from ductflow.operators.skew import lookup_join
from ductflow.plans.common import read_decoded_messages
from ductflow.plans.listing import build_expected_sql
from ductflow.sources.inputs import read_input
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    create_dataframe,
    get_physical_plan,
    collect_rows,
    run_sql,
    topic,
    write_data_dir,
)


@pytest.mark.parametrize("hot_key_rows", [50, 10_000])
def test_lookup_above_size_limit_is_not_broadcast(spark, hot_key_rows):
    rows = [(n, "hot" if n % 3 else f"k{n % 7}") for n in range(300)] + [(300, None)]
    lookup = {"hot": 1, "k1": 2, "unused": 3}
    joined_df = lookup_join(
        create_dataframe(spark, rows, "id int, key string"),
        create_dataframe(spark, lookup.items(), "key string, value int"),
        ["key"],
        spread_by="id",
        broadcast_limit=10,
        hot_key_rows=hot_key_rows,
    )
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert ("_salt" in get_physical_plan(joined_df)) == (hot_key_rows == 50)
    assert_same_rows(
        collect_rows(joined_df, "id", "value"),
        [(n, lookup.get(key)) for n, key in rows],
    )


def test_salting_preserves_existing_salt_column(spark):
    input_df = create_dataframe(
        spark, [(n, "hot") for n in range(20)], "_salt int, key string"
    )
    lookup_df = create_dataframe(spark, [("hot", 1)], "key string, value int")
    thresholds = {"broadcast_limit": 0, "hot_key_rows": 10}
    joined_df = lookup_join(
        input_df, lookup_df, ["key"], spread_by="_salt", **thresholds
    )
    assert_same_rows(
        collect_rows(joined_df, "_salt", "value"), [(n, 1) for n in range(20)]
    )


def test_filters_above_inline_limit_are_matched_by_join(spark, odd_dir):
    messages_df, filters_df = (
        read_input(spark, odd_dir, name) for name in ("messages", "subscriptions")
    )
    expected = collect_rows(
        run_sql(odd_dir, build_expected_sql("filter_subscriptions"))
    )
    joined_df = subscriptions.filter_subscriptions(
        messages_df, filters_df, max_inline=0
    )
    assert_same_rows(
        collect_rows(joined_df, "subscriber", "ingest_id", "matching_filters"), expected
    )

    delivered_df = subscriptions.delivered_to(
        messages_df, filters_df, "fleet", max_inline=0
    )
    expected_fleet_ids = [
        (ingest_id,) for subscriber, ingest_id, _ in expected if subscriber == "fleet"
    ]
    assert_same_rows(collect_rows(delivered_df, "ingest_id"), expected_fleet_ids)


@pytest.mark.parametrize("max_quiet_nodes", [1, 4])
def test_outage_groups_with_many_simultaneous_deaths_match_pairwise_join(
    spark, tmp_path, max_quiet_nodes
):
    rng = Random(11)
    deaths = [
        (at(seconds=second), topic("NDEATH", f"{prefix}{node}", group))
        for group in "gh"
        for prefix, seconds in (("east", range(12)), ("west", range(12, 20)))
        for second in seconds
        for node in rng.sample(range(25), rng.choice((1, 2, 3, 4, 4, 5, 12)))
    ]
    data_dir = write_data_dir(
        tmp_path, messages=[(n, *death) for n, death in enumerate(deaths)]
    )
    groups = outage_groups(
        read_decoded_messages(spark, data_dir), max_quiet_nodes
    ).toArrow()
    assert groups.num_rows > 20
    assert_matches_sql(groups, data_dir, build_expected_sql("outage_groups"))


def test_site_wide_outage_is_counted_without_enumerating_node_pairs(spark):
    num_nodes = 100_000
    deaths_df = spark.range(2 * num_nodes).selectExpr(
        "'g' AS group_id",
        "string(id div 2) AS node_id",
        "timestamp_seconds(id % 2) AS arrival_ts",
        "'NDEATH' AS route",
    )
    groups_df = outage_groups(deaths_df).groupBy("leader", "members", "links").count()
    assert collect_rows(groups_df) == [("0", num_nodes, num_nodes - 1, num_nodes)]


@pytest.mark.parametrize(
    "nodes, outages, share", [(2000, 30, 0.9), (600, 12, 0.45), (300, 200, 0.012)]
)
def test_partial_outage_groups_match_brute_force(spark, nodes, outages, share):
    death_mask = np.random.default_rng(5).random((nodes, outages)) < share
    rows = [
        ("g", f"{n:04}", at(seconds=int(s)), "NDEATH")
        for n, s in zip(*death_mask.nonzero())
    ]
    schema = "group_id string, node_id string, arrival_ts timestamp, route string"
    deaths_df = create_dataframe(spark, rows, schema)
    adjacency = (death_mask @ death_mask.T.astype(float) >= 2) | np.eye(
        nodes, dtype=bool
    )
    labels, degrees = np.arange(nodes), adjacency.sum(axis=1) - 1
    while not np.array_equal(
        next_labels := np.where(adjacency, labels, nodes).min(axis=1), labels
    ):
        labels = next_labels
    component_sizes = np.bincount(labels)[labels].tolist()
    expected = [
        ("g", f"{n:04}", f"{labels[n]:04}", component_sizes[n], int(degrees[n]))
        for n in degrees.nonzero()[0]
    ]
    assert_same_rows(
        collect_rows(outage_groups(deaths_df, max_quiet_nodes=2)), expected
    )


def test_connected_components_handles_long_chains(spark):
    vertices = Random(2).sample(range(400), 400)
    chains = [vertices[:300], vertices[300:398], vertices[398:], range(1000, 5000)]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])] + [
        (7, 7),
        (500, 500),
    ]
    components_df = connected_components(create_dataframe(spark, edges, "a int, b int"))
    assert_same_rows(
        collect_rows(components_df),
        [(vertex, min(chain)) for chain in chains for vertex in chain],
    )
