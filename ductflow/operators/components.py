"""Connected components using the large-star/small-star algorithm (Kiveris et al., SoCC 2014).

The edge count never grows, and in practice chains converge in a logarithmic number of steps. Each
step is an aggregation and a join, so adjacency lists are never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least

from ductflow.operators.skew import lookup_join
from ductflow.sources.scratch import checkpointed, materialize_to_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``vertex`` to ``root``, the smallest vertex in its connected component.

    ``edges`` must have two columns, which may be of any orderable type. Self-loops are ignored.
    """
    src_col, dst_col = edges.columns
    parent_edges = checkpointed(
        edges.select(
            greatest(src_col, dst_col).alias("child"),
            least(src_col, dst_col).alias("parent"),
        )
        .filter("child != parent")
        .distinct()
    )
    while True:
        parent_edges = checkpointed(_small_star(parent_edges))
        if _is_star_forest(parent_edges):
            break
        parent_edges = materialize_to_parquet(_large_star(parent_edges))
    roots = parent_edges.selectExpr("parent AS vertex", "parent AS root").distinct()
    return roots.union(parent_edges.select("child", "parent"))


def _small_star(parent_edges: DataFrame) -> DataFrame:
    """Link each vertex and its other parents to its smallest parent."""
    return (
        _with_smallest_parent(parent_edges, of="child", spread_by="parent")
        .selectExpr(
            "if(parent = smallest, child, parent) AS child", "smallest AS parent"
        )
        .distinct()
    )


def _large_star(parent_edges: DataFrame) -> DataFrame:
    """Link the children of each vertex to its smallest parent, if it has one."""
    return _with_smallest_parent(
        parent_edges, of="parent", spread_by="child"
    ).selectExpr("child", "coalesce(smallest, parent) AS parent")


def _with_smallest_parent(
    parent_edges: DataFrame, *, of: str, spread_by: str
) -> DataFrame:
    min_parents = parent_edges.groupBy(col("child").alias(of)).agg(
        F.min("parent").alias("smallest")
    )
    return lookup_join(
        parent_edges, checkpointed(min_parents), [of], spread_by=spread_by
    )


def _is_star_forest(parent_edges: DataFrame) -> bool:
    """Return whether every child vertex has exactly one edge."""
    endpoints = parent_edges.selectExpr(
        "stack(2, child, true, parent, false) AS (vertex, is_child)"
    )
    has_extra_edges = expr("bool_or(is_child) AND count(*) > 1 AS tangled")
    return endpoints.groupBy("vertex").agg(has_extra_edges).filter("tangled").isEmpty()
