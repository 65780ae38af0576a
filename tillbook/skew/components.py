"""Connected components for graphs of any size, including high-degree nodes and long chains.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected
component analysis", ICDE 2020): every node merges into the lowest-ranked of itself and its
neighbours. Each iteration removes a steady fraction of the nodes regardless of topology, so the
iteration count is logarithmic in the graph's size, and each iteration is cheaper than the last.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tillbook.skew.joins import lookup
from tillbook.sources.scratch import materialise, materialise_result


@materialise_result("components")
def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, given edges with bigint endpoints ``a``, ``b``.

    A component is labelled with one of its node ids. Nodes with only self-loops are omitted.
    """
    edges = _simplify_edges(edges)
    merge_maps: list[DataFrame] = []
    while not merge_maps or not edges.isEmpty():
        merge_map_df = materialise(
            _find_merge_targets(edges, len(merge_maps)), "merges"
        )
        merge_maps.append(merge_map_df)
        remapped_df = edges
        for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
            targets_df = merge_map_df.select(
                col("node").alias(endpoint), col("target").alias(f"new_{endpoint}")
            )
            remapped_df = lookup(
                remapped_df, targets_df, endpoint, row_id=other_endpoint, like=edges
            )
        edges = _simplify_edges(
            remapped_df.select(col("new_a").alias("a"), col("new_b").alias("b"))
        )

    labels_df = merge_maps.pop().withColumnRenamed("target", "component")
    while merge_maps:
        target_labels_df = labels_df.withColumnRenamed("node", "target")
        labelled_df = lookup(
            merge_maps.pop(), target_labels_df, "target", "left", row_id="node"
        )
        labels_df = labelled_df.select(
            "node", coalesce("component", "target").alias("component")
        )
        if merge_maps:
            labels_df = materialise(labels_df, "labels")
    return labels_df


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate undirected edges."""
    normalised_df = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialise(normalised_df.filter(col("a") != col("b")).distinct(), "edges")


def _find_merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the lowest-ranked endpoint of any of its edges."""
    endpoints = (
        struct(_rank(c, iteration).alias("rank"), col(c).alias("id")) for c in "ab"
    )
    return (
        edges.select(
            least(*endpoints).alias("lowest"), explode(array("a", "b")).alias("node")
        )
        .groupBy("node")
        .agg(F.min("lowest")["id"].alias("target"))
    )


def _rank(node_col: str, iteration: int) -> Column:
    """Rank nodes by id in the first iteration, then by a hash that changes every two iterations.

    The id is used first because callers link each group to its smallest id. Two iterations with
    the same ranking collapse any star: the hub takes the lowest-ranked id, then the leaves do.
    """
    return xxhash64(lit((iteration + 1) // 2), node_col) if iteration else col(node_col)
