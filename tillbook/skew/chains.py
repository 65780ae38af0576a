"""Resolve parent chains of any length to their roots using pointer jumping.

Every node points to a parent. Each iteration replaces that pointer with the parent's pointer,
doubling the links traversed, so a chain of a million links takes twenty iterations. A node that
has reached its root is written once and only read afterwards.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from tillbook.skew.joins import lookup
from tillbook.sources.scratch import materialise, materialise_result

# Iteration limit, high enough for a chain longer than any realistic table.
_MOST_JUMPS = 48


@materialise_result("chains")
def follow_chains(links: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``root`` and the total ``distance`` to that root.

    ``links`` has one row per ``node``, with its ``parent`` and the ``distance`` between them. A
    root is a parent that does not appear as a node. The ``parent`` column may be arbitrarily
    skewed. Raises ``ValueError`` if the links contain a cycle.
    """
    distance = col("distance").cast("bigint")
    next_hop = col("onward")
    pointers_df = links.select("node", col("parent").alias("root"), distance)
    pointers_df = unresolved_df = materialise(
        pointers_df.withColumn("arrived", lit(False)), "pointers"
    )
    resolved_dfs = []
    for _ in range(_MOST_JUMPS):
        if unresolved_df.isEmpty():
            return pointers_df.drop("arrived")
        next_hops_df = pointers_df.select(
            struct("root", "distance", "arrived").alias("onward"),
            col("node").alias("root"),
        )
        updated_df = lookup(
            unresolved_df, next_hops_df, "root", "left", row_id="node"
        ).select(
            "node",
            coalesce(next_hop["root"], "root").alias("root"),
            (distance + coalesce(next_hop["distance"], lit(0))).alias("distance"),
            coalesce(next_hop["arrived"], lit(True)).alias("arrived"),
        )
        updated_df = materialise(updated_df, "pointers")
        resolved_dfs.append(updated_df.filter("arrived"))
        unresolved_df = updated_df.filter(~col("arrived"))
        pointers_df = reduce(DataFrame.unionByName, resolved_dfs, unresolved_df)
    raise ValueError("The links form a circle.")
