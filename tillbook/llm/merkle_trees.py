"""Build many Merkle trees in parallel, persisting only one level in every ``stride``.

A level has the columns ``tree``, ``position`` (zero-based) and ``digest``. Nodes that share an
ancestor on the next persisted level form an *aligned subtree*, which is small enough for one row.
Its inner nodes are computed during the build to find its root, and recomputed during proof
extraction to find the siblings. In both cases they are discarded with the row.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    flatten,
    inline,
    lit,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tillbook.llm.columns import let, once

_NODE_KEY = ["tree", "position"]


@dataclass(frozen=True)
class TreeShape:
    """The children per node (``arity``) and the distance between persisted levels (``stride``)."""

    arity: int = 3
    stride: int = 4

    def __post_init__(self) -> None:
        if self.arity < 2 or self.stride < 1:
            raise ValueError(
                "A tree needs an arity of at least 2 and a stride of at least 1."
            )

    @property
    def span(self) -> int:
        """The number of persisted nodes in a full aligned subtree."""
        return self.arity**self.stride


def build_trees(
    leaves: DataFrame,
    shape: TreeShape,
    write_level: Callable[[DataFrame, int], DataFrame],
) -> tuple[list[DataFrame], DataFrame]:
    """Return the persisted levels from the leaves up, and the root ``digest`` of each ``tree``.

    ``write_level`` writes the level at a given height and returns the persisted copy. While a level
    has multiple nodes, each sibling group is hashed, even a trailing group of one. In a single-leaf
    tree, the leaf is the root.
    """
    levels, roots = [], []
    nodes = write_level(leaves, 0)
    while not levels or not nodes.isEmpty():
        levels.append(nodes)
        # If the first subtree is not full, it holds all the remaining nodes of its tree.
        is_root = (col("position") == 0) & (size("children") < shape.span)
        subtree_roots = _build_subtrees(
            nodes.select(*_NODE_KEY, "digest"), shape
        ).select(*_NODE_KEY, _subtree_root().alias("digest"), is_root.alias("is_root"))
        subtree_roots = write_level(subtree_roots, len(levels) * shape.stride)
        roots.append(subtree_roots.filter("is_root").select("tree", "digest"))
        nodes = below_roots(subtree_roots)
    return levels, reduce(DataFrame.unionByName, roots)


def below_roots(tops: DataFrame) -> DataFrame:
    """Return the non-root nodes of a level that ``build_trees`` wrote at a height above 0."""
    return tops.filter(~col("is_root")).drop("is_root")


def with_proofs(
    levels: Sequence[DataFrame], shape: TreeShape, beyond: DataFrame | None = None
) -> DataFrame:
    """Return the lowest level's rows with their tree's ``root`` and their inclusion ``proof``.

    A proof has one step per level, holding the siblings ``before`` and ``after`` the node. If
    ``beyond`` is given, its ``proof`` for the same ``tree`` is appended. The lowest level may omit
    whole subtrees. Proofs propagate top-down from one row per subtree, so a tree of any size is
    partitioned evenly, and leaf proofs are never shuffled.
    """
    level_proofs = None
    for nodes in reversed(levels):
        subtrees = _build_subtrees(nodes, shape)
        root = _subtree_root()
        proof_suffix = array()
        if beyond is not None:
            root_proofs = beyond.select(
                "tree", lit(0).alias("position"), col("proof").alias("rest")
            )
            subtrees = subtrees.join(root_proofs, _NODE_KEY, "left")
            proof_suffix = col("rest")
        if level_proofs is not None:
            subtrees = subtrees.join(
                level_proofs.select(*_NODE_KEY, "proof", "root"), _NODE_KEY, "left"
            )
            root = coalesce("root", root)
            proof_suffix = coalesce("proof", proof_suffix)
        subtree_proofs = subtrees.withColumns({"root": root, "proof": proof_suffix})
        level_proofs = subtree_proofs.select(
            "tree", "root", inline(_children_with_proofs(shape))
        )
    return level_proofs


def folded(digest: Column, proof: Column) -> Column:
    """Recompute the root from a digest and its proof. Return null if either is null."""

    def hash_parent(child: Column, step: Column) -> Column:
        before, after = (array_join(step[side], "") for side in ("before", "after"))
        return sha2(concat(before, child, after), 256)

    return aggregate(proof, digest, hash_parent)


def sibling_digests(proof: Column) -> Column:
    """Flatten a proof into its sibling digests, ordered by level and then left to right."""
    return flatten(transform(proof, lambda step: concat(step["before"], step["after"])))


def subtree_position(shape: TreeShape) -> Column:
    """Return the position of a node's ancestor on the next persisted level."""
    return expr(f"position div {shape.span}")


def _build_subtrees(nodes: DataFrame, shape: TreeShape) -> DataFrame:
    """Return a row per aligned subtree: persisted ``children`` and digests by level (``tiers``)."""

    def hash_parents(tier: Column) -> Column:
        starts = sequence(lit(1), size(tier), lit(shape.arity))
        sibling_groups = transform(
            starts, lambda start: F.slice(tier, start, shape.arity)
        )
        return transform(sibling_groups, lambda group: sha2(array_join(group, ""), 256))

    def add_tier(tiers: Column, _: Column) -> Column:
        last_tier = element_at(tiers, -1)
        is_root = (col("position") == 0) & (size(last_tier) == 1)
        return when(is_root, tiers).otherwise(
            concat(tiers, array(let(last_tier, hash_parents)))
        )

    child = struct(
        "position", *(name for name in nodes.columns if name not in _NODE_KEY)
    )
    iterations = sequence(lit(1), lit(shape.stride))
    return (
        nodes.select(
            "tree", subtree_position(shape).alias("position"), child.alias("child")
        )
        .groupBy(*_NODE_KEY)
        .agg(sort_array(collect_list("child")).alias("children"))
        .withColumn(
            "tiers", once(aggregate(iterations, array("children.digest"), add_tier))
        )
    )


def _subtree_root() -> Column:
    return element_at("tiers", -1)[0]


def _children_with_proofs(shape: TreeShape) -> Column:
    """Add each child's proof: its steps within the subtree, then the subtree's own ``proof``."""
    widths = lit([shape.arity**height for height in range(shape.stride)])
    non_root_tiers = F.slice("tiers", 1, size("tiers") - 1)

    def with_proof(child: Column, child_index: Column) -> Column:
        def build_step(tier: Column, height: Column) -> Column:
            node_index = (child_index / widths[height]).cast("int")
            sibling_index = node_index % shape.arity
            return struct(
                F.slice(tier, node_index - sibling_index + 1, sibling_index).alias(
                    "before"
                ),
                F.slice(tier, node_index + 2, shape.arity - 1 - sibling_index).alias(
                    "after"
                ),
            )

        return child.withField(
            "proof", concat(transform(non_root_tiers, build_step), "proof")
        )

    return transform("children", with_proof)
