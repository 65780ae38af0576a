"""Search buckets for candidate pairs that could merge two connected components.

Each bucket is split into size-bounded blocks, ordered by ``side``: a group of members that need no
comparison with each other, such as a component. Each pair of blocks is compared in one task unless
both fall within the same side, so a large, already connected cluster of near duplicates is very
cheap. Within a task, pairs are pruned by set size and parity sketch, with no false negatives and
very few false positives.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillbook.llm.columns import store
from tillbook.skew import lookup, running_totals

# Minimum bytes counted per member, which also caps the number of members in a block.
_MIN_WEIGHT = 512
# Target number of members per salt value. The salt count is derived from the known bucket size.
_MEMBERS_PER_PART = 64


class _Member(NamedTuple):
    size: int
    doc_id: int
    component: int
    side: int | None
    width: int
    sketch: int
    # The sketch XOR-folded to half its width, for comparison with those of slightly smaller sets.
    folded: int


def find_candidate_pairs(
    members: DataFrame, threshold_percent: int, block_bytes: int, spanning: bool
) -> DataFrame:
    """Return candidate near-duplicate pairs (``bucket``, ``a``, ``b``) across components.

    ``members`` has ``bucket``, its ``size``, ``doc_id``, ``component``, ``side``, ``n_shingles``
    and ``sketch``. With ``spanning``, a task skips pairs already connected by its earlier
    candidates, assuming those all pass verification.
    """

    def search_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair_type = pa.struct([(name, pa.int64()) for name in ("bucket", "a", "b")])
        for batch in batches:
            pairs = [
                (bucket.as_py(), min(pair), max(pair))
                for bucket, left, right in zip(
                    batch["bucket"], batch["members"], batch["others"]
                )
                for pair in _iter_candidate_pairs(
                    left.as_py(), right.as_py(), threshold_percent, spanning
                )
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(pairs, pair_type))

    return _pair_blocks(members, block_bytes).mapInArrow(
        search_batches, "bucket bigint, a bigint, b bigint"
    )


def filter_by_buckets(members: DataFrame, buckets: DataFrame) -> DataFrame:
    """Filter members to ``buckets`` with a salted semi join. Both need ``bucket`` and ``size``."""
    salted_keys = buckets.select(
        "bucket", explode(sequence(lit(0), _parts() - 1)).alias("part")
    )
    return (
        _with_salt(members)
        .join(salted_keys, ["bucket", "part"], "left_semi")
        .drop("part")
    )


def _parts() -> Column:
    return ceil(col("size") / _MEMBERS_PER_PART)


def _with_salt(members: DataFrame) -> DataFrame:
    return members.withColumn("part", pmod(xxhash64("doc_id"), _parts()))


def _assign_blocks(members: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each member a ``block``. Only a bucket's partial sums are shuffled to one task."""
    weight = greatest(octet_length("sketch"), lit(_MIN_WEIGHT))
    salted = _with_salt(members).withColumn("cell", struct("side", "part"))
    cell_keys = ["bucket", "cell"]
    weights = store(
        salted.groupBy(*cell_keys).agg(F.sum(weight).alias("weight")), "cell-weights"
    )
    end_offsets = running_totals(weights, ["bucket"], ["cell"], {"end": col("weight")})
    suffix_sum = F.sum(weight).over(
        Window.partitionBy(*cell_keys).orderBy(desc("doc_id"))
    )
    block = floor((col("end") - suffix_sum) / block_bytes)
    return salted.join(end_offsets, cell_keys).withColumn("block", block)


def _pair_blocks(members: DataFrame, block_bytes: int) -> DataFrame:
    """Pair each block's ``members`` with ``others`` from earlier blocks; null for a self-pair."""
    member = struct("n_shingles", "doc_id", "component", "side", "sketch")
    # Wrap in a struct so that a null side compares equal to itself and sorts first.
    side = struct("side")
    blocks = (
        _assign_blocks(members, block_bytes)
        .groupBy("bucket", "block")
        .agg(
            collect_list(member).alias("members"),
            F.max(side).alias("last_side"),
            (F.min(side) < F.max(side)).alias("mixed"),
        )
    )
    blocks = store(blocks, "bucket-blocks")

    # A block containing only one side can skip all blocks after that side's first block.
    side_starts = blocks.groupBy("bucket", "last_side").agg(
        F.min("block").alias("beginning")
    )
    last_block = least(col("block") - 1, when(~col("mixed"), col("beginning")))
    block_pairs = (
        blocks.filter("block > 0")
        .join(side_starts, ["bucket", "last_side"])
        .select(
            "bucket", "block", explode(sequence(lit(0), last_block)).alias("earlier")
        )
    )
    earlier_blocks = blocks.selectExpr(
        "bucket", "block AS earlier", "members AS others"
    )
    cross_pairs = lookup(block_pairs, blocks, ["bucket", "block"], row_id="earlier")
    cross_pairs = lookup(
        cross_pairs,
        earlier_blocks,
        ["bucket", "earlier"],
        row_id="block",
        like=block_pairs,
    )
    self_pairs = blocks.filter("mixed").select("bucket", "members")
    return cross_pairs.select("bucket", "members", "others").unionByName(
        self_pairs, True
    )


def _iter_candidate_pairs(
    left_rows: list[dict],
    right_rows: list[dict] | None,
    threshold_percent: int,
    spanning: bool,
) -> Iterator[tuple[int, int]]:
    left = _parse_members(left_rows)
    right = left if right_rows is None else _parse_members(right_rows)
    sizes = [member.size for member in right]
    parents: dict[int, int] = {}

    def find_root(component: int) -> int:
        while (parent := parents.get(component, component)) != component:
            parents[component] = component = parents.get(parent, parent)
        return component

    for index, probe in enumerate(left):
        start = bisect_left(sizes, -(-probe.size * threshold_percent // 100))
        end = (
            index
            if right_rows is None
            else bisect_right(sizes, probe.size * 100 // threshold_percent)
        )
        # The Jaccard threshold caps the symmetric difference at this fraction of the combined size.
        candidates = sorted(
            (distance, other.doc_id, other.component)
            for other in right[start:end]
            if other.side != probe.side
            and other.component != probe.component
            and (distance := _distance(probe, other)) * (100 + threshold_percent)
            <= (probe.size + other.size) * (100 - threshold_percent)
        )
        for _, doc_id, component in candidates:
            if not spanning or find_root(component) != find_root(probe.component):
                parents[find_root(probe.component)] = find_root(component)
                yield probe.doc_id, doc_id


def _parse_members(rows: list[dict]) -> list[_Member]:
    members = []
    for size, doc_id, component, side, sketch in map(dict.values, rows):
        half = len(sketch) // 2
        folded = int.from_bytes(sketch[:half]) ^ int.from_bytes(sketch[half:])
        bits = int.from_bytes(sketch)
        members.append(
            _Member(size, doc_id, component, side, len(sketch), bits, folded)
        )
    return sorted(members)


def _distance(one: _Member, other: _Member) -> int:
    """Return a lower bound on the size of the symmetric difference of two shingle sets."""
    if one.width == other.width:
        return (one.sketch ^ other.sketch).bit_count()
    wide, narrow = (one, other) if one.width > other.width else (other, one)
    return (
        (wide.folded ^ narrow.sketch).bit_count()
        if wide.width == 2 * narrow.width
        else 0
    )
