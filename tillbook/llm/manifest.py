"""Merkle manifests that commit to a whole dataset with one digest, and their inclusion proofs.

Each document is a leaf. The leaves of a source, ordered by id, form a Merkle tree whose root is
the source's *subroot*. The subroots, ordered by source, form the tree that gives the dataset's
*root*. Given a trusted root, a single document can be verified from a few dozen digests.

Texts are read once and never shuffled, and only built-in functions are used. See ``merkle_trees``
for how the levels that are not persisted are recomputed.
"""

import json
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    concat,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    shiftright,
    struct,
)

from tillbook.llm.columns import once, shuffle_files_dropped, store
from tillbook.llm.merkle_trees import (
    TreeShape,
    below_roots,
    folded,
    build_trees,
    subtree_position,
    with_proofs,
)
from tillbook.skew import lookup, number_rows, running_totals
from tillbook.sources.files import HadoopFileSystem
from tillbook.sources.scratch import scratch_folder, scratch_scope

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# Leaves are numbered within ranges of ids that differ only in this many low-order bits.
_RANGE_BITS = 9
_MANIFEST_FILE = "manifest.json"


@dataclass(frozen=True)
class Manifest:
    """A dataset's root digest (``None`` if empty) and persisted document and source tree levels."""

    root: str | None
    shape: TreeShape
    documents: list[DataFrame]
    sources: list[DataFrame]


def leaf_digest() -> Column:
    """Return a row's leaf hash, encoding fields as ``<byte length>:<value>``, or ``-`` if null."""
    values = (col(name).cast("string") for name in LEAF_FIELDS)
    prefixed = (
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    )
    return sha2(concat(*(coalesce(field, lit("-")) for field in prefixed)), 256)


def build_manifest(
    docs: DataFrame, folder: str | None = None, shape: TreeShape = TreeShape()
) -> Manifest:
    """Build a manifest over every row's ``LEAF_FIELDS``, in a new ``folder`` or a scratch folder.

    Any field may be null, and null hashes differently from empty. Null sources and ids sort first.
    Rows with duplicate ids each get a leaf, ordered by digest. Texts are hashed in full, whatever
    their length. The root depends on the shape's arity, but not on its stride.
    """
    spark = docs.sparkSession
    folder = folder or scratch_folder(spark, "manifest")

    def write_level(kind: str, nodes: DataFrame, height: int) -> DataFrame:
        nodes.write.parquet(_level_path(folder, kind, height))
        return spark.read.schema(nodes.schema).parquet(
            _level_path(folder, kind, height)
        )

    with scratch_scope(), shuffle_files_dropped(spark):
        documents, subroots = build_trees(
            _with_leaf_positions(_build_leaves(docs)),
            shape,
            partial(write_level, "documents"),
        )
        subroots = number_rows(subroots, [], ["tree"], "position").select(
            lit(0).alias("tree"),
            (col("position") - 1).alias("position"),
            "digest",
            col("tree").alias("owner"),
        )
        sources, roots = build_trees(subroots, shape, partial(write_level, "sources"))
    (root,) = roots.agg(F.max("digest")).first()
    level_counts = {"documents": len(documents), "sources": len(sources)}
    metadata = json.dumps(
        {"root": root, "shape": asdict(shape), "levels": level_counts}, indent=1
    )
    # Write the metadata last so that an interrupted build cannot be opened.
    HadoopFileSystem(spark, folder).create_text(f"{folder}/{_MANIFEST_FILE}", metadata)
    return Manifest(root, shape, documents, sources)


def open_manifest(spark: SparkSession, folder: str) -> Manifest:
    """Load the manifest that ``build_manifest`` wrote to ``folder``."""
    metadata = json.loads(
        HadoopFileSystem(spark, folder).read_text(f"{folder}/{_MANIFEST_FILE}")
    )
    shape = TreeShape(**metadata["shape"])

    def read_levels(kind: str) -> list[DataFrame]:
        heights = range(0, metadata["levels"][kind] * shape.stride, shape.stride)
        leaves, *upper_levels = (
            spark.read.parquet(_level_path(folder, kind, height)) for height in heights
        )
        return [leaves, *map(below_roots, upper_levels)]

    return Manifest(
        metadata["root"], shape, read_levels("documents"), read_levels("sources")
    )


def extract_proofs(
    manifest: Manifest, requested_ids: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root`` and ``proof`` for each leaf.

    If ``requested_ids`` is given, only its ``doc_id`` values get proofs, and only their leaf
    subtrees are recomputed. Null and duplicate ids are allowed. Unknown ids are ignored.
    """
    leaves = manifest.documents[0]
    if requested_ids is None:
        return _with_full_proofs(manifest, leaves)
    ids = requested_ids.select(_null_safe_id()).distinct()
    requested_leaves = lookup(leaves, ids, "id", "left_semi", row_id="copy")
    subtree = subtree_position(manifest.shape).alias("subtree")
    positions = requested_leaves.groupBy("tree", subtree).agg(
        collect_list("position").alias("asked")
    )
    subtree_leaves = leaves.select("*", subtree).join(positions, ["tree", "subtree"])
    is_requested = array_contains("asked", col("position")).alias("asked")
    return (
        _with_full_proofs(
            manifest, subtree_leaves.select(*leaves.columns, is_requested)
        )
        .filter("asked")
        .drop("asked")
    )


def verify_documents(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Verify a copy of the dataset, returning ``extract_proofs`` rows with a ``verified`` flag.

    ``folded_root`` is the root recomputed from the copy's row and the manifest's sibling digests,
    or null for a missing document. A row is verified if it equals the manifest's root. An added
    document gets a row with only its id. Rows with duplicate ids are matched in digest order.
    """
    actual_leaves = _build_leaves(docs).select(
        "id", "copy", col("digest").alias("presented")
    )
    joined = store(
        manifest.documents[0].join(actual_leaves, ["id", "copy"], "full"), "presented"
    )
    proofs = _with_full_proofs(manifest, joined.filter(isnotnull("digest")))
    added_ids = joined.filter(isnull("digest")).select("id.doc_id")
    return (
        proofs.withColumn("folded_root", once(folded(col("presented"), col("proof"))))
        .drop("presented")
        .unionByName(added_ids, allowMissingColumns=True)
        .withColumn("verified", (col("folded_root") == col("root")).eqNullSafe(True))
    )


def _null_safe_id() -> Column:
    """Wrap ``doc_id`` in a struct to make a null-safe join key."""
    return struct(col("doc_id").cast("bigint").alias("doc_id")).alias("id")


def _build_leaves(docs: DataFrame) -> DataFrame:
    """Return each row's ``tree``, ``id``, ``digest`` and ``copy`` (row number within the id)."""
    # The last column is only a tiebreaker, so that large groups of identical rows can be split.
    digests = docs.select(
        struct("source").alias("tree"),
        _null_safe_id(),
        leaf_digest().alias("digest"),
        monotonically_increasing_id().alias("row"),
    )
    return number_rows(
        store(digests, "digests"), ["id"], ["digest", "row"], "copy"
    ).drop("row")


def _with_leaf_positions(leaves: DataFrame) -> DataFrame:
    """Add each leaf's ``position`` in its tree. Only id range counts are partitioned by source."""
    group_keys = ["tree", "range"]
    id_range = struct(shiftright("id.doc_id", _RANGE_BITS))
    ranged = store(leaves.withColumn("range", id_range), "ranged")
    range_counts = store(ranged.groupBy(*group_keys).count(), "range-sizes")
    range_offsets = running_totals(
        range_counts, ["tree"], ["range"], {"end": col("count")}
    )
    ranked = number_rows(ranged, group_keys, ["id", "copy"], "rank")
    position = col("end") - col("count") + col("rank") - 1
    joined = lookup(ranked, range_offsets, group_keys, row_id="copy", like=ranged)
    return joined.select(*leaves.columns, position.alias("position"))


def _with_full_proofs(manifest: Manifest, leaves: DataFrame) -> DataFrame:
    """Add proofs through the subroot up to the root. ``leaves`` must hold complete subtrees."""
    source_proofs = with_proofs(manifest.sources, manifest.shape).select(
        col("owner").alias("tree"), "proof"
    )
    leaf_proofs = with_proofs(
        [leaves, *manifest.documents[1:]], manifest.shape, beyond=source_proofs
    )
    extra_columns = (
        name for name in leaves.columns if name not in manifest.documents[0].columns
    )
    return leaf_proofs.select(
        "id.doc_id",
        "tree.source",
        col("digest").alias("leaf"),
        col("root").alias("subroot"),
        lit(manifest.root).cast("string").alias("root"),
        "proof",
        *extra_columns,
    )


def _level_path(folder: str, kind: str, height: int) -> str:
    return f"{folder}/{kind}/level-{height}"
