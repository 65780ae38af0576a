"""Group near-duplicate documents using banded min-max hashing.

Documents with identical shingle sets are deduplicated first. The rest become candidates when they
share an LSH bucket, and every match is verified on the full sets. The connected components are the
same as if all pairs in every bucket were compared, but are found without enumerating those pairs:

1. Each document is compared with one other: the smallest id that it shares the most buckets with.
   This alone connects most groups, regardless of size.
2. Buckets that still span multiple components generate just enough candidate pairs to connect
   possible matches. In hot buckets, ``crowds`` first prunes most pairs without generating them.
3. Only buckets where such a pair failed verification generate all their remaining candidate pairs.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from tillbook.llm.arrays import iter_chunks
from tillbook.llm.bucket_pairs import filter_by_buckets, find_candidate_pairs
from tillbook.llm.columns import nest_row, store, materialises_result, unnest_row
from tillbook.llm.crowds import (
    find_dissimilar_documents,
    select_hot_bucket_representatives,
)
from tillbook.llm.signatures import (
    SIGNATURE_SCHEMA,
    SimilarityConfig,
    compute_signatures,
)
from tillbook.skew import lookup
from tillbook.skew.components import connected_components

_CHUNK_BYTES = 1 << 20
# Buckets with more members than this are treated as hot. The threshold does not affect results.
_MOST_STRANGERS = 64


@materialises_result("near-duplicates")
def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = 1 << 18,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and a ``kept`` flag for each ``doc_id``.

    A component contains all transitively matching documents and is identified by its smallest id,
    which is the one kept. Rows with a null id, a null text or no words match nothing. Rows that
    share an id are treated as copies, and each gets that id's result. Texts are compared in full,
    whatever their length, other columns are ignored, and empty input gives empty output.
    ``block_bytes`` limits the size of the sketches compared in a task and never affects the result.
    """
    docs = docs.select(col("doc_id").cast("bigint"), "text")

    def compute_batch_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            compute_signatures(chunk, similarity)
            for chunk in iter_chunks(batches, _CHUNK_BYTES)
        )

    signatures = store(
        docs.mapInArrow(compute_batch_signatures, SIGNATURE_SCHEMA), "signatures"
    )
    distinct_sets = (
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("node"))
    )
    distinct_sets = store(distinct_sets, "distinct-sets")
    deduplicated = signatures.join(
        distinct_sets.selectExpr("node AS doc_id"), "doc_id", "left_semi"
    )
    components = _find_duplicate_components(
        _find_candidate_buckets(deduplicated), signatures, docs, similarity, block_bytes
    )

    min_ids = components.groupBy("component").agg(F.min("node").alias("smallest"))
    labelled = lookup(components, min_ids, "component", row_id="node")
    set_components = distinct_sets.join(labelled, "node", "left").select(
        "digest", "node", "smallest"
    )
    shingle_counts = signatures.select("doc_id", "n_shingles", "digest")
    component_id = when(isnotnull("doc_id"), coalesce("smallest", "node", "doc_id"))
    return (
        lookup(shingle_counts, set_components, "digest", "left", row_id="doc_id")
        .select("doc_id", "n_shingles", component_id.alias("component_id"))
        .withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per near-duplicate group, with all columns. Rows with a null id are all kept."""
    kept_ids = group_near_duplicates(docs, similarity).filter("kept").select("doc_id")
    rows = nest_row(docs, "doc_id")
    deduplicated = rows.join(kept_ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return unnest_row(deduplicated.unionByName(rows.filter(isnull("doc_id"))))


@materialises_result("members")
def _find_candidate_buckets(signatures: DataFrame) -> DataFrame:
    """Return each ``doc_id`` in a shared ``bucket``, with its ``size`` and ``leader`` (min id)."""
    banded = store(
        signatures.select("doc_id", explode("buckets").alias("bucket")), "bands"
    )
    leaders = (
        banded.groupBy("bucket")
        .agg(F.min("doc_id").alias("leader"), count("*").alias("size"))
        .filter("size > 1")
    )
    return lookup(banded, store(leaders, "leaders"), "bucket", row_id="doc_id")


def _find_duplicate_components(
    members: DataFrame,
    signatures: DataFrame,
    docs: DataFrame,
    similarity: SimilarityConfig,
    block_bytes: int,
) -> DataFrame:
    """Return ``node`` and ``component`` for each document that has a verified match."""
    texts = docs.join(members.select("doc_id").distinct(), "doc_id", "left_semi")
    texts = store(texts.dropna().dropDuplicates(["doc_id"]), "candidate-texts")
    sketches = signatures.select("doc_id", "n_shingles", "sketch")

    checked_pairs = _confirm(
        store(_likeliest_pairs(members), "pairs"), texts, similarity
    )
    components = connected_components(checked_pairs.filter("linked"))
    # Components only ever merge, so a document marked dissimilar now stays dissimilar.
    representatives = store(
        select_hot_bucket_representatives(
            _with_components(members, components), _MOST_STRANGERS
        ),
        "crowds",
    )
    dissimilar_docs = store(
        find_dissimilar_documents(representatives.join(texts, "doc_id"), similarity),
        "aloof",
    )
    for spanning in (True, False):
        grouped = _with_comparison_groups(
            _with_components(members, components), dissimilar_docs
        )
        unresolved = store(
            _filter_unresolved_buckets(grouped).join(sketches, "doc_id"), "unsettled"
        )
        candidates = find_candidate_pairs(
            unresolved, similarity.threshold_percent, block_bytes, spanning
        )
        candidates = store(candidates, "proposed-pairs")
        if candidates.isEmpty():
            break
        new_pairs = (
            candidates.select("a", "b")
            .distinct()
            .join(checked_pairs, ["a", "b"], "left_anti")
        )
        match_results = _confirm(store(new_pairs, "pairs"), texts, similarity)
        checked_pairs = checked_pairs.unionByName(match_results)
        if not match_results.filter("linked").isEmpty():
            components = connected_components(checked_pairs.filter("linked"))
        if spanning:
            failed_pairs = candidates.join(
                checked_pairs.filter("NOT linked"), ["a", "b"], "left_semi"
            )
            recheck_buckets = store(
                failed_pairs.select("bucket").distinct(), "doubtful-buckets"
            )
            if recheck_buckets.isEmpty():
                break
            bucket_sizes = members.select("bucket", "size").distinct()
            members = store(
                filter_by_buckets(
                    members, bucket_sizes.join(recheck_buckets, "bucket")
                ),
                "members",
            )
    return components


def _likeliest_pairs(members: DataFrame) -> DataFrame:
    """Pair each document with its most frequent bucket leader.

    At least two shared buckets are required, since one is usually a chance collision.
    """
    return (
        members.filter("leader < doc_id")
        .groupBy("doc_id", "leader")
        .count()
        .filter("count > 1")
        .groupBy(col("doc_id").alias("b"))
        .agg(min_by("leader", struct(-col("count"), "leader")).alias("a"))
    )


def _with_components(members: DataFrame, components: DataFrame) -> DataFrame:
    doc_components = components.withColumnRenamed("node", "doc_id")
    return members.join(doc_components, "doc_id", "left").select(
        "bucket", "size", "doc_id", coalesce("component", "doc_id").alias("component")
    )


def _with_comparison_groups(
    members: DataFrame, dissimilar_docs: DataFrame
) -> DataFrame:
    """Add a comparison group, ``side``: the component, or null for all dissimilar documents.

    Members of the same group do not need to be compared with each other.
    """
    flagged = members.join(
        dissimilar_docs.withColumn("aloof", lit(True)), "doc_id", "left"
    )
    return flagged.withColumn("side", when(isnull("aloof"), col("component"))).drop(
        "aloof"
    )


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span more than one comparison group."""
    partly_dissimilar = count("side").between(1, count("*") - 1)
    spans_groups = (partly_dissimilar | (F.min("side") < F.max("side"))).alias("spread")
    return filter_by_buckets(
        members, members.groupBy("bucket", "size").agg(spans_groups).filter("spread")
    )


def _confirm(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify pairs on their full shingle sets, returning ``a``, ``b`` and a ``linked`` flag."""

    @arrow_udf("boolean")
    def is_match(left: pa.Array, right: pa.Array) -> pa.Array:
        shingle_sets = (
            (similarity.shingles(text.as_py()) for text in side)
            for side in (left, right)
        )
        return pa.array(map(similarity.links, *shingle_sets), pa.bool_())

    joined = pairs
    for join_key, other_key in (("b", "a"), ("a", "b")):
        keyed_texts = texts.selectExpr(
            f"doc_id AS {join_key}", f"binary(text) AS text_{join_key}"
        )
        joined = lookup(joined, keyed_texts, join_key, row_id=other_key, like=pairs)
    return store(
        joined.select("a", "b", is_match("text_a", "text_b").alias("linked")),
        "verdicts",
    )
