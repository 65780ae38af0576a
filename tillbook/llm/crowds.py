"""Prune candidate pairs in hot buckets whose documents are only moderately similar.

Pages generated from one template share buckets without being near duplicates. Their rarest shingles
distinguish them, so this module applies a prefix filter (Xiao, Wang, Lin and Yu, WWW 2008) using
only the shingles exclusive to one component across the hot buckets. At threshold ``t``, two sets
cannot match if the fraction of exclusive shingles in each exceeds ``(1 - t) / (1 + t)``.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, explode, inline, when

from tillbook.llm.arrays import changes, iter_chunks
from tillbook.llm.signatures import SimilarityConfig, shingle_hashes

_CHUNK_BYTES = 2 << 20
_POSTING_TYPE = "struct<component: bigint, doc_id: bigint, size: bigint>"


def select_hot_bucket_representatives(
    members: DataFrame, max_bucket_size: int
) -> DataFrame:
    """Select the min and max ``doc_id`` per ``component`` in buckets over ``max_bucket_size``.

    Only these representatives are checked, so even a huge group of near duplicates adds just two
    documents. Other members are still compared with every document in their buckets.
    """
    min_max_ids = array_distinct(array(F.min("doc_id"), F.max("doc_id"))).alias("ends")
    components = (
        members.filter(col("size") > max_bucket_size)
        .groupBy("component")
        .agg(min_max_ids)
    )
    return components.select(explode("ends").alias("doc_id"), "component")


def find_dissimilar_documents(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ids of documents with enough exclusive shingles to rule out a match.

    ``docs`` has ``doc_id``, ``component`` and ``text``. No two returned documents from different
    components are near duplicates.
    """

    def emit_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_shingle_postings(chunk, similarity)
            for chunk in iter_chunks(batches, _CHUNK_BYTES)
        )

    # Count a shingle only for its first and last document, to avoid collecting full posting lists.
    first = F.min("first")
    last = F.max("last")
    threshold_percent = similarity.threshold_percent
    is_exclusive = first["component"] == last["component"]
    postings = when(is_exclusive, array_distinct(array(first, last)))
    return (
        docs.mapInArrow(
            emit_postings,
            f"shingle bigint, first {_POSTING_TYPE}, last {_POSTING_TYPE}",
        )
        .groupBy("shingle")
        .agg(postings.alias("holders"))
        .select(inline("holders"))
        .groupBy("doc_id", "size")
        .count()
        .filter(
            col("count") * (100 + threshold_percent)
            > col("size") * (100 - threshold_percent)
        )
        .select("doc_id")
    )


def _build_shingle_postings(
    chunk: pa.RecordBatch, similarity: SimilarityConfig
) -> pa.RecordBatch:
    """Return each distinct shingle with its ``first`` and ``last`` posting by component and id."""
    chunk = chunk.sort_by([("component", "ascending"), ("doc_id", "ascending")])
    hashes, offsets = shingle_hashes(chunk["text"], similarity.shingle_words)
    sizes = np.diff(offsets)
    order = np.argsort(hashes, stable=True)
    row_indices = np.repeat(np.arange(len(sizes)), sizes)[order]
    docs = chunk.select(["component", "doc_id"]).append_column("size", pa.array(sizes))
    is_first = changes(hashes[order])
    first, last = (
        docs.to_struct_array().take(row_indices[mask])
        for mask in (is_first, np.roll(is_first, -1))
    )
    shingles = hashes[order[is_first]].view(np.int64)
    return pa.record_batch({"shingle": shingles, "first": first, "last": last})
