"""Inner-product search over randomly rotated one-bit codes.

The method follows RaBitQ (Gao and Long, SIGMOD 2024). A vector's residual from its block's centroid
is randomly rotated, and only the signs are kept, packed into words. Queries are quantised the same
way. The Hamming distance between two codes, corrected by a scalar from each side, gives an estimate
of the inner product and an error bound. Exact products are computed only for vectors whose upper
bound reaches the current k-th best score.

The index is scanned in place and never shuffled. Queries are broadcast in batches of bounded size.
Each batch scans the blocks in progressively larger waves, and each wave returns only results that
improve on the earlier ones. Ties are broken by the smaller id, so only the first few duplicates of
a vector in a block can reach the top k, and only those are searched.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    conv,
    desc,
    exists,
    forall,
    length,
    pmod,
    xxhash64,
)

from tillbook.llm.arrays import concat_ranges
from tillbook.llm.columns import shuffle_files_dropped, store, materialises_result
from tillbook.session import get_shuffle_partitions
from tillbook.skew import first_rows
from tillbook.sources.scratch import scratch_folder

_INDEX_ARRAYS = (
    "ids",
    "vectors",
    "centre",
    "words",
    "lengths",
    "cosines",
    "earlier_copies",
)
_INDEX_SCHEMA = "dimension int, block bigint, " + ", ".join(
    f"{a} binary" for a in _INDEX_ARRAYS
)
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"

# The number of estimates a task holds in memory, and the number of values that fit the CPU cache.
_WORKING_VALUES = 1 << 19
_CACHED_VALUES = 1 << 16
# The factor by which the total number of searched blocks grows with each wave.
_WAVE_GROWTH = 8


class QuantisedVectors(NamedTuple):
    """Binary-quantised vectors: one row per code word, and two scalars per vector."""

    words: np.ndarray
    lengths: np.ndarray
    # The cosine similarity between each vector and its code.
    cosines: np.ndarray


@dataclass(frozen=True)
class QuantisationConfig:
    """Settings for quantising and searching vectors."""

    # Shorter vectors are padded to this many dimensions. The error decreases with its square root.
    min_bits: int = 512
    # Error bound in standard deviations. A true neighbour is missed only if its error exceeds this.
    confidence: float = 2.25
    # The total number of vector components per index block, and per broadcast query batch.
    block_values: int = 1 << 19
    batch_values: int = 1 << 22
    seed: int = 1

    def encode(self, vectors: np.ndarray) -> QuantisedVectors:
        """Quantise rows by rotating them into one dimension per code bit and keeping the signs."""
        bits = -(-max(vectors.shape[1], self.min_bits) // 64) * 64
        gaussian = np.random.RandomState(self.seed).standard_normal(
            (bits, vectors.shape[1])
        )
        rotation = np.linalg.qr(gaussian)[0].T
        norms = np.linalg.norm(vectors, axis=1)
        words = np.empty((len(vectors), bits // 64), np.uint64)
        sums = np.empty(len(vectors))
        for chunk in _parts(len(vectors), _WORKING_VALUES // bits):
            rotated = vectors[chunk] @ rotation
            words[chunk] = np.packbits(rotated > 0, axis=1).view(np.uint64)
            sums[chunk] = np.abs(rotated).sum(axis=1) / math.sqrt(bits)
        # A vector equal to the centroid has a zero residual, so its cosine is undefined.
        cosines = np.divide(sums, norms, out=np.ones_like(sums), where=norms > 0)
        return QuantisedVectors(words.T.copy(), norms, cosines)


@dataclass(frozen=True)
class VectorIndex:
    """A persisted index with one row per block: its codes and original vectors for reranking."""

    rows: DataFrame
    blocks: int
    codes: QuantisationConfig


def build_index(
    vectors: DataFrame, codes: QuantisationConfig = QuantisationConfig()
) -> VectorIndex:
    """Build an index from rows of ``vec_id`` and ``embedding``.

    A row is skipped if its id is null, or its vector is null, empty, zero, or has a null or
    non-finite component. Rows are deduplicated by id, keeping the vector that sorts first.
    Other columns are ignored, and empty input gives an empty index.
    """

    def encode_block(block: pa.Table) -> pa.Table:
        ids, embeddings = _to_matrix(block)
        centroid = embeddings.mean(axis=0)
        quantised = codes.encode(embeddings - centroid)
        arrays = (
            ids,
            embeddings,
            centroid,
            *quantised,
            _count_prior_duplicates(embeddings),
        )
        packed = {name: [array.tobytes()] for name, array in zip(_INDEX_ARRAYS, arrays)}
        return pa.table(
            {"dimension": block["dimension"][:1], "block": block["block"][:1]} | packed
        )

    spark, (blocked, num_blocks) = vectors.sparkSession, _assign_blocks(
        vectors, codes.block_values
    )
    # Blocks are small relative to their search cost, so their files must not be coalesced by size.
    blocked = blocked.repartition(
        max(get_shuffle_partitions(spark), num_blocks), "block"
    )
    rows = blocked.groupBy("dimension", "block").applyInArrow(
        encode_block, _INDEX_SCHEMA
    )
    # Partition the output by wave so that even a small wave is spread evenly across tasks.
    rows = rows.withColumn("wave", length(conv("block", 10, _WAVE_GROWTH)))
    path = f"{scratch_folder(spark, 'vector-index')}/rows"
    with shuffle_files_dropped(spark):
        rows.write.partitionBy("wave").parquet(path)
    return VectorIndex(spark.read.schema(rows.schema).parquet(path), num_blocks, codes)


def search(
    index: VectorIndex, queries: DataFrame, k: int, skip_own_id: bool = True
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Queries follow the same schema and rules as the input of ``build_index``, and are compared only
    with vectors of the same dimension. Scores are exact, in double precision, and ties are broken
    by the smaller id. The result is empty if there are no queries or no vectors.
    """
    batched_queries, num_batches = _assign_blocks(queries, index.codes.batch_values)
    batched_queries = store(batched_queries, "queries")
    batch_results = (
        _search_batch(
            batched_queries.filter(col("block") == batch), index, k, skip_own_id
        )
        for batch in range(num_batches)
    )
    ranked = reduce(DataFrame.unionByName, batch_results)
    return ranked.select("query_id", col("position").alias("rank"), "vec_id", "score")


@materialises_result("neighbours")
def _search_batch(
    asked: DataFrame, index: VectorIndex, k: int, skip_own_id: bool
) -> DataFrame:
    spark = asked.sparkSession
    codes = index.codes
    wave = 0
    top_k = spark.createDataFrame([], f"{_RESULT_SCHEMA}, position int").limit(0)
    while wave == 0 or _WAVE_GROWTH**wave < index.blocks:
        thresholds = top_k.filter(col("position") == k).selectExpr(
            "query_id AS vec_id", "score"
        )
        broadcast_queries = spark.sparkContext.broadcast(
            asked.join(thresholds, "vec_id", "left").toArrow()
        )

        def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _scan_index(batches, broadcast_queries.value, codes, k, skip_own_id)

        wave += 1
        wave_results = index.rows.filter(col("wave") == wave).mapInArrow(
            scan, _RESULT_SCHEMA
        )
        candidates = top_k.drop("position").unionByName(wave_results)
        top_k = store(
            first_rows(candidates, ["query_id"], [desc("score"), "vec_id"], k), "best"
        )
        broadcast_queries.destroy()
    return top_k


class _QueryBatch:
    """Queries of the same dimension, each with a minimum score threshold (NaN if not yet known)."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        thresholds: np.ndarray,
        codes: QuantisationConfig,
    ):
        self.ids = ids
        self.vectors = vectors
        self.floors = thresholds
        self.coded = codes.encode(vectors)


def _scan_index(
    batches: Iterable[pa.RecordBatch],
    asked: pa.Table,
    codes: QuantisationConfig,
    k: int,
    skip_own_id: bool,
) -> Iterator[pa.RecordBatch]:
    @cache
    def get_queries(dimension: int) -> _QueryBatch | None:
        rows = asked.filter(pc.field("dimension") == dimension).sort_by("vec_id")
        return (
            _QueryBatch(*_to_matrix(rows), rows["score"].to_numpy(), codes)
            if len(rows)
            else None
        )

    for batch in batches:
        for row, dimension in enumerate(batch["dimension"].to_pylist()):
            if queries := get_queries(dimension):
                block = _IndexBlock(batch.slice(row, 1), codes, k + skip_own_id)
                neighbours = block.nearest(queries, k, skip_own_id)
                yield pa.record_batch(neighbours, ["query_id", "vec_id", "score"])


class _IndexBlock:
    """A deserialised index block that keeps at most ``max_copies`` of any vector."""

    def __init__(self, row: pa.RecordBatch, codes: QuantisationConfig, max_copies: int):
        def read_array(name: str, dtype: type = np.float64) -> np.ndarray:
            return np.frombuffer(row[name][0].as_buffer(), dtype)

        is_eligible = read_array("earlier_copies", np.int32) < max_copies
        self._ids = read_array("ids", np.int64)[is_eligible]
        self._centre = read_array("centre")
        self._vectors = read_array("vectors").reshape(len(is_eligible), -1)[is_eligible]
        words = (
            read_array("words", np.uint64)
            .reshape(-1, len(is_eligible))
            .compress(is_eligible, axis=1)
        )
        self._coded = QuantisedVectors(
            words,
            read_array("lengths")[is_eligible],
            read_array("cosines")[is_eligible],
        )
        self._confidence = codes.confidence

    def nearest(
        self, queries: _QueryBatch, k: int, skip_own_id: bool
    ) -> list[np.ndarray]:
        """Return query id, vector id and exact score for each query's top ``k`` matches.

        Only matches that reach the query's score threshold are included.
        """
        chunks = _parts(len(queries.ids), _WORKING_VALUES // len(self._ids))
        results = (self._nearest(queries, chunk, k, skip_own_id) for chunk in chunks)
        return [np.concatenate(column) for column in zip(*results)]

    def _nearest(
        self, queries: _QueryBatch, chunk: slice, k: int, skip_own_id: bool
    ) -> tuple:
        ids = queries.ids[chunk]
        vectors = queries.vectors[chunk]
        thresholds = queries.floors[chunk]
        quantised = QuantisedVectors(*(values[..., chunk] for values in queries.coded))
        max_norm = self._coded.lengths.max() or 1.0
        upper_bounds = self._ceilings(quantised, max_norm)
        if np.isnan(thresholds).any():
            thresholds = np.fmax(
                thresholds, self._first_floors(vectors, upper_bounds, k + skip_own_id)
            )

        # The tolerance is needed for vectors equal to the centroid, which have no error margin.
        tolerance = 1e-12 * np.linalg.norm(self._centre)
        cutoffs = (
            (thresholds - vectors @ self._centre) / quantised.lengths - tolerance
        ) / max_norm
        # The codes estimate an angle, not its sine. These cutoffs hold for any norm up to max_norm.
        angles = np.where(
            cutoffs > 0, np.arcsin(np.clip(cutoffs, 0, 1)), cutoffs * math.pi / 2
        )
        cutoffs = np.maximum(angles, -4).astype(np.float32)
        query_idx, vector_idx = divmod(
            np.flatnonzero(upper_bounds >= cutoffs[:, None]), len(self._ids)
        )
        scores = self._exact(vectors, query_idx, vector_idx)
        mask = (scores >= thresholds[query_idx]) & ~(
            skip_own_id & (ids[query_idx] == self._ids[vector_idx])
        )
        query_idx = query_idx[mask]
        vector_idx = vector_idx[mask]
        scores = scores[mask]
        # Ids are ascending within the block, so a stable sort breaks ties by the smaller id.
        order = np.lexsort((-scores, query_idx))
        order = order[concat_ranges(0, np.bincount(query_idx)) < k]
        return ids[query_idx[order]], self._ids[vector_idx[order]], scores[order]

    def _ceilings(self, queries: QuantisedVectors, scale: float) -> np.ndarray:
        """Return upper bounds on each unit query times each residual, divided by ``scale``."""
        bits = 64 * len(queries.words)
        bounds = np.float32(bits / 2) - _hamming_distances(
            queries.words, self._coded.words
        )
        bounds *= (2 / bits / queries.cosines).astype(np.float32)[:, None]
        # The error grows as either code approximates its vector less closely.
        min_cosine_products = queries.cosines * self._coded.cosines.min()
        errors = (
            np.sqrt(np.maximum(1 - min_cosine_products**2, 0) / (bits - 1))
            / queries.cosines
        )
        bounds += (self._confidence * errors).astype(np.float32)[:, None]
        bounds *= (self._coded.lengths / self._coded.cosines / scale).astype(np.float32)
        return bounds

    def _first_floors(
        self, queries: np.ndarray, upper_bounds: np.ndarray, num_results: int
    ) -> np.ndarray:
        """Return initial score thresholds that ``num_results`` of the top candidates reach.

        Sets those candidates' ``upper_bounds`` to infinity in place, so they are never pruned.
        """
        num_candidates = min(3 * num_results, len(self._ids))
        vector_idx = np.argpartition(upper_bounds, -num_candidates, axis=1)[
            :, -num_candidates:
        ].ravel()
        query_idx = np.repeat(np.arange(len(queries)), num_candidates)
        upper_bounds[query_idx, vector_idx] = np.inf
        scores = self._exact(queries, query_idx, vector_idx).reshape(-1, num_candidates)
        return np.sort(scores, axis=1)[:, -min(num_results, num_candidates)]

    def _exact(
        self, queries: np.ndarray, query_idx: np.ndarray, vector_idx: np.ndarray
    ) -> np.ndarray:
        """Compute exact inner products row by row, so equal vectors always get equal scores."""
        scores = np.empty(len(vector_idx))
        for chunk in _parts(len(vector_idx), _CACHED_VALUES // queries.shape[1]):
            pairs = (
                queries.take(query_idx[chunk], axis=0),
                self._vectors.take(vector_idx[chunk], axis=0),
            )
            scores[chunk] = np.einsum("ij,ij->i", *pairs)
        return scores


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise Hamming distances between the codes in ``left`` and ``right``."""
    distances = np.zeros(
        (left.shape[1], right.shape[1]), np.min_scalar_type(64 * len(left))
    )
    for chunk in _parts(len(distances), _CACHED_VALUES // right.shape[1]):
        for left_words, right_words in zip(left, right):
            distances[chunk] += np.bitwise_count(left_words[chunk, None] ^ right_words)
    return distances


def _parts(count: int, size: int) -> Iterator[slice]:
    return (
        slice(start, start + max(size, 1)) for start in range(0, count, max(size, 1))
    )


def _assign_blocks(vectors: DataFrame, block_values: int) -> tuple[DataFrame, int]:
    """Return the valid vectors with their ``dimension`` and ``block``, and the number of blocks."""
    vector = col("embedding")
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    valid_vectors = (
        vectors.select(col("vec_id").cast("bigint"), vector.cast("array<double>"))
        .filter(
            col("vec_id").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
        )
        .groupBy("vec_id")
        .agg(F.min(vector).alias("embedding"))
        .withColumn("dimension", F.size(vector))
    )
    total_values = vectors.agg(F.sum(array_size(vector))).first()[0]
    num_blocks = math.ceil((total_values or 1) / block_values)
    return (
        valid_vectors.withColumn("block", pmod(xxhash64("vec_id"), num_blocks)),
        num_blocks,
    )


def _to_matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids in ascending order and a matrix with their vectors as rows."""
    rows = rows.sort_by("vec_id")
    values = rows["embedding"].combine_chunks().flatten().to_numpy()
    return rows["vec_id"].to_numpy(), values.reshape(rows.num_rows, -1)


def _count_prior_duplicates(vectors: np.ndarray) -> np.ndarray:
    """Count the identical rows that precede each row."""
    row_bytes = vectors.view(f"V{vectors[0].nbytes}").ravel()
    _, group_ids, group_sizes = np.unique(
        row_bytes, return_inverse=True, return_counts=True
    )
    prior_counts = np.empty(len(vectors), np.int32)
    prior_counts[np.argsort(group_ids, kind="stable")] = concat_ranges(0, group_sizes)
    return prior_counts
