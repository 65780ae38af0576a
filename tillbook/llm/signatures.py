"""Min-max hash signatures and parity sketches over word shingles.

Min-max hashing (Ji, Li, Yan, Tian and Zhang, ICDM 2013) keeps both the minimum and the maximum
under each permutation. Each matches between two sets with probability equal to their Jaccard
similarity, so the same signature length needs half as many permutations. The two are also slightly
negatively correlated, which lowers the variance.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from tillbook.llm.arrays import (
    binary_array,
    changes,
    dictionary_encode_words,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    splitmix64_mix,
    segment_sums,
)

SIGNATURE_SCHEMA = "doc_id bigint, n_shingles bigint, digest binary, buckets array<bigint>, sketch binary"
_SKETCH_BITS_PER_SHINGLE = 4
_MIN_SKETCH_BITS = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the default bands, the probability that a pair shares no bucket is 5e-6 at exactly the
    threshold and 6e-9 at 85% similarity.
    """

    shingle_words: int = 5
    threshold_percent: int = 80
    band_rows: int = 6
    # Half of the bands hold minima and half maxima, so that a band's rows are independent.
    band_pairs: int = 20
    seed: int = 1

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the exact shingle set. Fewer than ``shingle_words`` words form one shingle."""
        words = text.lower().split()
        return set(
            zip(
                *(words[shift:] for shift in range(min(self.shingle_words, len(words))))
            )
        )

    def links(self, left: set, right: set) -> bool:
        intersection_size = len(left & right)
        union_size = len(left) + len(right) - intersection_size
        return (
            union_size > 0
            and 100 * intersection_size >= self.threshold_percent * union_size
        )


def compute_signatures(
    docs: pa.RecordBatch, config: SimilarityConfig
) -> pa.RecordBatch:
    """Compute one ``SIGNATURE_SCHEMA`` row per document. Texts with no words get no buckets."""
    hashes, offsets = shingle_hashes(docs["text"], config.shingle_words)
    shingle_counts = np.diff(offsets)
    digest_halves = [
        segment_sums(values, offsets, np.uint64)
        for values in (hashes, splitmix64_mix(hashes))
    ]
    buckets = _band_hashes(
        min_max_values(hashes, offsets[:-1][shingle_counts > 0], config), config
    )
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "n_shingles": shingle_counts,
            "digest": binary_array(
                np.stack(digest_halves, axis=1), 16 * np.arange(len(offsets))
            ),
            "buckets": list_array(
                buckets.ravel(),
                lengths_to_offsets((shingle_counts > 0) * buckets.shape[1]),
            ),
            "sketch": _parity_sketches(hashes, shingle_counts),
        }
    )


def shingle_hashes(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes as a flat array with per-text offsets."""
    vocabulary, word_ids, offsets = dictionary_encode_words(texts)
    vocabulary_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary_bytes), np.uint64, len(vocabulary)
    )[word_ids]

    # Zero-pad each text so that shingles never cross texts and short texts still fill one shingle.
    word_counts = np.diff(offsets)
    starts = offsets[:-1] + np.arange(len(word_counts)) * shingle_size
    padded = np.zeros(
        len(word_hashes) + (len(word_counts) + 1) * shingle_size, np.uint64
    )
    padded[concat_ranges(starts, word_counts)] = word_hashes
    window_hashes = padded[:-shingle_size]
    for shift in range(1, shingle_size):
        window_hashes = (
            splitmix64_mix(window_hashes) + padded[shift : shift - shingle_size]
        )
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_size + 1, 1), 0
    )
    hashes = splitmix64_mix(window_hashes[concat_ranges(starts, shingle_counts)])
    offsets = lengths_to_offsets(shingle_counts)

    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = changes(hashes)
    is_first[offsets[:-1][shingle_counts > 0]] = True
    return hashes[is_first], lengths_to_offsets(segment_sums(is_first, offsets))


def min_max_values(
    hashes: np.ndarray, starts: np.ndarray, config: SimilarityConfig
) -> np.ndarray:
    """Return a signature column (all minima, then all maxima) for the set at each of ``starts``."""
    n_permutations = config.band_rows * config.band_pairs
    seeds = np.arange(n_permutations, dtype=np.uint64) + (config.seed << 32)
    # Multiplying by an odd number permutes the 32-bit values.
    multipliers = splitmix64_mix(seeds).astype(np.uint32) | 1
    values = hashes.astype(np.uint32)
    permuted = np.empty_like(values)
    signatures = np.empty((2, n_permutations, len(starts)), np.uint32)
    for index, multiplier in enumerate(multipliers):
        np.multiply(values, multiplier, out=permuted)
        signatures[0, index] = np.minimum.reduceat(permuted, starts)
        signatures[1, index] = np.maximum.reduceat(permuted, starts)
    return signatures.reshape(2 * n_permutations, len(starts))


def _band_hashes(signatures: np.ndarray, config: SimilarityConfig) -> np.ndarray:
    n_bands = 2 * config.band_pairs
    hashes = np.arange(1, n_bands + 1, dtype=np.uint64)[:, None]
    for row in range(config.band_rows):
        hashes = splitmix64_mix(hashes) + signatures[row :: config.band_rows]
    return hashes.T.astype(np.int64)


def _parity_sketches(hashes: np.ndarray, shingle_counts: np.ndarray) -> pa.Array:
    """Build a bitmap per set in which each bit is the parity of the shingles that hash to it.

    Bitmap widths are powers of two. Shared shingles cancel out, so the Hamming distance between two
    sketches is at most the size of the symmetric difference of their sets.
    """
    required_bits = np.maximum(
        shingle_counts * _SKETCH_BITS_PER_SHINGLE, _MIN_SKETCH_BITS
    )
    widths = 1 << np.ceil(np.log2(required_bits)).astype(np.int64)
    offsets = lengths_to_offsets(widths)
    bits = np.zeros(offsets[-1], np.uint8)
    bit_indices = (hashes >> 32).astype(np.int64) & np.repeat(
        widths - 1, shingle_counts
    )
    np.bitwise_xor.at(
        bits, bit_indices + np.repeat(offsets[:-1], shingle_counts), np.uint8(1)
    )
    return binary_array(np.packbits(bits), offsets // 8)
