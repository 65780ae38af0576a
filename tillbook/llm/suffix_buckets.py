"""Assign text suffixes to q-gram buckets and sort each bucket by pointer refinement.

A window is a suffix truncated to a fixed length. Identical windows contain the same q-grams, so
bucketing by the q-gram with the lowest hash (the minimizer) groups them together. Adjacent windows
usually share a minimizer, so they are shuffled as one short text segment instead of one row each.
"""

from typing import NamedTuple

import numpy as np

from tillbook.llm.arrays import changes, concat_ranges, splitmix64_mix

# Periodic text maps to a single bucket. Capping the run length splits it into identical segments.
_MAX_RUN_LENGTH = 256
_FIRST_GRAM = 5


class Runs(NamedTuple):
    """Runs of adjacent windows that share a bucket, stored as one array per field."""

    buckets: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    # Whether the minimizer recurs within the run, as it must if the run contains duplicate windows.
    periodic: np.ndarray


def bucket_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int, gram_size: int
) -> Runs:
    """Group the windows of each text into runs that share a minimizer.

    ``offsets`` marks the text boundaries. Run starts are relative to their own text.
    """
    if len(data) < window_size:
        return Runs(*[np.zeros(0, np.int64)] * 4, np.zeros(0, bool))
    minimizers = hashes = _gram_hashes(data, gram_size)
    grams_covered = 1
    while step := min(grams_covered, window_size - gram_size + 1 - grams_covered):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        grams_covered += step

    is_run_start = changes(minimizers)
    is_run_start[offsets[offsets < len(is_run_start)]] = True
    starts = np.flatnonzero(is_run_start)
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(minimizers)),
        offsets[text_indices + 1] - window_size + 1,
    )
    is_periodic = np.logical_or.reduceat(
        (hashes[window_size - gram_size :] == minimizers) & ~is_run_start, starts
    )

    split_counts = -(-np.maximum(ends - starts, 0) // _MAX_RUN_LENGTH)
    text_indices, ends, is_periodic = (
        np.repeat(field, split_counts) for field in (text_indices, ends, is_periodic)
    )
    starts = (
        np.repeat(starts, split_counts)
        + concat_ranges(0, split_counts) * _MAX_RUN_LENGTH
    )
    window_counts = np.minimum(ends - starts, _MAX_RUN_LENGTH)
    return Runs(
        minimizers[starts].view(np.int64),
        text_indices,
        starts - offsets[text_indices],
        window_counts,
        is_periodic,
    )


def bucket_pointers(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start index of each suffix's bucket in the suffix array sorted to ``depth`` bytes.

    Uses bucket-pointer refinement (Schürmann and Stoye, 2007). Suffixes are first bucketed by their
    leading bytes. Those sharing a prefix of ``prefix_length`` bytes are then sorted by the pointers
    of the suffixes at a later offset and assigned new pointers. Each pass reuses the previous
    pointers, doubling ``prefix_length``. Singleton buckets need no further refinement. Bytes past
    the end are treated as zero.
    """
    prefix_length = min(_FIRST_GRAM, depth)
    padded = np.concatenate([data, np.zeros(depth, np.uint8)])
    pointers = np.zeros(len(padded), np.int64)
    suffixes = np.arange(len(padded))
    keys = _grams(padded, prefix_length).astype(np.int64)
    while (
        len(suffixes := _refine_buckets(pointers, suffixes, keys))
        and prefix_length < depth
    ):
        offset = min(prefix_length, depth - prefix_length)
        keys = pointers[suffixes] * len(padded) + pointers.take(
            suffixes + offset, mode="clip"
        )
        prefix_length += offset
    return pointers[: len(data)]


def first_occurrence_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start within that text and length of each first-occurrence run."""
    window_counts = np.maximum(np.diff(offsets) - window_size + 1, 0)
    positions = concat_ranges(offsets[:-1], window_counts)
    buckets = bucket_pointers(data, window_size)[positions]
    first_positions = np.full(len(data) + window_size, len(data))
    np.minimum.at(first_positions, buckets, positions)
    is_first = first_positions[buckets] == positions
    positions = positions[is_first]
    text_indices = np.repeat(np.arange(len(window_counts)), window_counts)[is_first]
    run_starts = np.flatnonzero(
        changes(positions - np.arange(len(positions))) | changes(text_indices)
    )
    return (
        text_indices[run_starts],
        positions[run_starts] - offsets[text_indices[run_starts]],
        np.diff(run_starts, append=len(positions)),
    )


def _refine_buckets(
    pointers: np.ndarray, suffixes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Split buckets by ``keys`` and return the suffixes that still share a bucket.

    ``suffixes`` must cover whole buckets, and ``keys`` must preserve the bucket order.
    """
    index_bits = len(pointers).bit_length()
    if int(keys.max()).bit_length() + index_bits < 64:
        # Sorting packed values is several times faster than argsort.
        packed = np.sort(keys << index_bits | suffixes)
        keys = packed >> index_bits
        suffixes = packed & ((1 << index_bits) - 1)
    else:
        order = np.argsort(keys)
        keys, suffixes = keys[order], suffixes[order]
    ranks = np.arange(len(keys))
    old_pointers = pointers[suffixes]
    is_bucket_start = changes(keys)
    deltas = np.maximum.accumulate(ranks * is_bucket_start) - np.maximum.accumulate(
        ranks * changes(old_pointers)
    )
    pointers[suffixes] = old_pointers + deltas
    return suffixes[~(is_bucket_start & np.append(is_bucket_start[1:], True))]


def _grams(data: np.ndarray, gram_size: int) -> np.ndarray:
    """Pack the ``gram_size`` bytes (at most eight) starting at each position into an integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64) >> 8 * (
        8 - gram_size
    )


def _gram_hashes(data: np.ndarray, gram_size: int) -> np.ndarray:
    bytes_covered = min(gram_size, 8)
    hashes = _grams(data, bytes_covered)[: len(data) - bytes_covered + 1]
    while step := min(bytes_covered, gram_size - bytes_covered):
        hashes = splitmix64_mix(hashes[:-step]) + hashes[step:]
        bytes_covered += step
    return splitmix64_mix(hashes)
