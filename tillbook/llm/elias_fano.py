"""A compact trie of Elias-Fano sequences with vectorised lookups.

The layout follows Pibiri and Venturini, "Efficient data structures for massive n-gram datasets"
(SIGIR 2017). Each level stores its nodes' word ids, grouped by parent, and pointers to each
parent's first child. Offsetting each group's ids by the last value of the preceding groups makes
them monotone like the pointers, so both use about two bits per value more than their gaps require.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillbook.llm.arrays import changes, lengths_to_offsets

MISSING = -1

# Lookup table of the set-bit positions in each byte value, least significant first.
_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_SELECT_IN_BYTE = np.argsort(1 - _BITS, axis=1, kind="stable").astype(np.uint8).ravel()


@dataclass(frozen=True)
class EliasFano:
    """A non-decreasing integer sequence stored as packed low bits and unary-coded high-bit gaps."""

    size: int
    low_bits: int
    lows: np.ndarray
    highs: np.ndarray
    # Cumulative counts of set and clear bits before each 64-bit word of ``highs``, then the totals.
    ones: np.ndarray
    zeros: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        size = len(values)
        max_value = int(values.max(initial=0))
        low_bits = max((max_value // max(size, 1)).bit_length() - 1, 1)
        value_bytes = values.astype("<u8").view(np.uint8).reshape(size, 8)
        lows = np.unpackbits(value_bytes, axis=1, count=low_bits, bitorder="little")
        lows = np.append(np.packbits(lows, bitorder="little"), np.zeros(8, np.uint8))
        unary = np.zeros(((max_value >> low_bits) + size) // 64 * 64 + 128, bool)
        unary[(values >> low_bits) + np.arange(size)] = True
        highs = np.packbits(unary, bitorder="little").view("<u8")
        ones, zeros = (
            lengths_to_offsets(np.bitwise_count(bits)) for bits in (highs, ~highs)
        )
        return cls(
            size, low_bits, lows, highs, ones.astype(np.uint32), zeros.astype(np.uint32)
        )

    def take(self, indices: np.ndarray) -> np.ndarray:
        return (self._select(indices, True) - indices) << self.low_bits | self._low(
            indices
        )

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        high = np.minimum(targets >> self.low_bits, int(self.zeros[-1]) - 1)
        low = targets & ((1 << self.low_bits) - 1)
        # Consecutive targets often share their high bits, so look up each run only once.
        run_starts = np.flatnonzero(changes(high))
        high, run_lengths = high.take(run_starts), np.diff(run_starts, append=len(high))
        prev_high = np.maximum(high - 1, 0)
        indices = np.where(
            high > 0, self._select(prev_high, False) - prev_high, 0
        ).repeat(run_lengths)
        ends = (self._select(high, False) - high).repeat(run_lengths)

        # Binary search on the low bits among values that share the same high bits.
        active = np.flatnonzero(indices < ends)
        starts, remaining, target_low = (
            values.take(active) for values in (indices, ends - indices, low)
        )
        while len(active):
            half = remaining >> 1
            is_below = self._low(starts + half) < target_low
            starts += (remaining - half) * is_below
            indices[active] = starts
            unresolved = np.flatnonzero(half > 0)
            active, starts, remaining, target_low = (
                v.take(unresolved) for v in (active, starts, half, target_low)
            )
        return indices, (indices < ends) & (self._low(indices) == low)

    def to_arrays(self) -> list[np.ndarray]:
        return [
            np.array([self.size, self.low_bits]),
            self.lows,
            self.highs,
            self.ones,
            self.zeros,
        ]

    @classmethod
    def from_arrays(cls, header: np.ndarray, *arrays: np.ndarray) -> "EliasFano":
        return cls(*header.tolist(), *arrays)

    def _low(self, indices: np.ndarray) -> np.ndarray:
        unaligned_words = np.ndarray(len(self.lows) - 7, "<i8", self.lows, strides=(1,))
        bit_offsets = indices * self.low_bits
        return unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7) & (
            (1 << self.low_bits) - 1
        )

    def _select(self, ranks: np.ndarray, bit: bool) -> np.ndarray:
        """Locate each rank's set or clear bit by word search, bisection and a byte lookup table."""
        cumulative_counts = self.ones if bit else self.zeros
        ranks = ranks.astype(np.uint32)
        word_index = np.searchsorted(cumulative_counts, ranks, "right") - 1
        bits = self.highs[word_index] if bit else ~self.highs[word_index]
        remaining = (ranks - cumulative_counts[word_index]).astype(np.uint8)
        bit_offsets = np.zeros(len(ranks), np.uint8)
        for width, half_dtype in ((32, np.uint32), (16, np.uint16), (8, np.uint8)):
            lower_popcount = np.bitwise_count(bits.astype(half_dtype))
            in_upper_half = (remaining >= lower_popcount).view(np.uint8)
            bits = (bits >> in_upper_half * width).astype(half_dtype)
            remaining -= in_upper_half * lower_popcount
            bit_offsets += in_upper_half * width
        return word_index * 64 + (
            bit_offsets + _SELECT_IN_BYTE[bits.astype(np.intp) * 8 + remaining]
        )


@dataclass(frozen=True)
class Level:
    """One level of a trie, with a one-byte payload per node."""

    pointers: EliasFano
    ids: EliasFano
    codes: np.ndarray

    @classmethod
    def of(cls, pointers: np.ndarray, ids: np.ndarray, codes: np.ndarray) -> "Level":
        """Build a level from ids sorted in ascending order within each parent's pointer range."""
        child_counts = np.diff(pointers)
        bases = lengths_to_offsets(ids[pointers[1:][child_counts > 0] - 1] + 1)[:-1]
        monotone_ids = ids + np.repeat(bases, child_counts[child_counts > 0])
        return cls(EliasFano.of(pointers), EliasFano.of(monotone_ids), codes)

    def find(
        self, parents: np.ndarray, counts: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Return each id's node or ``MISSING``; ``parents[i]`` covers the next ``counts[i]`` ids."""
        nodes = np.full(len(ids), MISSING)
        parent_exists = parents != MISSING
        if self.ids.size == 0 or not parent_exists.any():
            return nodes
        query_mask = np.repeat(parent_exists, counts)
        parents = parents[parent_exists]
        counts = counts[parent_exists]
        starts = self.pointers.take(parents)
        ends = self.pointers.take(parents + 1)
        bases = np.where(starts > 0, self.ids.take(np.maximum(starts - 1, 0)) + 1, 0)
        indices, is_match = self.ids.successor(
            np.repeat(bases, counts) + ids[query_mask]
        )
        nodes[query_mask] = np.where(
            is_match & (indices < np.repeat(ends, counts)), indices, MISSING
        )
        return nodes


def write_levels(levels: list[Level], sink: pa.NativeFile) -> None:
    """Write levels to an uncompressed Arrow IPC file, one row per level."""
    rows = [
        [*level.pointers.to_arrays(), *level.ids.to_arrays(), level.codes]
        for level in levels
    ]
    suffixes = ("header", "lows", "highs", "ones", "zeros")
    column_names = [
        *(f"{prefix}_{suffix}" for prefix in ("pointer", "id") for suffix in suffixes),
        "codes",
    ]
    batches = [
        pa.record_batch(
            [pa.LargeListArray.from_arrays([0, len(a)], a) for a in row], column_names
        )
        for row in rows
    ]
    with pa.ipc.new_file(sink, batches[0].schema) as writer:
        for batch in batches:
            writer.write(batch)


def read_levels(source: pa.NativeFile) -> list[Level]:
    """Read levels from an Arrow IPC file. The read is zero-copy if the file is memory-mapped."""
    levels = []
    for batch in pa.ipc.open_file(source).read_all().to_batches():
        *arrays, codes = (column.values.to_numpy() for column in batch.columns)
        pointers = EliasFano.from_arrays(*arrays[:5])
        ids = EliasFano.from_arrays(*arrays[5:])
        levels.append(Level(pointers, ids, codes))
    return levels
