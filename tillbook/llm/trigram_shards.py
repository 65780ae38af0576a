"""Trigram model shards: n-gram partitioning, storage and lookup.

An n-gram ``u v w`` is encoded as a key of two integers, its context ``v u`` and its word ``w``, so
an array of n keys has shape (2, n). Keys sort by ``v``, then ``u``, then ``w``, matching the three
levels of a shard's trie. Bigrams use ``NO_WORD`` for ``u``. The second level stores each context's
back-off weight and the third each n-gram's discounted probability, both quantised to one byte.
"""

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem

from tillbook.llm.arrays import changes, lengths_to_offsets, iter_runs, splitmix64_mix
from tillbook.llm.elias_fano import MISSING, Level, read_levels, write_levels

NO_WORD, BEGIN, END, UNSEEN, FIRST_WORD = range(5)
ID_BITS = 31
ID_MASK = (1 << ID_BITS) - 1

# A probability p is quantised as _CODE_SCALE * sqrt(-log2(p)). Resolution is finest for large
# probabilities, which carry most of the mass, and the range extends down to 2 ** -50.
_CODE_SCALE = 36
_PROBABILITIES = 2.0 ** -((np.arange(256) / _CODE_SCALE) ** 2)
_MERGE_KEYS = 1 << 20
_LONG_RUN = 100
_LOOKUP_KEYS = 1 << 16


def trigram_keys(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build a trigram key for each word and end-of-text marker. ``offsets`` delimits the texts."""
    markers = np.tile([END, BEGIN, BEGIN], len(offsets))
    stream = np.insert(ids, np.repeat(offsets, 3), markers)[1:]
    keys = np.stack([stream[1:-1] << ID_BITS | stream[:-2], stream[2:]])
    return keys.compress(stream[2:] != BEGIN, axis=1)


def bigram_keys(keys: np.ndarray) -> np.ndarray:
    return np.stack([keys[0] & ~ID_MASK, keys[1]])


def sort_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices."""
    # Keys usually arrive as a few sorted runs, which a stable sort only has to merge.
    has_long_runs = (
        _LONG_RUN * np.count_nonzero(keys[0][1:] < keys[0][:-1]) < keys.shape[1]
    )
    order = np.argsort(keys[0], stable=bool(has_long_runs))
    # Unlike the context itself, its dense rank fits in one integer together with the word id.
    ranks = np.cumsum(changes(keys[0][order]))
    order = order[np.argsort(ranks << ID_BITS | keys[1][order], kind="stable")]
    return keys.take(order, axis=1), order


def distinct_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the index of each input key among them."""
    keys, order = sort_keys(keys)
    is_first = _key_boundaries(keys)
    inverse = np.empty_like(order)
    inverse[order] = np.cumsum(is_first) - 1
    return keys.compress(is_first, axis=1), inverse


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Compress rows of 64-bit integers by byte plane. All-zero planes are stored only as a flag."""
    is_nonzero = np.bitwise_or.reduce(numbers, axis=1).view(np.uint8).reshape(-1, 8) > 0
    octets = numbers.view(np.uint8)
    planes = b"".join(
        octets[row, plane::8].copy().data for row, plane in np.argwhere(is_nonzero)
    )
    return is_nonzero.tobytes() + pa.compress(planes, "zstd", asbytes=True)


def unpack_numbers(packed: bytes, num_rows: int, size: int) -> np.ndarray:
    is_nonzero = np.frombuffer(packed, bool, 8 * num_rows).reshape(num_rows, 8)
    num_planes = int(is_nonzero.sum())
    planes = np.frombuffer(
        pa.decompress(packed[8 * num_rows :], num_planes * size, "zstd"), np.uint8
    )
    octets = np.zeros((num_rows, size, 8), np.uint8)
    octets.transpose(0, 2, 1)[is_nonzero] = planes.reshape(num_planes, size)
    return octets.view(np.int64).reshape(num_rows, size)


def pack(keys: np.ndarray, values: np.ndarray) -> bytes:
    """Serialise sorted keys and their values in a few bytes per key, delta-encoding contexts."""
    return pack_numbers(np.stack([np.diff(keys[0], prepend=0), keys[1], values]))


def unpack(packed: bytes, size: int) -> tuple[np.ndarray, np.ndarray]:
    numbers = unpack_numbers(packed, 3, size)
    numbers[0] = np.cumsum(numbers[0])
    return numbers[:2], numbers[2]


def sum_counts_by_key(
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their total counts, merging batches incrementally."""
    buffered = [(np.zeros((2, 0), np.int64), np.zeros(0, np.int64))]
    num_pending = 0
    for batch in batches:
        buffered.append(batch)
        num_pending += len(batch[1])
        if num_pending > _MERGE_KEYS + len(buffered[0][1]):
            buffered = [_merge_counts(buffered)]
            num_pending = 0
    return _merge_counts(buffered) if num_pending else buffered[0]


@dataclass(frozen=True)
class IdCounts:
    """Run-length encoded token counts per word id.

    Ids are assigned by descending frequency, so n tokens produce at most about sqrt(2n) runs.
    """

    counts: np.ndarray
    # Cumulative number of ids and tokens before each run. The last element is the total.
    id_offsets: np.ndarray
    token_offsets: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray, run_lengths: np.ndarray) -> "IdCounts":
        return cls(
            counts,
            lengths_to_offsets(run_lengths),
            lengths_to_offsets(counts * run_lengths),
        )

    def take(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[self._runs(ids)]

    def stretches(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each id's token range: the total count of all lower ids, and its own count."""
        run = self._runs(ids)
        counts = self.counts[run]
        return self.token_offsets[run] + (ids - self.id_offsets[run]) * counts, counts

    def _runs(self, ids: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.id_offsets, ids, "right") - 1


@dataclass(frozen=True)
class ShardLayout:
    """Range partitioning of contexts into shards.

    Each word gets a contiguous range as long as its count, and the combined range is split into
    shards. A context maps into the range of its last word, at an offset hashed from the previous
    word. Rare words therefore share a shard, while a very frequent word spans many.
    """

    folder: str
    counts: IdCounts
    tokens_per_shard: int

    def __len__(self) -> int:
        return int(self.counts.token_offsets[-1]) // self.tokens_per_shard + 1

    def split(
        self, keys: np.ndarray, group_size: int = 1
    ) -> Iterable[tuple[int, np.ndarray]]:
        """Partition keys by shard, yielding each non-empty shard and its key indices in order.

        Each group of ``group_size`` consecutive shards is identified by its first shard.
        """
        last_words, pointers = _grouped(keys[0] >> ID_BITS)
        starts, lengths = np.repeat(
            self.counts.stretches(last_words), np.diff(pointers), axis=1
        )
        hash_fractions = (
            splitmix64_mix((keys[0] & ID_MASK).view(np.uint64)) >> 11
        ) / 2.0**53
        positions = starts + (hash_fractions * lengths).astype(np.int64)
        shards = positions // (self.tokens_per_shard * group_size) * group_size
        shards = shards.astype(np.min_scalar_type(len(self)))
        order = np.argsort(shards, kind="stable")
        return (
            (int(shards[order[run.start]]), order[run])
            for run in iter_runs(shards[order])
        )

    def write(
        self, shard: int, keys: np.ndarray, counts: np.ndarray, discount: float
    ) -> None:
        """Smooth sorted n-grams by absolute discounting, and store them as a trie.

        The write is atomic and idempotent: every task attempt produces the same content.
        """
        contexts, ngram_pointers = _grouped(keys[0])
        words, context_pointers = _grouped(contexts >> ID_BITS)
        totals = np.add.reduceat(counts, ngram_pointers[:-1])
        num_successors = np.diff(ngram_pointers)
        back_offs = _quantise(discount * num_successors / totals)
        probabilities = _quantise(
            (counts - discount) / np.repeat(totals, num_successors)
        )
        levels = [
            Level.of(np.array([0, len(words)]), words, np.zeros(0, np.uint8)),
            Level.of(context_pointers, contexts & ID_MASK, back_offs),
            Level.of(ngram_pointers, keys[1], probabilities),
        ]
        fs, path = self._locate(shard)
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        with fs.open_output_stream(temp_path) as sink:
            write_levels(levels, sink)
        fs.move(temp_path, path)

    def interpolate(self, keys: np.ndarray, lower_probs: np.ndarray) -> np.ndarray:
        """Return the probabilities of sorted keys, interpolated with the next lower order's."""
        result = lower_probs.copy()
        for shard, indices in self.split(keys):
            fs, path = self._locate(shard)
            is_local = isinstance(fs, LocalFileSystem)
            with (
                pa.memory_map(path) if is_local else fs.open_input_file(path)
            ) as source:
                levels = read_levels(source)
                for batch in np.split(
                    indices, range(_LOOKUP_KEYS, len(indices), _LOOKUP_KEYS)
                ):
                    result[batch] = _lookup_probabilities(
                        levels, keys.take(batch, axis=1), lower_probs[batch]
                    )
        return result

    def _locate(self, shard: int) -> tuple[FileSystem, str]:
        path = f"{self.folder}/trie-{shard:07}.arrow"
        if path.startswith("file:"):
            return LocalFileSystem(), path.removeprefix("file:")
        return FileSystem.from_uri(path)


def _lookup_probabilities(
    levels: list[Level], keys: np.ndarray, probabilities: np.ndarray
) -> np.ndarray:
    """Update probabilities from the trie, searching each prefix once. Skip unseen contexts."""
    contexts, key_pointers = _grouped(keys[0])
    words, context_pointers = _grouped(contexts >> ID_BITS)
    word_nodes = levels[0].find(np.array([0]), np.array([len(words)]), words)
    context_nodes = levels[1].find(
        word_nodes, np.diff(context_pointers), contexts & ID_MASK
    )
    ngram_nodes = levels[2].find(context_nodes, np.diff(key_pointers), keys[1])

    context_nodes = np.repeat(context_nodes, np.diff(key_pointers))
    has_context = context_nodes != MISSING
    has_ngram = ngram_nodes != MISSING
    probabilities[has_context] *= _PROBABILITIES[
        levels[1].codes[context_nodes[has_context]]
    ]
    probabilities[has_ngram] += _PROBABILITIES[levels[2].codes[ngram_nodes[has_ngram]]]
    return probabilities


def _grouped(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a sorted array and the offsets that delimit their groups."""
    starts = np.flatnonzero(changes(values))
    return values[starts], np.append(starts, len(values))


def _key_boundaries(keys: np.ndarray) -> np.ndarray:
    return changes(keys[0]) | changes(keys[1])


def _merge_counts(
    batches: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.hstack, zip(*batches))
    keys, order = sort_keys(keys)
    starts = np.flatnonzero(_key_boundaries(keys))
    return keys.take(starts, axis=1), np.add.reduceat(counts[order], starts)


def _quantise(probabilities: np.ndarray) -> np.ndarray:
    codes = np.sqrt(-np.log2(probabilities.astype(np.float32))) * _CODE_SCALE
    return np.minimum(np.rint(codes), 255).astype(np.uint8)
