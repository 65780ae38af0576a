"""NumPy and Arrow helpers for the work inside a task."""

import re
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive stretches starts, and last where they all end."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges of the given starts and lengths, one after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before. The first does."""
    differs = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=differs[1:])
    return differs


def iter_runs(values: np.ndarray) -> Iterator[slice]:
    """The stretches of equal neighbours."""
    bounds = [*np.flatnonzero(changes(values)).tolist(), len(values)]
    return (slice(start, end) for start, end in pairwise(bounds))


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """The sum of each stretch of ``values``, which ``offsets`` cover. Stretches may be empty."""
    sums = np.zeros(len(offsets) - 1, dtype)
    filled = offsets[:-1] < offsets[1:]
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=dtype)
    return sums


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of unsigned 64-bit values: the last step of the SplitMix64 generator."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """The bytes of ``data`` cut at ``offsets``, without copying them."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def get_list_lengths(lists: pa.Array) -> np.ndarray:
    """The length of each list. Null is empty."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of some strings, and the offsets that part them. Null is empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words between ASCII blanks of all texts, and the offsets that part them by text."""
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    words = parts.flatten()
    filled = pc.binary_length(words).to_numpy() > 0
    counts = segment_sums(filled, lengths_to_offsets(get_list_lengths(parts)))
    return words.filter(pa.array(filled)), lengths_to_offsets(counts)


def byte_class(pattern: bytes) -> np.ndarray:
    """For each of the 256 bytes, whether it matches a pattern."""
    return np.array(
        [bool(re.fullmatch(pattern, bytes([value]))) for value in range(256)]
    )


def split_by_byte_class(
    data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray
) -> tuple[pa.BinaryArray, np.ndarray, np.ndarray]:
    """Each text's runs of the bytes in a ``byte_class``, and where they start and end."""
    inside = in_word.take(data)
    joined = np.zeros(len(data) + 1, bool)
    np.logical_and(inside[:-1], inside[1:], out=joined[1:-1])
    joined[offsets] = False
    starts = np.flatnonzero(inside & ~joined[:-1])
    ends = np.flatnonzero(inside & ~joined[1:]) + 1
    return (
        binary_array(data.compress(inside), lengths_to_offsets(ends - starts)),
        starts,
        ends,
    )


def dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Words with A-Z lowered: the distinct ones, each word's place among them, and text offsets."""
    words, offsets = split_words(pc.ascii_lower(texts))
    coded = words.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(), offsets


def iter_chunks(
    batches: Iterable[pa.RecordBatch], size: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows so that each holds about ``size`` bytes of ``column``.

    Working arrays are many times the size of their text, so this is what bounds a task's memory.
    """
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for rows in iter_runs(lengths_to_offsets(lengths)[:-1] // size):
            yield batch[rows]
