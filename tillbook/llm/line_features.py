"""Extract language-agnostic features from each line of a text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.arrays import (
    flatten_to_bytes,
    changes,
    dictionary_encode_words,
    get_list_lengths,
    lengths_to_offsets,
    segment_sums,
)

# Each class yields one feature, based on the fraction of a line's bytes that belong to it.
_BYTE_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "blanks": b" \t\v\f\r",
    "stops": b".,;:",
    "cries": b"!?",
    "symbols": b"#$%&*+<=>@\\^_`|~",
    "brackets": b"\"'()-/[]{}",
}
_IN_CLASS = [
    np.isin(np.arange(256), list(members)) for members in _BYTE_CLASSES.values()
]
_SHORT_WORD_BYTES = 3

FEATURES = (
    *_BYTE_CLASSES,
    *("short_words", "echoed_words", "repeated_words", "word_length", "length"),
    *("blank", "ends_sentence", "seen_before"),
)


def extract_line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a ``FEATURES`` row per line, character counts per line and line counts per text.

    A null or empty text is treated as one blank line.
    """
    lines_by_text = pc.split_pattern(texts.fill_null(""), "\n")
    lines = lines_by_text.flatten()
    line_counts = get_list_lengths(lines_by_text)
    data, byte_offsets = flatten_to_bytes(lines)
    byte_counts = np.diff(byte_offsets)
    dictionary, codes, word_offsets = dictionary_encode_words(lines)
    word_counts = np.diff(word_offsets)

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return segment_sums(values, word_offsets) / np.maximum(word_counts, 1)

    # Most bytes are a-z, which belong to no class, so filter them out before classifying.
    positions = np.flatnonzero((data < ord("a")) | (data > ord("z")))
    candidates = data[positions]
    candidate_offsets = np.searchsorted(positions, byte_offsets)
    class_counts = np.array(
        [segment_sums(table[candidates], candidate_offsets) for table in _IN_CLASS]
    )

    word_bytes = pc.binary_length(dictionary).to_numpy()[codes]
    line_word_keys = (
        np.repeat(np.arange(len(lines)), word_counts) * len(dictionary) + codes
    )
    text_key_bases = np.repeat(np.arange(len(texts)), line_counts) * len(lines)
    _, first_occurrences = np.unique(
        text_key_bases + lines.dictionary_encode().indices.to_numpy(), return_index=True
    )
    features = [
        *np.sqrt(class_counts / np.maximum(byte_counts, 1)),
        average_over_words(word_bytes <= _SHORT_WORD_BYTES),
        average_over_words(~changes(line_word_keys)),
        average_over_words(~changes(np.sort(line_word_keys))),
        np.log1p(average_over_words(word_bytes)) / 2,
        np.log1p(byte_counts) / 5,
        word_counts == 0,
        pc.ends_with(pc.ascii_rtrim_whitespace(lines), ".").to_numpy(
            zero_copy_only=False
        ),
        (np.bincount(first_occurrences, minlength=len(lines)) == 0) & (word_counts > 0),
    ]
    char_counts = pc.utf8_length(lines).to_numpy()
    return np.stack(features, axis=1, dtype=np.float32), char_counts, line_counts


def add_neighbour_features(features: np.ndarray, line_counts: np.ndarray) -> np.ndarray:
    """Append the previous and next lines' features and a bias term to each line's features.

    At a text boundary, the line's own features replace those of the missing neighbour.
    """
    context_features = (
        features[indices] for indices in _neighbour_indices(line_counts)
    )
    return np.hstack([*context_features, np.ones((len(features), 1))])


def compute_weighted_sums(
    features: np.ndarray, line_counts: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute ``add_neighbour_features(...) @ weights`` without materialising the wide matrix.

    Unlike a matrix product, floating-point rounding does not depend on a line's batch position.
    """
    blocks = zip(
        _neighbour_indices(line_counts), weights[:-1].reshape(-1, len(FEATURES))
    )
    return weights[-1] + sum(
        np.einsum("ij,j->i", features, block_weights)[indices]
        for indices, block_weights in blocks
    )


def _neighbour_indices(
    line_counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    offsets = lengths_to_offsets(line_counts)
    indices = np.arange(offsets[-1])
    prev_indices = indices - 1
    next_indices = indices + 1
    prev_indices[offsets[:-1]] += 1
    next_indices[offsets[1:] - 1] -= 1
    return indices, prev_indices, next_indices
