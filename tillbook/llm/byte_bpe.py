"""Byte-level BPE encoding with the tokenizers library, and decoding of token ids.

The vocabulary maps byte strings to ranks. The library operates on characters, so each byte is
mapped to a printable character, and the merges are recovered from the ranks. Decoding inverts the
mapping and concatenates the bytes before UTF-8 decoding, since a character may span several tokens.

All processing is per Arrow batch: there is no shuffle, and only the vocabulary is broadcast.
"""

import base64
import math
from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from tillbook.llm.arrays import (
    binary_array,
    flatten_to_bytes,
    iter_chunks,
    get_list_lengths,
    list_array,
    lengths_to_offsets,
)
from tillbook.llm.word_cache import worker_cache

# Pre-tokenization pattern. Each match is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Printable Latin-1 bytes map to themselves; the rest map to code points starting at 256.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = sorted(set(range(256)) - set(_PRINTABLE))
BYTE_TO_CHARACTER = {byte: byte for byte in _PRINTABLE} | {
    byte: 256 + index for index, byte in enumerate(_UNPRINTABLE)
}
CHARACTER_TO_BYTE = {character: byte for byte, character in BYTE_TO_CHARACTER.items()}

# Bytes that may start a whitespace character in UTF-8.
_MAY_BE_WHITESPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_CHUNK_BYTES = 2 << 20


def load_ranks(path: str) -> Tokenizer:
    """Load a tokenizer from a file with one base64 token and its rank (the token id) per line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    ranks = {
        base64.b64decode(token)
        .decode("latin-1")
        .translate(BYTE_TO_CHARACTER): int(rank)
        for token, rank in lines
    }
    merges = [
        pair
        for token in sorted(ranks, key=ranks.get)
        if (pair := _find_last_merge(token, ranks))
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    return tokenizer


def encode_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    offsets: bool = True,
    round_trip: bool = False,
) -> DataFrame:
    """Encode ``text`` with a tokenizer from ``load_ranks``, returning ``doc_id`` and token ``ids``.

    With ``offsets``, ``starts`` and ``ends`` hold each token's span in code points, end exclusive;
    tokens that share a character all include it. With ``round_trip``, ``decoded`` holds the decoded
    bytes. Null text is treated as empty, and long texts are not truncated or split across rows.
    Null and duplicate document ids are passed through, other columns are ignored, and empty input
    returns no rows.
    """
    get_cache = worker_cache(docs.sparkSession, tokenizer.to_str())

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_bytes = _token_bytes(get_cache().tokenizer.get_vocab())
        token_sizes = np.diff(flatten_to_bytes(token_bytes)[1])
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            data, text_offsets = flatten_to_bytes(chunk["text"])
            ids, id_offsets = get_cache().encode(*_words(data, text_offsets))
            columns = {"doc_id": chunk["doc_id"], "ids": list_array(ids, id_offsets)}
            if offsets:
                starts, ends = _character_spans(data, token_sizes[ids], id_offsets)
                columns |= {
                    "starts": list_array(starts, id_offsets),
                    "ends": list_array(ends, id_offsets),
                }
            if round_trip:
                columns["decoded"] = _decode(columns["ids"], token_bytes)
            yield pa.record_batch(columns)

    fields = ["doc_id bigint", "ids array<int>"]
    fields += ["starts array<int>", "ends array<int>"] if offsets else []
    fields += ["decoded binary"] if round_trip else []
    return docs.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        encode_batches, ", ".join(fields)
    )


def decode_documents(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``ids``, returning ``doc_id``, the raw ``decoded`` bytes and their UTF-8 ``text``.

    If the ids start or end mid-character, the partial character becomes U+FFFD in ``text``. Null
    and unknown ids become U+FFFD in both columns. A null list is treated as empty.
    """
    broadcast_vocab = encoded.sparkSession.sparkContext.broadcast(tokenizer.get_vocab())

    @arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token_bytes = _token_bytes(broadcast_vocab.value)
        return (_decode(ids, token_bytes) for ids in batches)

    decoded = encoded.select("doc_id", decode("ids").alias("decoded"))
    return decoded.withColumn("text", make_valid_utf8(col("decoded").cast("string")))


def _find_last_merge(token: str, ranks: dict[str, int]) -> tuple[str, str] | None:
    """Return the final pair merged to form ``token``, or None if no merge produces it.

    Adjacent parts are merged lowest rank first. Merges within a token follow this order regardless
    of context, so this is the only pair that can produce it.
    """
    parts = list(token)
    while len(parts) > 2:
        pair_ranks = [
            ranks.get(left + right, math.inf) for left, right in pairwise(parts)
        ]
        index = pair_ranks.index(min(pair_ranks))
        if pair_ranks[index] == math.inf:
            return None
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return (parts[0], parts[1]) if len(parts) == 2 else None


def _words(data: np.ndarray, text_offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Split each text before a word's leading space, where ``SPLIT_PATTERN`` always splits too."""
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces[~_MAY_BE_WHITESPACE[data[spaces + 1]]]] = True
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries), np.searchsorted(boundaries, text_offsets)


def _character_spans(
    data: np.ndarray, token_sizes: np.ndarray, id_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's start and exclusive end character offsets within its text."""
    char_counts = lengths_to_offsets(data & 0xC0 != 0x80)
    token_offsets = lengths_to_offsets(token_sizes)
    text_starts = np.repeat(
        char_counts[token_offsets[id_offsets[:-1]]], np.diff(id_offsets)
    )
    starts = char_counts[token_offsets[:-1] + 1] - 1 - text_starts
    ends = char_counts[token_offsets[1:]] - text_starts
    return starts.astype(np.int32), ends.astype(np.int32)


def _token_bytes(vocabulary: dict[str, int]) -> pa.Array:
    """Build an id-to-bytes lookup table whose last entry is the replacement for unknown ids."""
    token_bytes = ["\N{REPLACEMENT CHARACTER}".encode()] * (
        max(vocabulary.values()) + 2
    )
    for token, token_id in vocabulary.items():
        token_bytes[token_id] = token.translate(CHARACTER_TO_BYTE).encode("latin-1")
    return pa.array(token_bytes, pa.large_binary())


def _decode(id_lists: pa.Array, token_bytes: pa.Array) -> pa.Array:
    unk_id = len(token_bytes) - 1
    ids = id_lists.flatten().fill_null(unk_id).to_numpy()
    data, token_offsets = flatten_to_bytes(
        token_bytes.take(np.where((ids < 0) | (ids > unk_id), unk_id, ids))
    )
    return binary_array(
        data, token_offsets[lengths_to_offsets(get_list_lengths(id_lists))]
    )
