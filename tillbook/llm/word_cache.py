"""A word-level cache that avoids tokenizing the same word repeatedly."""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillbook.llm.arrays import get_list_lengths, list_array, lengths_to_offsets

_IDS = pa.list_(pa.int32())
_WORDS_PER_CALL = 4096
_WORDS_PER_TEXT = 64
_MARK = "\x01"


class WordCache:
    """A cache of token ids for previously seen words.

    A word is any span of text that the tokenizer encodes the same way regardless of context. Most
    words in a corpus are repeats, so caching saves over 90% of the tokenizer's work.
    """

    def __init__(self, definition: str, capacity: int):
        # Spark gives each task one core, so the library's own threads would only cause contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        sep_ids = self.tokenizer.encode(_MARK, add_special_tokens=False).ids
        self._mark = (
            sep_ids[0]
            if len(sep_ids) == 1 and is_whitespace_delimited(self.tokenizer)
            else None
        )
        self._capacity = capacity
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _IDS)

    def encode(
        self, words: pa.Array, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, and ``offsets`` converted from word to token offsets."""
        if (
            len(self._words) > self._capacity
            or self._words.nbytes > 32 * self._capacity
        ):
            # Frequent words tend to be cached first, so evict the newer half.
            num_retained = len(self._words) // 2
            self._words, self._ids = (
                self._words[:num_retained],
                self._ids[:num_retained],
            )
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary.cast(pa.string())
        # Probing the small table with the large one is far cheaper than the other way round.
        matches = pc.index_in(self._words, distinct_words)
        indices = np.full(len(distinct_words), -1)
        indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = distinct_words.filter(pa.array(indices < 0))
        indices[indices < 0] = len(self._words) + np.arange(len(misses))

        batches = (
            misses[start:][:_WORDS_PER_CALL]
            for start in range(0, len(misses), _WORDS_PER_CALL)
        )
        all_ids = pa.concat_arrays(
            [self._ids, *(self._tokenize(b.to_pylist()) for b in batches)]
        )
        self._words, self._ids = pa.concat_arrays([self._words, misses]), all_ids
        # Each copy of the growing cache has a different size, so the old buffers can't be reused.
        pa.default_memory_pool().release_unused()
        ids = all_ids.take(indices).take(dict_encoded.indices)
        return (
            ids.flatten().to_numpy(),
            lengths_to_offsets(get_list_lengths(ids))[offsets],
        )

    def _tokenize(self, words: list[str]) -> pa.Array:
        """Tokenize words, joining them with separators where possible to cut per-text overhead."""
        if self._mark is not None:
            starts = range(0, len(words), _WORDS_PER_TEXT)
            texts = [
                f" {_MARK} ".join([*words[n : n + _WORDS_PER_TEXT], ""]) for n in starts
            ]
            ids = pa.array(self._ids_of(texts), _IDS).flatten().to_numpy()
            sep_positions = np.flatnonzero(ids == self._mark)
            if len(sep_positions) == len(words):
                ends = sep_positions - np.arange(len(words))
                return list_array(np.delete(ids, sep_positions), np.append(0, ends))
        return pa.array(self._ids_of(words), _IDS)

    def _ids_of(self, texts: list[str]) -> list[list[int]]:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


def worker_cache(
    spark: SparkSession, definition: str, capacity: int = 1 << 21
) -> Callable[[], WordCache]:
    """Broadcast a tokenizer definition and return a getter for the current worker's cache.

    Workers reuse broadcast values across tasks, so a cache stored in the value is reused too.
    """
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def get_cache() -> WordCache:
        state = broadcast.value
        if "cache" not in state:
            state["cache"] = WordCache(state["definition"], capacity)
        return state["cache"]

    return get_cache


def is_whitespace_delimited(tokenizer: Tokenizer) -> bool:
    """Check whether whitespace acts only as a delimiter, so words can be encoded independently."""
    words = ["One", "two,", "3", "(four)", "'s", "é", "seven"]
    text = "".join(
        word + whitespace for word, whitespace in zip(words, [*" \t\n\v\f\r", "  "])
    )
    whole, *parts = (
        tokenizer.encode(part, add_special_tokens=False) for part in (text, *words)
    )
    return whole.ids == [token for part in parts for token in part.ids]
