"""Pack tokenised documents into training sequences by bounded-space online best-fit bin packing.

A document is split only if it is longer than a sequence. The pieces are hash-partitioned into
equally sized *lanes*, and each lane streams through a packer with a fixed number of open sequences.
Lanes and their order depend only on the pieces, so packing is deterministic on any cluster.
"""

import math
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from tokenizers import Tokenizer

from tillbook.llm.arrays import (
    binary_array,
    iter_chunks,
    lengths_to_offsets,
    concat_ranges,
    iter_runs,
    split_words,
)
from tillbook.llm.columns import store
from tillbook.llm.word_cache import is_whitespace_delimited, worker_cache

_CHUNK_BYTES = 4 << 20
_ID_BYTES = 4
_SEQUENCE_BITS = 32


def split_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise each ``text``, append ``end_id``, and split into pieces of at most ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian
    uint32). A null or empty text gives one piece containing ``end_id``. Every input row produces
    its own pieces, even with a null or duplicate id. Other columns are ignored, and empty input
    gives empty output.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    encode_by_word = is_whitespace_delimited(Tokenizer.from_str(tokenizer_json))
    get_cache = worker_cache(docs.sparkSession, tokenizer_json)

    def tokenise_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            texts = chunk["text"].fill_null("")
            words = (
                split_words(texts)
                if encode_by_word
                else (texts, np.arange(len(texts) + 1))
            )
            ids, offsets = get_cache().encode(*words)
            ids = np.insert(ids, offsets[1:], end_id)
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // capacity)
            doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
            piece_idx = concat_ranges(0, piece_counts)
            lengths = np.minimum(doc_lengths[doc_idx] - piece_idx * capacity, capacity)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": lengths,
                    "ids": binary_array(
                        ids.astype("<u4"), lengths_to_offsets(lengths) * _ID_BYTES
                    ),
                }
            )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return docs.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        tokenise_and_split, schema
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, open_bins: int = 1024, lane_sequences: int = 4096
) -> DataFrame:
    """Assign ``sequence_id`` and ``offset`` to rows of ``doc_id``, ``piece`` and ``length``.

    Each row is assigned once, including duplicates, and other columns are preserved. Offsets within
    a sequence are contiguous from 0. A length outside 1 to ``capacity`` raises ``ValueError``.

    Each lane is processed in waves that fill about half the open bins' capacity, longest piece
    first, so that short pieces fill the gaps left by long ones before those bins are closed.
    """
    # Use sequence_id as a temporary row id, since it cannot collide with a pass-through column.
    rows = pieces.drop("sequence_id", "offset")
    rows = store(
        rows.withColumn("sequence_id", monotonically_increasing_id()), "pieces"
    )
    total_tokens, min_length, max_length = rows.agg(
        F.sum("length"), F.min("length"), F.max("length")
    ).first()
    if total_tokens is not None and not 1 <= min_length <= max_length <= capacity:
        raise ValueError(
            f"Pieces must hold 1 to {capacity} tokens, not {min_length} to {max_length}."
        )
    estimated_sequences = (total_tokens or 1) / capacity
    num_lanes = math.ceil(estimated_sequences / lane_sequences)
    num_waves = math.ceil(2 * estimated_sequences / num_lanes / open_bins)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lane, packer = None, None
        for batch in batches:
            for lane_rows in map(
                batch.__getitem__, iter_runs(batch["lane"].to_numpy())
            ):
                if lane != lane_rows["lane"][0].as_py():
                    lane, packer = lane_rows["lane"][0].as_py(), BestFitPacker(
                        capacity, open_bins
                    )
                bin_ids, offsets = np.array(
                    [packer.place(n) for n in lane_rows["length"].to_pylist()]
                ).T
                sequence_ids = (lane << _SEQUENCE_BITS) + bin_ids
                yield pa.record_batch(
                    {
                        "row": lane_rows["row"],
                        "sequence": sequence_ids,
                        "offset": offsets,
                    }
                )

    piece_hash = xxhash64("doc_id", "piece")
    assignments = (
        rows.select(
            pmod(piece_hash, num_lanes).alias("lane"),
            pmod(shiftright(piece_hash, 32), num_waves).alias("wave"),
            col("sequence_id").alias("row"),
            *("length", "doc_id", "piece"),
        )
        .repartition("lane")
        .sortWithinPartitions("lane", "wave", desc("length"), "doc_id", "piece", "row")
        .mapInArrow(pack_partition, "row bigint, sequence bigint, offset bigint")
        .withColumnsRenamed({"sequence": "sequence_id"})
    )
    packed = rows.join(assignments, rows["sequence_id"] == assignments["row"])
    return packed.drop(rows["sequence_id"], assignments["row"])


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with its ``ids`` in order and their source ``pieces``."""
    piece = struct("offset", "length", "doc_id", "piece", "ids")
    grouped = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(piece)).alias("parts")
    )
    return grouped.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )


class BestFitPacker:
    """Online best-fit bin packer that keeps at most ``open_bins`` open, closing the fullest first.

    ``_spaces`` is a bitmask in which bit n is set while an open bin has exactly n free slots.
    Finding the best-fitting bin or the fullest bin then reduces to finding a lowest set bit.
    """

    def __init__(self, capacity: int, open_bins: int):
        self._capacity = capacity
        self._room = open_bins
        self._spaces = 0
        self._bins: dict[int, list[int]] = {}
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to a bin, and return the bin id and the item's offset in it."""
        if self._spaces >> length:
            bin_id, free_space = self._take_tightest(length)
        else:
            if self._room == 0:
                self._take_tightest(1)
            bin_id, free_space = self._opened, self._capacity
            self._opened += 1
        if free_space > length:
            self._bins.setdefault(free_space - length, []).append(bin_id)
            self._spaces |= 1 << (free_space - length)
            self._room -= 1
        return bin_id, self._capacity - free_space

    def _take_tightest(self, length: int) -> tuple[int, int]:
        fit_mask = self._spaces >> length
        free_space = length + (fit_mask & -fit_mask).bit_length() - 1
        bin_id = self._bins[free_space].pop()
        if not self._bins[free_space]:
            self._spaces ^= 1 << free_space
        self._room += 1
        return bin_id, free_space
