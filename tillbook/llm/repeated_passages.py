"""Exact substring deduplication across a corpus, using a distributed suffix sort.

1. Bucket each suffix by a q-gram from its leading bytes (``suffix_buckets``). Only the positions of
   runs of suffixes are shuffled, to find the buckets that contain more than one run.
2. Fetch the text of those runs as short segments. Identical segments are deduplicated to their
   earliest occurrence before the shuffle, so extra copies add no downstream cost.
3. Rebucket any bucket that is still oversized, first by longer q-grams and then by whole windows.
4. Sort each bucket by bucket-pointer refinement to find the first occurrence of each window.
5. Subtract first occurrences from each document's candidate windows to get its repeats.

Hashes are only used for bucketing. Equality is checked on the bytes, so the result is exact.
"""

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    get,
    inline,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tillbook.llm.arrays import (
    binary_array,
    flatten_to_bytes,
    changes,
    iter_chunks,
    lengths_to_offsets,
    concat_ranges,
    iter_runs,
)
from tillbook.llm.columns import (
    nest_row,
    let,
    once,
    null_to_empty,
    store,
    materialises_result,
    total,
    unnest_row,
)
from tillbook.llm.suffix_buckets import bucket_runs, first_occurrence_runs
from tillbook.skew import lookup

_CHUNK_BYTES = 1 << 16
_SEGMENT_SCHEMA = "bucket bigint, segment binary, doc_id bigint, start int"


@materialises_result("repeats")
def find_repeats(
    docs: DataFrame, min_bytes: int = 100, bucket_limit: int = 1024
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each document that contains a repeated passage.

    Spans are the maximal UTF-8 byte ranges (``start``, exclusive ``end``) covered by substrings of
    ``min_bytes`` that also occur earlier, either under a smaller id or earlier in the same text.
    Matches may overlap but never cross documents. Null text is treated as empty. Rows with the same
    id are treated as one document, and rows with a null id are ignored. ``bucket_limit`` limits how
    many segments are sorted together and does not affect the result.
    """
    docs = docs.select(col("doc_id").cast("bigint"), "text").dropna()
    gram_size = -(-3 * min_bytes // 10)
    candidate_runs = store(
        _find_candidate_runs(docs, min_bytes, gram_size), "shared-runs"
    )
    # Adjacent segments overlap, so this table is small, and storing it frees the shuffled texts.
    segments = _distinct_segments(
        store(_fetch_segments(docs, candidate_runs, min_bytes), "segments")
    )

    final_segments = []
    for next_gram_size in (min_bytes - min_bytes // 8, min_bytes):
        bucket_sizes = segments.groupBy("bucket").count()
        oversized_buckets = store(
            bucket_sizes.filter(col("count") > bucket_limit).select("bucket"), "crowded"
        )
        if oversized_buckets.isEmpty():
            break
        final_segments.append(
            lookup(segments, oversized_buckets, "bucket", "left_anti", row_id="doc_id")
        )
        segments = lookup(
            segments, oversized_buckets, "bucket", "left_semi", row_id="doc_id"
        )
        segments = _distinct_segments(
            _rebucket_segments(segments, min_bytes, next_gram_size)
        )
    first_runs = _first_occurrences(
        reduce(DataFrame.unionByName, final_segments, segments), min_bytes
    )
    return _compute_repeat_spans(candidate_runs, first_runs, min_bytes)


def compute_repeat_removals(
    docs: DataFrame, min_bytes: int = 100, bucket_limit: int = 1024
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` and ``kept`` bytes per input row.

    Spans come from ``find_repeats`` and may start or end inside a multi-byte character. Texts are
    searched in full regardless of length, other columns are ignored, and empty input gives no rows.
    """
    docs_with_spans = _with_spans(
        docs.select("doc_id", "text"), min_bytes, bucket_limit
    )
    text_bytes = null_to_empty("text").cast("binary")
    spans = col("spans")
    return docs_with_spans.select(
        "doc_id",
        octet_length(text_bytes).cast("bigint").alias("n_bytes"),
        (total(spans["end"]) - total(spans["start"])).alias("n_removed"),
        "spans",
        _remove_spans(text_bytes, spans, whole_characters=False)
        .cast("binary")
        .alias("kept"),
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = 100, bucket_limit: int = 1024
) -> DataFrame:
    """Remove repeated passages from ``text``, preserving all columns of ``docs``.

    Partially covered characters are removed entirely, so the text remains valid UTF-8. Documents
    left empty by the removal are dropped. Texts that were already null or empty are unchanged.
    """
    docs_with_spans = _with_spans(
        nest_row(docs, "doc_id", "text"), min_bytes, bucket_limit
    )
    has_repeats = size("spans") > 0
    remaining_text = _remove_spans(
        col("text").cast("binary"), col("spans"), whole_characters=True
    )
    docs_with_spans = docs_with_spans.withColumn(
        "rest", once(when(has_repeats, remaining_text).otherwise(col("text")))
    )
    return unnest_row(
        docs_with_spans.filter(~has_repeats | (col("rest") != "")), col("rest")
    )


def _find_candidate_runs(
    docs: DataFrame, window_size: int, gram_size: int
) -> DataFrame:
    """Return each document's ``runs`` of windows whose bucket may contain a duplicate window."""

    def compute_runs(chunk: pa.RecordBatch) -> pa.RecordBatch:
        runs = bucket_runs(*flatten_to_bytes(chunk["text"]), window_size, gram_size)
        return pa.record_batch(
            {
                "bucket": runs.buckets,
                "doc_id": chunk["doc_id"].take(runs.texts),
                "start": runs.starts.astype(np.int32),
                "windows": runs.counts.astype(np.int32),
                "periodic": runs.periodic,
            }
        )

    def assign_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bucketed = pa.concat_batches(
                [compute_runs(chunk) for chunk in iter_chunks([batch], _CHUNK_BYTES)]
            )
            bucketed = bucketed.take(np.argsort(bucketed["bucket"].to_numpy()))
            is_first = changes(bucketed["bucket"].to_numpy())
            is_unique_in_batch = pc.and_not(
                is_first & np.append(is_first[1:], True), bucketed["periodic"]
            )
            bucketed = bucketed.drop_columns("periodic").append_column(
                "first", pa.array(is_first)
            )
            yield bucketed.append_column("alone", is_unique_in_batch)

    schema = "bucket bigint, doc_id bigint, start int, windows int, first boolean, alone boolean"
    # Only a bucket's first run in each batch is left unsalted. The rest are already known to share
    # their bucket, and salting them keeps a passage found in every document from being a hot key.
    salt = when(~col("first"), col("doc_id"))
    shares_bucket = count("*").over(Window.partitionBy("bucket", salt)) > 1
    return (
        docs.mapInArrow(assign_buckets, schema)
        .withColumn("company", shares_bucket)
        .filter(col("company") | ~col("alone"))
        .groupBy("doc_id")
        .agg(
            sort_array(collect_set(struct("start", "windows", "bucket"))).alias("runs")
        )
    )


def _fetch_segments(
    docs: DataFrame, candidate_runs: DataFrame, window_size: int
) -> DataFrame:
    def extract_segments(text_bytes: Column) -> Column:
        return transform(
            "runs",
            lambda run: struct(
                run["bucket"].alias("bucket"),
                text_bytes.substr(
                    run["start"] + 1, run["windows"] + (window_size - 1)
                ).alias("segment"),
                run["start"].alias("start"),
            ),
        )

    segments = let(col("text").cast("binary"), extract_segments)
    return docs.join(candidate_runs, "doc_id").select("doc_id", inline(segments))


def _distinct_segments(segments: DataFrame) -> DataFrame:
    earliest = F.min(struct("doc_id", "start")).alias("earliest")
    deduplicated = segments.groupBy("bucket", "segment").agg(earliest)
    return store(deduplicated.select("bucket", "segment", "earliest.*"), "segments")


def _rebucket_segments(
    segments: DataFrame, window_size: int, gram_size: int
) -> DataFrame:
    def assign_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, _CHUNK_BYTES, "segment"):
            data, offsets = flatten_to_bytes(chunk["segment"])
            buckets, row_indices, starts, counts, _ = bucket_runs(
                data, offsets, window_size, gram_size
            )
            segment_lengths = counts + window_size - 1
            segment_bytes = data[
                concat_ranges(offsets[row_indices] + starts, segment_lengths)
            ]
            yield pa.record_batch(
                {
                    "bucket": buckets,
                    "segment": binary_array(
                        segment_bytes, lengths_to_offsets(segment_lengths)
                    ),
                    "doc_id": chunk["doc_id"].take(row_indices),
                    "start": (chunk["start"].to_numpy()[row_indices] + starts).astype(
                        np.int32
                    ),
                }
            )

    return segments.mapInArrow(assign_buckets, _SEGMENT_SCHEMA)


def _first_occurrences(segments: DataFrame, window_size: int) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``end`` for each bucket's runs of first-seen windows."""

    def find_first_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _rebatch_by_bucket(batches):
            chunk = chunk.sort_by([("doc_id", "ascending"), ("start", "ascending")])
            row_indices, starts, counts = first_occurrence_runs(
                *flatten_to_bytes(chunk["segment"]), window_size
            )
            starts += chunk["start"].to_numpy()[row_indices]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(row_indices),
                    "start": starts.astype(np.int32),
                    "end": (starts + counts).astype(np.int32),
                }
            )

    partitioned = segments.repartition("bucket").sortWithinPartitions("bucket")
    return partitioned.mapInArrow(find_first_runs, "doc_id bigint, start int, end int")


def _rebatch_by_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch segments, already sorted by bucket, so that no bucket is split across chunks."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        offsets = lengths_to_offsets(pc.binary_length(batch["segment"]).to_numpy())[:-1]
        bucket_offsets = np.maximum.accumulate(
            offsets * changes(batch["bucket"].to_numpy())
        )
        chunks = [batch[rows] for rows in iter_runs(bucket_offsets // _CHUNK_BYTES)]
        yield from chunks[:-1]
        pending = chunks[-1:]
    yield from pending


def _compute_repeat_spans(
    candidate_runs: DataFrame, first_runs: DataFrame, window_size: int
) -> DataFrame:
    """Subtract first occurrences from the candidate runs and merge the remaining byte ranges."""
    first_runs = first_runs.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("firsts")
    )

    def merge_bounds(candidate_bounds: Column, first_bounds_col: str) -> Column:
        return sort_array(concat(candidate_bounds, coalesce(first_bounds_col, array())))

    # A repeat starts where a candidate run starts or a first-occurrence run ends, and vice versa.
    repeats = zip_with(
        merge_bounds(col("runs.start"), "firsts.end"),
        merge_bounds(
            transform("runs", lambda run: run["start"] + run["windows"]), "firsts.start"
        ),
        lambda start, end: when(start < end, _span(start, end + (window_size - 1))),
    )

    def merge_intervals(intervals: Column) -> Column:
        def has_gap_after(index: Column) -> Column:
            has_gap = get(intervals, index)["end"] < get(intervals, index + 1)["start"]
            return coalesce(has_gap, lit(True))

        first_in_group = F.filter(intervals, lambda _, index: has_gap_after(index - 1))
        last_in_group = F.filter(intervals, lambda _, index: has_gap_after(index))
        return zip_with(first_in_group["start"], last_in_group["end"], _span)

    spans = once(let(array_compact(repeats), merge_intervals)).alias("spans")
    return (
        candidate_runs.join(first_runs, "doc_id", "left")
        .select("doc_id", spans)
        .filter("size(spans) > 0")
    )


def _span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _with_spans(docs: DataFrame, min_bytes: int, bucket_limit: int) -> DataFrame:
    joined = docs.join(find_repeats(docs, min_bytes, bucket_limit), "doc_id", "left")
    return joined.withColumn("spans", coalesce("spans", array()))


def _remove_spans(text_bytes: Column, spans: Column, whole_characters: bool) -> Column:
    """Concatenate the bytes outside ``spans`` into a string."""

    def extract_gaps(text_bytes: Column) -> Column:
        def find_char_boundary(position: Column, step: int) -> Column:
            """Return the nearest UTF-8 character boundary in the direction of ``step``."""
            candidates = [position + step * distance for distance in range(4)]
            continuation_flags = (
                text_bytes.substr(pos + 1, lit(1)).between(b"\x80", b"\xbf")
                for pos in candidates
            )
            return coalesce(
                *(
                    when(~flag, pos)
                    for flag, pos in zip(continuation_flags, candidates)
                ),
                position
            )

        def extract_gap(start: Column, end: Column) -> Column:
            if whole_characters:
                start = find_char_boundary(start, 1)
                end = find_char_boundary(end, -1)
            return text_bytes.substr(start + 1, end - start).cast("string")

        gap_ends = array_append(spans["start"], octet_length(text_bytes))
        return zip_with(array_prepend(spans["end"], 0), gap_ends, extract_gap)

    return array_join(let(text_bytes, extract_gaps), "")
