"""Exact phrase counts from a weighted, word-level de Bruijn graph.

An *edge* is an n-gram of the maximum length, weighted by its count. It connects the *node* formed
by its first n - 1 words to the node formed by its last n - 1. Shorter phrases are not counted
directly. Each occurrence is either followed by another word or ends a text segment, so a phrase's
count is its outgoing weight plus the number of segments that end with it.

This takes one shuffle. Each task pre-aggregates its edges and segment suffixes, which are then
partitioned by first word, so one task sees all the weight for that word's nodes and can drop rare
phrases immediately. Hot words that would skew a partition are partitioned by the first two words
instead, and so on; only the partial counts of these few hot prefixes need a final aggregation.

A node is *unary* if all its occurrences share one incoming and one outgoing edge. Edges linked by
unary nodes always co-occur, and are compacted into a single path with one weight.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    isnotnull,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from tillbook.llm.arrays import (
    byte_class,
    flatten_to_bytes,
    changes,
    iter_chunks,
    split_by_byte_class,
)
from tillbook.llm.columns import store
from tillbook.session import get_shuffle_partitions
from tillbook.skew.chains import follow_chains

UNKNOWN_LANGUAGE = "und"

_IS_SEGMENT_DELIMITER = byte_class(rb"[.,;:!?\n-\r]")
_IN_WORD = byte_class(rb"[^ \t]") & ~_IS_SEGMENT_DELIMITER

_CHUNK_BYTES = 2 << 20
_ROWS_AT_ONCE = 50_000
# Edges are several times larger than the source text, so scale up the task count to match.
_TASKS_PER_PARTITION = 4

# A prefix is hot if, based on this sample of the texts, it would fill a quarter of a task.
_SAMPLE_FRACTION = 0.01
_PREFIXES_PER_TASK = 4

_WEIGHTED_PHRASE_SCHEMA = "lang string, phrase string, weight bigint"


@dataclass(frozen=True)
class DeBruijnGraph:
    """Per-language graph of frequent phrases, with unary paths compacted."""

    edge_words: int
    # ``lang``, ``words`` and ``weight``, the count shared by a path's edges and interior nodes.
    paths: DataFrame
    # ``lang``, ``phrase``, ``n_words`` and ``weight`` of all other nodes and all shorter phrases.
    phrases: DataFrame
    # ``lang`` and ``weight``, the language's total word count.
    totals: DataFrame

    def edges(self) -> DataFrame:
        """Expand the paths into edges, with the schema of ``phrases`` plus ``path_words``."""
        length = self.edge_words
        starts = sequence(lit(1), size("words") - length + 1)
        edges = transform(
            starts, lambda start: concat_ws(" ", F.slice("words", start, length))
        )
        return self.paths.withColumn("path_words", size("words")).select(
            "lang",
            explode(edges).alias("phrase"),
            lit(length).alias("n_words"),
            "weight",
            "path_words",
        )


def build_graph(
    docs: DataFrame, edge_words: int = 3, min_count: int = 10
) -> DeBruijnGraph:
    """Build the graph of phrases in ``text`` that occur at least ``min_count`` times per ``lang``.

    ASCII letters are lowercased. Text is split into segments on line breaks and ``.,;:!?``, then
    into words on spaces and tabs; phrases never cross segments. A null language defaults to
    ``und``. Null and empty texts are ignored, duplicate rows are all counted, and empty input
    returns an empty graph. Each text is processed whole, so memory use grows with its length. No
    path is longer than one segment.
    """
    if edge_words < 2:
        raise ValueError("An edge needs at least two words.")
    docs = docs.select(coalesce("lang", lit(UNKNOWN_LANGUAGE)).alias("lang"), "text")
    hot_prefixes = _find_hot_prefixes(docs.sample(_SAMPLE_FRACTION, seed=0), edge_words)
    counts = (
        _partition_by_prefix(
            _build_local_graphs(docs, edge_words), hot_prefixes, edge_words
        )
        .mapInArrow(
            partial(_count_frequent_phrases, edge_words, min_count),
            f"{_WEIGHTED_PHRASE_SCHEMA}, n_words int",
        )
        .groupBy("lang", "phrase", "n_words")
        .agg(F.sum("weight").alias("weight"))
        .filter((col("weight") >= min_count) | (col("n_words") == 0))
    )
    return _compact_graph(store(counts, "phrase-counts"), edge_words)


def first_words(count: Column | int) -> Column:
    """Return the first ``count`` words of ``phrase``."""
    return call_function("substring_index", col("phrase"), lit(" "), lit(count))


def last_words(count: Column | int) -> Column:
    """Return the last ``count`` words of ``phrase``."""
    return first_words(-count)


def _build_local_graphs(docs: DataFrame, edge_words: int) -> DataFrame:
    """Count edges within each chunk of texts. Shorter phrases count only as segment suffixes."""

    def extract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            yield from _build_local_graph(chunk, edge_words)

    return docs.mapInArrow(extract_edges, _WEIGHTED_PHRASE_SCHEMA)


def _build_local_graph(
    chunk: pa.RecordBatch, edge_words: int
) -> Iterator[pa.RecordBatch]:
    data, offsets = flatten_to_bytes(pc.ascii_lower(chunk["text"]))
    words, starts, _ = split_by_byte_class(data, offsets, _IN_WORD)
    words = words.dictionary_encode()
    langs = chunk["lang"].dictionary_encode()
    text_starts = np.searchsorted(starts, offsets)
    lang_codes = np.repeat(langs.indices.to_numpy(), np.diff(text_starts))
    is_segment_start = np.zeros(len(starts) + 1, bool)
    is_segment_start[text_starts] = True
    is_segment_start[
        np.searchsorted(starts, np.flatnonzero(_IS_SEGMENT_DELIMITER.take(data)))
    ] = True

    # Column n holds the code of the word n positions ahead, or the null code past the segment end.
    vocabulary = pa.concat_arrays([words.dictionary, pa.nulls(1, pa.binary())]).view(
        pa.string()
    )
    columns = [words.indices.to_numpy()]
    while len(columns) < edge_words:
        columns.append(
            np.where(
                is_segment_start[1:], len(vocabulary) - 1, np.roll(columns[-1], -1)
            )
        )

    indices, weights = _count_distinct_rows([lang_codes, *columns])
    for start in range(0, len(indices), _ROWS_AT_ONCE):
        batch_slice = slice(start, start + _ROWS_AT_ONCE)
        decoded_words = (
            vocabulary.take(column[indices[batch_slice]]) for column in columns
        )
        phrases = pc.binary_join_element_wise(*decoded_words, " ", null_handling="skip")
        lang = langs.dictionary.take(lang_codes[indices[batch_slice]])
        yield pa.record_batch(
            {"lang": lang, "phrase": phrases, "weight": weights[batch_slice]}
        )


def _count_distinct_rows(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return an index and a count for each distinct row of codes, sorted for better compression."""
    keys = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        base = int(column.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * base > np.iinfo(np.int64).max:
            keys = np.unique_inverse(keys).inverse_indices
        keys = keys * base + column
    order = np.argsort(keys)
    run_starts = np.flatnonzero(changes(keys[order]))
    return order[run_starts], np.diff(run_starts, append=len(keys))


def _partition_key() -> Column:
    """Hash the language and the first ``depth`` words to determine a row's partition."""
    return xxhash64("lang", first_words(col("depth")))


def _find_hot_prefixes(sample: DataFrame, edge_words: int) -> DataFrame:
    """Return the partition keys of hot prefixes, at most a few per task.

    These affect only the partitioning, never the counts.
    """
    depth = explode(lit(list(range(1, edge_words))))
    sizes = _build_local_graphs(sample, edge_words).withColumn("depth", depth)
    sizes = store(
        sizes.groupBy("depth", _partition_key().alias("crowded")).count(),
        "prefix-sizes",
    )
    total_rows = sizes.filter(col("depth") == 1).agg(F.sum("count")).scalar()
    max_prefixes = _PREFIXES_PER_TASK * _num_tasks(sample)
    # Materialise so that retried tasks partition their rows deterministically.
    return store(
        sizes.filter(col("count") * max_prefixes > total_rows)
        .select("crowded")
        .distinct(),
        "crowded",
    )


def _partition_by_prefix(
    phrases: DataFrame, hot_prefixes: DataFrame, edge_words: int
) -> DataFrame:
    """Partition rows by their shortest non-hot prefix, storing its word count in ``depth``."""
    with_depth = phrases.withColumn("depth", lit(1))
    for _ in range(1, edge_words):
        with_depth = with_depth.join(
            broadcast(hot_prefixes), _partition_key() == col("crowded"), "left"
        )
        next_depth = col("depth") + isnotnull("crowded").cast("int")
        with_depth = with_depth.withColumn("depth", next_depth).drop("crowded")
    partitioned = with_depth.repartition(
        _num_tasks(with_depth), _partition_key()
    ).withColumn("route", _partition_key())
    return partitioned.sortWithinPartitions("route")


def _num_tasks(rows: DataFrame) -> int:
    return _TASKS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)


def _count_frequent_phrases(
    edge_words: int, min_count: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield frequent phrases of every length down to 0, and all partial counts of hot prefixes."""
    for rows in _rebatch_by_route(batches):
        lengths = pc.add(pc.count_substring(rows["phrase"], " "), 1)
        prefix_counts = rows.slice(0, 0)
        for length in reversed(range(edge_words + 1)):
            counts = _sum_weights(
                pa.concat_tables(
                    [prefix_counts, rows.filter(pc.equal(lengths, length))]
                )
            )
            is_frequent = pc.greater_equal(counts["weight"], min_count)
            filtered = counts.filter(
                pc.or_(is_frequent, pc.greater(counts["depth"], length))
            )
            n_words = pa.repeat(pa.scalar(length, pa.int32()), len(filtered))
            yield from filtered.drop_columns("depth").append_column(
                "n_words", n_words
            ).to_batches()
            prefix_counts = counts.set_column(
                1, "phrase", _drop_last_word(counts["phrase"], length)
            )


def _drop_last_word(
    phrases: pa.ChunkedArray, length: int
) -> pa.ChunkedArray | pa.Array:
    if length <= 1:
        return pa.repeat("", len(phrases))
    return pc.list_element(
        pc.split_pattern(phrases, " ", max_splits=1, reverse=True), 0
    )


def _rebatch_by_route(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``route`` so that no partition key spans two tables."""
    buffer, flush_threshold = [], _ROWS_AT_ONCE
    for batch in batches:
        partition_keys = batch["route"].to_numpy()
        rows = pa.table(
            {name: batch[name] for name in ("lang", "phrase", "weight", "depth")}
        )
        if sum(map(len, buffer)) >= flush_threshold:
            if split_index := np.searchsorted(partition_keys, partition_keys[-1]):
                yield pa.concat_tables([*buffer, rows[:split_index]])
                buffer = []
                rows = rows[split_index:]
                flush_threshold = _ROWS_AT_ONCE
            else:
                # Very common edges arrive from every chunk, so aggregate the buffer to save memory.
                buffer = [_sum_weights(pa.concat_tables(buffer))]
                flush_threshold = max(_ROWS_AT_ONCE, 2 * len(buffer[0]))
        buffer.append(rows)
    if buffer:
        yield pa.concat_tables(buffer)


def _sum_weights(rows: pa.Table) -> pa.Table:
    groups = rows.group_by(["lang", "phrase"], use_threads=False)
    return groups.aggregate([("weight", "sum"), ("depth", "max")]).rename_columns(
        rows.column_names
    )


def _compact_graph(counts: DataFrame, edge_words: int) -> DeBruijnGraph:
    length = col("n_words")
    node_words = edge_words - 1
    edges = counts.filter(length == edge_words)
    nodes = store(
        _with_unary_edges(counts.filter(length == node_words), edges, node_words),
        "nodes",
    )
    is_unary = isnotnull("entering") & isnotnull("leaving")

    def make_edge_key(phrase_col: str) -> Column:
        return struct("lang", col(phrase_col).alias("phrase"))

    links = nodes.filter(is_unary).select(
        make_edge_key("leaving").alias("node"),
        make_edge_key("entering").alias("parent"),
        lit(1).alias("distance"),
    )
    # The first edge of a path has a null distance, so it sorts first.
    step = struct("distance", last_words(1).alias("word"))
    paths = (
        edges.join(follow_chains(links), make_edge_key("phrase") == col("node"), "left")
        .groupBy("lang", "weight", coalesce("root.phrase", "phrase").alias("first"))
        .agg(sort_array(collect_list(step))["word"].alias("rest"))
        .withColumn(
            "words", concat(F.slice(split("first", " "), 1, node_words), "rest")
        )
    )
    junctions = nodes.filter(~is_unary).withColumn("n_words", lit(node_words))
    return DeBruijnGraph(
        edge_words,
        store(paths.select("lang", "words", "weight"), "paths"),
        counts.filter(length.between(1, node_words - 1)).union(
            junctions.select(*counts.columns)
        ),
        counts.filter(length == 0).select("lang", "weight"),
    )


def _with_unary_edges(nodes: DataFrame, edges: DataFrame, node_words: int) -> DataFrame:
    """Add the ``entering`` and ``leaving`` edges that account for a node's full weight, if any."""
    key_cols = ["lang", "phrase", "weight"]
    endpoints = nodes.select(*key_cols, lit(True).alias("is_node"))
    for name, node in (
        ("entering", last_words(node_words)),
        ("leaving", first_words(node_words)),
    ):
        incident_edges = edges.select(
            "lang", node.alias("phrase"), "weight", col("phrase").alias(name)
        )
        endpoints = endpoints.unionByName(incident_edges, allowMissingColumns=True)
    agg_exprs = (F.max(name).alias(name) for name in ("is_node", "entering", "leaving"))
    return (
        endpoints.groupBy(*key_cols).agg(*agg_exprs).filter("is_node").drop("is_node")
    )
