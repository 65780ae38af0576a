"""Detect and remove benchmark contamination in training text.

Benchmark items and documents are normalised the same way: A-Z is lowercased, and a word is a run
of digits, a-z and non-ASCII characters. Executors compile the items into size-bounded suffix
automata, and each document is scanned against them map-side. A benchmark too large for a single
broadcast requires multiple passes over the corpus; all but the last persist only their matches.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    lit,
    octet_length,
    regexp_count,
    sha2,
    size,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from tillbook.llm.arrays import (
    byte_class,
    flatten_to_bytes,
    iter_chunks,
    split_by_byte_class,
    lengths_to_offsets,
    iter_runs,
)
from tillbook.llm.columns import nest_row, store, unnest_row
from tillbook.llm.suffix_automaton import Automaton
from tillbook.skew import lookup, running_totals

_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_IN_WORD = byte_class(_WORD.encode())

_CHUNK_BYTES = 4 << 20
# When estimating automaton size, this many bytes count as at least one word.
_BYTES_PER_WORD = 8

_SPAN = pa.struct(
    [(name, pa.int32()) for name in ("start", "end", "first_word", "end_word")]
)
_FINDINGS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "longest_match": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(_SPAN),
    }
)


@dataclass(frozen=True)
class ContaminationLimits:
    """Contamination thresholds and limits on the benchmark data a task holds in memory."""

    # A match counts as contamination if it has this many words or covers this share of its item.
    min_words: int = 10
    coverage_percent: int = 100
    # An automaton uses at most 80 bytes per word. These two settings do not affect results.
    words_per_automaton: int = 400_000
    automata_per_pass: int = 8

    def __post_init__(self) -> None:
        sizes = (self.min_words, self.words_per_automaton, self.automata_per_pass)
        if min(sizes) < 1 or not 0 < self.coverage_percent <= 100:
            raise ValueError(
                "All limits must be positive, and the coverage at most 100."
            )

    def window_words(self, item_word_counts: np.ndarray) -> np.ndarray:
        """Return the minimum match length, in words, that counts as contamination for each item."""
        return np.minimum(
            self.min_words, -(-item_word_counts * self.coverage_percent // 100)
        )


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    limits: ContaminationLimits = ContaminationLimits(),
) -> DataFrame:
    """Report, for each row of ``docs``, how its ``text`` overlaps any ``text`` in ``items``.

    The output has ``doc_id``, ``n_words``, ``n_hit`` (the contaminated word count),
    ``longest_match`` (the word count of the longest match ending in a contaminated span) and the
    distinct ``item_ids``, sorted as strings. ``spans`` gives each run of contaminated words as
    code point offsets (``start``, ``end``) and word offsets (``first_word``, ``end_word``), all
    zero-based and end-exclusive.

    Null and empty texts have no words, and such items match nothing. Texts and items are never
    truncated. Null and duplicate document ids are passed through. Items that share an id are listed
    once; an item with a null id still matches but is not listed. Empty ``items`` produces no
    matches, and empty ``docs`` produces no rows.
    """
    findings_df = _with_findings(docs.select("doc_id", "text"), items, limits)
    hit_count = aggregate(
        "found.spans",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    detail_cols = (f"found.{name}" for name in ("longest_match", "item_ids", "spans"))
    return findings_df.select(
        "doc_id", "found.n_words", hit_count.alias("n_hit"), *detail_cols
    )


def remove_contamination(
    docs: DataFrame,
    items: DataFrame,
    limits: ContaminationLimits = ContaminationLimits(),
    replacement: str = "",
) -> DataFrame:
    """Replace each ``find_contamination`` span with ``replacement``, keeping all rows and columns.

    Separators around a span are preserved so adjacent words do not merge. Contamination is detected
    on the input only; the output is not rescanned. Clean and null texts are unchanged.
    """

    # Only contaminated texts are serialised to Python a second time.
    @arrow_udf("string")
    def replace_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), span_lists.to_pylist())
        return pa.array(
            [
                text and replacement.join(_iter_text_outside_spans(text, spans))
                for text, spans in rows
            ],
            "string",
        )

    findings_df = _with_findings(nest_row(docs, "doc_id", "text"), items, limits)
    contaminated_text = when(size("found.spans") > 0, col("text"))
    cleaned_text = coalesce(
        replace_spans(contaminated_text, "found.spans"), "text"
    ).alias("text")
    return unnest_row(findings_df.select("row", cleaned_text), col("text"))


def compile_items(
    items: DataFrame, limits: ContaminationLimits = ContaminationLimits()
) -> DataFrame:
    """Compile benchmark items into a materialised table of automata, each with a ``pass_number``.

    An automaton holds at most ``words_per_automaton`` words plus one additional item.
    """

    def build_automaton(key: tuple, rows: pa.Table) -> pa.Table:
        tokenized = _TokenizedTexts(rows["text"].combine_chunks())
        window_sizes = limits.window_words(np.diff(tokenized.offsets)).tolist()
        item_ids = rows["item_id"].combine_chunks()
        row = Automaton.build(
            item_ids, tokenized.words, tokenized.offsets, window_sizes
        ).to_row()
        return row.append_column(
            "pass_number", [[key[0].as_py() // limits.automata_per_pass]]
        )

    item_size = greatest(
        regexp_count("text", lit(_WORD)), ceil(octet_length("text") / _BYTES_PER_WORD)
    )
    items = (
        items.select(col("item_id").cast("string"), "text")
        .dropna(subset="text")
        .distinct()
    )
    sort_key = xxhash64("item_id", "text").alias("order")
    sized_df = store(items.select("*", item_size.alias("size"), sort_key), "items")
    cumulative_df = running_totals(sized_df, [], ["order"], {"end": col("size")})
    sharded_df = cumulative_df.withColumn(
        "shard", expr(f"(end - size) div {limits.words_per_automaton}")
    )
    schema = f"{Automaton.SCHEMA}, pass_number bigint"
    return store(
        sharded_df.groupBy("shard").applyInArrow(build_automaton, schema), "automata"
    )


def _with_findings(
    docs: DataFrame, items: DataFrame, limits: ContaminationLimits
) -> DataFrame:
    """Add a ``found`` column with the matches in each ``text`` across all automata."""
    automata = compile_items(items, limits)
    # Safe to collect: there is one pass number per few million benchmark words.
    pass_numbers = [
        number for (number,) in automata.select("pass_number").distinct().collect()
    ]
    final_pass, *prior_passes = (
        automata.where(col("pass_number") == number) for number in pass_numbers or [0]
    )
    null_findings = lit(None).cast(from_arrow_type(pa.list_(_FINDINGS_TYPE)))
    if not prior_passes:
        return docs.withColumn("found", _Scanner(final_pass).findings(null_findings))

    digest = sha2("text", 256).alias("digest")
    match_dfs = []
    for pass_automata in prior_passes:
        scanner = _Scanner(pass_automata)
        findings_df = docs.select(
            digest, scanner.findings(null_findings).alias("found")
        )
        match_dfs.append(
            store(findings_df.where(size("found.spans") > 0).distinct(), "leaks")
        )
        scanner.close()
    prior_df = (
        reduce(DataFrame.union, match_dfs).groupBy("digest").agg(collect_list("found"))
    )
    prior_df = store(prior_df.toDF("digest", "earlier"), "leaks")
    joined_df = lookup(
        docs.select("*", digest), prior_df, "digest", "left", row_id="doc_id"
    )
    return joined_df.select(
        *docs.columns, _Scanner(final_pass).findings(col("earlier")).alias("found")
    )


class _Scanner:
    """Scans text with one pass's broadcast automata. ``ContaminationLimits`` bounds their size."""

    def __init__(self, automata: DataFrame):
        self._shared = automata.sparkSession.sparkContext.broadcast(automata.toArrow())

    def findings(self, prior_findings: Column) -> Column:
        """Scan ``text`` and merge the result with a list of findings from prior passes."""
        broadcast_automata = self._shared

        @arrow_udf(from_arrow_type(_FINDINGS_TYPE))
        def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            search = partial(
                _search, list(Automaton.from_rows(broadcast_automata.value))
            )
            for columns in batches:
                batch = pa.record_batch(list(columns), ["text", "earlier"])
                yield pa.concat_arrays(
                    [*map(search, iter_chunks([batch], _CHUNK_BYTES))]
                )

        # The UDF is deterministic; the flag only stops Spark from re-evaluating it for a filter.
        return scan.asNondeterministic()("text", prior_findings)

    def close(self) -> None:
        self._shared.destroy()


class _TokenizedTexts:
    """The normalised ``words`` of a batch of texts, with ``offsets`` marking text boundaries."""

    def __init__(self, texts: pa.Array):
        self._data, self._bounds = flatten_to_bytes(pc.ascii_lower(texts))
        self.words, self._starts, self._ends = split_by_byte_class(
            self._data, self._bounds, _IN_WORD
        )
        self.offsets = np.searchsorted(self._starts, self._bounds)

    def spans(self, row: int, starts: np.ndarray, ends: np.ndarray) -> list[tuple]:
        """Merge one text's overlapping or adjacent word ranges into ``_SPAN`` tuples."""
        starts, ends = np.sort(starts), np.sort(ends)
        gaps = starts[1:] > ends[:-1]
        starts = starts[np.append(True, gaps)]
        ends = ends[np.append(gaps, True)]
        byte_offset = self._bounds[row]
        word_offset = self.offsets[row]
        char_offsets = lengths_to_offsets(
            self._data[byte_offset : self._bounds[row + 1]] & 0xC0 != 0x80
        )
        byte_bounds = (
            self._starts[word_offset + starts],
            self._ends[word_offset + ends - 1],
        )
        columns = (
            *(char_offsets[positions - byte_offset] for positions in byte_bounds),
            starts,
            ends,
        )
        return list(zip(*(column.tolist() for column in columns)))


class _LeakAccumulator:
    """Accumulates one text's contaminated word ranges, matched item ids and longest match."""

    def __init__(self) -> None:
        self.firsts: list[np.ndarray] = []
        self.ends: list[np.ndarray] = []
        self.item_ids: set[str] = set()
        self.longest = 0

    def add(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        item_ids: list[str],
        longest_match: int,
    ) -> None:
        self.firsts.append(starts)
        self.ends.append(ends)
        self.item_ids.update(item_ids)
        self.longest = max(self.longest, longest_match)


def _search(automata: Sequence[Automaton], chunk: pa.RecordBatch) -> pa.StructArray:
    tokenized = _TokenizedTexts(chunk["text"])
    leaks_by_row: dict[int, _LeakAccumulator] = defaultdict(_LeakAccumulator)
    for automaton in automata:
        ends, windows, match_lengths = automaton.find(
            tokenized.words, tokenized.offsets
        )
        rows = np.searchsorted(tokenized.offsets, ends) - 1
        ends -= tokenized.offsets[rows]
        starts = ends - automaton.window_words[windows]
        for run in iter_runs(rows):
            item_ids = automaton.items_of(windows[run]).drop_null().to_pylist()
            leaks_by_row[rows[run.start]].add(
                starts[run], ends[run], item_ids, match_lengths[run].max()
            )
    for row in pc.indices_nonzero(chunk["earlier"].is_valid()).to_pylist():
        for prior in chunk["earlier"][row]:
            *_, starts, ends = (
                field.to_numpy() for field in prior["spans"].values.flatten()
            )
            leaks_by_row[row].add(
                starts, ends, prior["item_ids"].as_py(), prior["longest_match"].as_py()
            )

    findings = [
        (word_count, 0, [], []) for word_count in np.diff(tokenized.offsets).tolist()
    ]
    for row, leaks in leaks_by_row.items():
        spans = tokenized.spans(
            row, np.concatenate(leaks.firsts), np.concatenate(leaks.ends)
        )
        findings[row] = (findings[row][0], leaks.longest, sorted(leaks.item_ids), spans)
    return pa.array(findings, _FINDINGS_TYPE)


def _iter_text_outside_spans(text: str, spans: list[dict]) -> Iterator[str]:
    prev_end = 0
    for span in spans:
        yield text[prev_end : span["start"]]
        prev_end = span["end"]
    yield text[prev_end:]
