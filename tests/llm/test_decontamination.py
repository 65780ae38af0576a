import random
import re
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.checks import (
    assert_matches_sql,
    assert_same_rows,
    index_by,
    get_executed_plan,
    to_tuples,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    documents,
    make_df,
    ascii_lower,
    prose,
    with_conflicting_columns,
)
from tillbook.catalog import get_job_sql
from tillbook.llm import queries
from tillbook.llm.arrays import lengths_to_offsets
from tillbook.llm.decontamination import (
    ContaminationLimits,
    compile_items,
    find_contamination,
    remove_contamination,
)
from tillbook.llm.suffix_automaton import Automaton

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def make_benchmark_df(spark, items: list[tuple]):
    return make_df(spark, items, item_id=pa.int64(), text=pa.string())


def expected_contamination(
    text: str | None, items: list[tuple], limits: ContaminationLimits
) -> tuple:
    """Return the word count, matched word count, item ids and spans using a brute-force search."""
    matches = list(WORD.finditer(ascii_lower(text)))
    words = [match[0] for match in matches]
    hit_positions = set()
    ids = set()
    for item_id, item_text in items:
        item_words = WORD.findall(ascii_lower(item_text))
        size = min(
            limits.min_words, -(-len(item_words) * limits.coverage_percent // 100)
        )
        item_ngrams = set(zip(*(item_words[n:] for n in range(size))))
        for start, ngram in enumerate(zip(*(words[n:] for n in range(size)))):
            if ngram in item_ngrams:
                hit_positions.update(range(start, start + size))
                ids.add(item_id)
    runs = [
        list(run)
        for is_hit, run in groupby(range(len(words)), hit_positions.__contains__)
        if is_hit
    ]
    spans = tuple(
        (matches[r[0]].start(), matches[r[-1]].end(), r[0], r[-1] + 1) for r in runs
    )
    return len(words), len(hit_positions), tuple(sorted(map(str, ids - {None}))), spans


def findings(result) -> list[tuple]:
    return [
        (*row[:3], tuple(row[4]), tuple(tuple(span.values()) for span in row[5]))
        for row in to_tuples(result)
    ]


def test_query_matches_reference_sql_without_shuffle(spark, tables):
    result = queries.benchmark_contamination(spark, tables)
    row_count = assert_matches_sql(
        result, tables, get_job_sql(queries.benchmark_contamination)
    )
    contaminated = result.filter("contaminated")
    assert (
        "Exchange" not in get_executed_plan(contaminated)
        and get_executed_plan(contaminated).count("ArrowEvalPython") == 1
    )
    assert 0 < contaminated.count() < row_count / 10


sequences = st.builds(str.__mul__, st.text("abc", max_size=12), st.integers(1, 30))
sequences_with_window = st.tuples(sequences, st.integers(1, 6))


@settings(deadline=None, max_examples=150)
@given(st.lists(sequences_with_window, max_size=4), st.lists(sequences, max_size=4))
def test_automaton_finds_all_windows_and_longest_match(items, texts):
    def tokenize(strings: list[str]) -> tuple:
        words = pa.array([letter.encode() for letter in "".join(strings)], pa.binary())
        return words, lengths_to_offsets(
            np.array([len(string) for string in strings], np.int64)
        )

    item_texts = [item for item, _ in items]
    sizes = [min(size, len(item)) for item, size in items]
    texts = [*texts, "d".join(texts), "".join(item_texts)]
    ids = pa.array(map(str, range(len(items))), pa.string())
    (automaton,) = Automaton.from_rows(
        Automaton.build(ids, *tokenize(item_texts), sizes).to_row()
    )
    actual = [
        (end, automaton.window_words[window], int(item_id), longest_match)
        for end, window, longest_match in zip(*automaton.find(*tokenize(texts)))
        for item_id in automaton.items_of(np.array([window])).to_pylist()
    ]
    expected = []
    for offset, text in zip(tokenize(texts)[1], texts):
        start = 0
        for end in range(1, len(text) + 1):
            while start < end and not any(
                text[start:end] in item for item in item_texts
            ):
                start += 1
            for item_index, (item, size) in enumerate(zip(item_texts, sizes)):
                if 0 < size <= end and text[end - size : end] in item:
                    expected.append((offset + end, size, item_index, end - start))
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize(
    "limits",
    [
        ContaminationLimits(),
        ContaminationLimits(6, 40),
        ContaminationLimits(words_per_automaton=60, automata_per_pass=2),
    ],
    ids=["default", "by coverage", "in several passes"],
)
def test_edge_case_rows_match_brute_force(spark, as_if_huge, limits):
    rng, prefix = random.Random(1), prose(50, 12)
    items = [
        (n, prose(n, size, "fr")) for n, size in enumerate([3, 9, 10, 11, 40, 60], 7)
    ]
    items += [
        (20, f"{prefix} yes"),
        (100, f"{prefix} no"),
        (20, "É two"),
        (None, "ab ab ab"),
    ]
    items += [items[0], (21, None), (22, ""), (23, "?! _"), (24, "ONE")]
    texts = [*EDGE_CASE_TEXTS, prefix, prose(60, 30_000) + f" {items[4][1]}"]
    for _ in range(60):
        word_lists = (text.split(" ") for _, text in rng.choices(items[:8], k=3))
        excerpts = (
            " ".join(words[rng.randrange(2) : rng.randint(8, 50)])
            for words in word_lists
        )
        texts.append(rng.choice([" ", "\n- ", " 😀 gap "]).join(excerpts))
    rows = [(n if n % 3 else None, text, None) for n, text in enumerate(texts)]
    rows += [rows[-1]] * 40
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "found", "digest", "earlier", "spans", "n_hit"
    )
    benchmark_df = with_conflicting_columns(
        make_benchmark_df(spark, items), "size", "order", "end", "shard"
    )
    expected = [
        (doc_id, *expected_contamination(text, items, limits))
        for doc_id, text, _ in rows
    ]
    assert_same_rows(findings(find_contamination(docs, benchmark_df, limits)), expected)


def test_matches_respect_document_boundaries_and_report_full_length(spark):
    words = [f"w{n}" for n in range(3000)]
    texts = [" ".join(part) for part in (words[:9], words[9:18], words[5:2500])]
    docs = documents(spark, texts).coalesce(1).sortWithinPartitions("doc_id")
    result = find_contamination(docs, make_benchmark_df(spark, [(1, " ".join(words))]))
    assert index_by(result, "doc_id", "n_hit", "longest_match") == {
        0: (0, 0),
        1: (0, 0),
        2: (2495, 2495),
    }


def test_automata_respect_size_limits(spark):
    items = make_benchmark_df(
        spark, [(n, " ".join(f"w{n}x{k}" for k in range(20))) for n in range(50)]
    )
    automata = compile_items(
        items, ContaminationLimits(words_per_automaton=100, automata_per_pass=4)
    )
    sizes = sorted(to_tuples(automata.selectExpr("pass_number", "size(vocabulary)")))
    assert sizes == [(i // 4, 100) for i in range(10)]


def test_removes_only_contaminated_spans(spark):
    items = make_benchmark_df(spark, [(1, "What is two plus two?"), (2, prose(1, 30))])
    texts = {
        1: "É: WHAT is two, plus two! Four.",
        2: f"a {prose(1, 30)} b",
        3: None,
        4: "two",
    }
    docs = with_conflicting_columns(documents(spark, texts), "found", "row").selectExpr(
        "*", "99L AS n_chars"
    )
    cleaned = remove_contamination(docs, items)
    assert cleaned.dtypes == docs.dtypes
    expected = {1: ("É: ! Four.", 10), 2: ("a . b", 5), 3: (None, 99), 4: ("two", 99)}
    assert index_by(cleaned, "doc_id", "text", "n_chars") == expected


def test_handles_empty_tables(spark):
    for items in ([], [(1, "...")]):
        result = find_contamination(
            documents(spark, ["a b"]), make_benchmark_df(spark, items)
        )
        assert to_tuples(result) == [(0, 2, 0, 0, [], [])]
    assert find_contamination(
        documents(spark, []), make_benchmark_df(spark, [(1, "a")])
    ).isEmpty()
