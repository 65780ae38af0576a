import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import (
    array,
    array_join,
    concat_ws,
    lit,
    sequence,
    spark_partition_id,
    transform,
)

from tests.checks import (
    assert_matches_sql,
    assert_same_rows,
    index_by,
    session_settings,
    to_tuples,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    documents,
    ascii_lower,
    prose,
    with_conflicting_columns,
)
from tillbook.catalog import get_job_sql
from tillbook.llm import de_bruijn, queries
from tillbook.llm.collocations import MiningConfig, split_score, mine_collocations
from tillbook.llm.de_bruijn import build_graph


def count_phrases(rows: list[tuple], max_words: int) -> dict[str, Counter]:
    counts = defaultdict(Counter)
    for _, text, lang in rows:
        lang_counts = counts["und" if lang is None else lang]
        for segment in re.split("[.,;:!?\x0a-\x0d]", ascii_lower(text)):
            words = re.findall("[^ \t]+", segment)
            for size in range(1, max_words + 1):
                lang_counts.update(zip(*(words[n:] for n in range(size))))
    return counts


def expected_collocations(rows: list[tuple], config: MiningConfig) -> list[tuple]:
    expected = []
    for lang, counts in count_phrases(rows, config.max_words).items():
        n = sum(count for words, count in counts.items() if len(words) == 1)
        candidates = {
            " ".join(w): w
            for w in counts
            if len(w) > 1 and counts[w] >= config.min_count
        }
        scored = []
        for phrase, words in candidates.items():
            a = counts[words]
            superphrases = {
                w for p, w in candidates.items() if f" {phrase} " in f" {p} "
            } - {words}
            if all(
                100 * counts[ngram] < config.fragment_percent * a
                for ngram in superphrases
            ):
                splits = (
                    (k, counts[words[:k]], counts[words[k:]])
                    for k in range(1, len(words))
                )
                score, _, left, right = min(
                    (10**6 * a * a // (x * y), k, x, y) for k, x, y in splits
                )
                scored.append(
                    (-score, -a, phrase.encode(), (phrase, a, left, right, n, score))
                )
        expected += [
            (lang, rank, *s[3])
            for rank, s in enumerate(sorted(scored)[: config.top], 1)
        ]
    return expected


def test_query_matches_reference_sql(spark, tables):
    query = queries.phrase_collocations
    assert assert_matches_sql(query(spark, tables), tables, get_job_sql(query)) > 100


@pytest.mark.parametrize(
    "mining",
    [
        MiningConfig(3, 3, 50, 40),
        MiningConfig(2, 2, 100, 2000),
        MiningConfig(5, 4, 80, 1500),
    ],
    ids=str,
)
def test_handles_edge_case_rows_and_hot_bigram(spark, as_if_huge, mining):
    rng = random.Random(1)
    parts = [
        "of the ",
        "of the ",
        "A ",
        "a\t",
        "é ",
        "É ",
        "😀 ",
        "～ ",
        "b  ",
        ". ",
        "\r",
        "\xa0",
    ]
    texts = [*EDGE_CASE_TEXTS * 4, *[prose(1, 40)] * 5]
    texts += ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(150)]
    langs = ["en", "und", None, ""]
    rows = [(n % 7 or None, text, rng.choice(langs)) for n, text in enumerate(texts)]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "phrase", "weight", "depth", "route", "rank"
    )
    result = mine_collocations(docs, mining).drop("path_words")
    assert_same_rows(to_tuples(result), expected_collocations(rows, mining))


def test_compacts_unary_paths_and_preserves_counts(spark):
    passage = " ".join(f"w{n}" for n in range(40))
    rows = [
        (1, text, "en")
        for text in [passage] * 3 + ["x w20 w21 y", "w30 w31", "z z z z"] * 2
    ]
    graph = build_graph(make_documents_df(spark, rows), min_count=2)
    paths = {
        (words[0], words[-1], len(words)): weight
        for _, words, weight in to_tuples(graph.paths)
    }
    assert paths == {
        **{("w0", "w21", 22): 3, ("w20", "w31", 12): 3, ("w30", "w39", 10): 3},
        **{("x", "w21", 3): 2, ("w20", "y", 3): 2, ("z", "z", 3): 4},
    }
    counts = {
        " ".join(words): count for words, count in count_phrases(rows, 3)["en"].items()
    }
    phrases_df = graph.edges().unionByName(graph.phrases, allowMissingColumns=True)
    path_ends = ("w0 w1", "x w20", "w20 w21", "w21 y", "w30 w31", "w38 w39", "z z")
    expected = {
        p: count for p, count in counts.items() if p.count(" ") != 1 or p in path_ends
    }
    assert index_by(phrases_df, "phrase", "weight") == expected


def test_long_repeated_text_compacts_to_single_path(spark):
    long_text = " ".join(f"w{n}" for n in range(60_000))
    result = mine_collocations(
        documents(spark, [long_text] * 10 + ["new york"] * 11), MiningConfig(top=3)
    )
    assert index_by(result, "rank", "phrase", "a", "n", "path_words") == {
        1: ("new york", 11, 600_022, None),
        2: ("w0 w1 w2", 10, 600_022, 60_000),
        3: ("w1 w2 w3", 10, 600_022, 60_000),
    }


def test_hot_prefix_is_balanced_across_partitions(spark):
    unique_words = transform(
        sequence(lit(1), lit(20)), lambda n: concat_ws("-", "id", n)
    )
    docs = (
        spark.range(4000)
        .select(lit("en"), array_join(unique_words, " of the "))
        .toDF("lang", "text")
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        hot_prefixes = de_bruijn._find_hot_prefixes(docs.sample(0.01, seed=0), 3)
        partitioned = de_bruijn._partition_by_prefix(
            de_bruijn._build_local_graphs(docs, 3), hot_prefixes, 3
        )
        sizes = [
            size
            for _, size in to_tuples(partitioned.groupBy(spark_partition_id()).count())
        ]
    assert max(sizes) < 1.1 * sum(sizes) / 8


def test_rebatching_never_splits_routes_and_preaggregates_large_ones(monkeypatch):
    monkeypatch.setattr(de_bruijn, "_ROWS_AT_ONCE", 10)
    routes = [*range(25), *[25] * 500, *sorted([*range(26, 40)] * 3)]
    rows = [
        {"lang": "en", "phrase": f"w{n}", "weight": 1, "depth": 1, "route": n}
        for n in routes
    ]
    tables = list(de_bruijn._rebatch_by_route(pa.Table.from_pylist(rows).to_batches(7)))
    totals = [
        row[1:3] for table in tables for row in to_tuples(de_bruijn._sum_weights(table))
    ]
    assert_same_rows(totals, Counter(f"w{n}" for n in routes).items())
    assert max(map(len, tables)) < 30


def test_counts_distinct_rows_too_wide_for_single_key():
    columns = list(np.random.default_rng(1).integers(0, 2, (6, 500)) * (2**31 - 1))
    indices, counts = de_bruijn._count_distinct_rows(columns)
    rows = list(zip(*columns))
    assert {rows[index]: count for index, count in zip(indices, counts)} == Counter(
        rows
    )


def test_scores_are_exact_beyond_64_bits(spark):
    cases = [
        (10**15, 10**15, 10**15 + 1),
        (3 * 10**14, 9 * 10**14, 10**15),
        (10, 10**15, 10**15),
    ]
    (scores,) = (
        spark.range(1)
        .select(array(*(split_score(*map(lit, c)) for c in cases)))
        .first()
    )
    assert scores == [999_999, 100_000, 0]


@pytest.mark.parametrize("texts", [[], [None, "", " . "], ["too rare"]], ids=len)
def test_returns_no_rows_without_candidates(spark, texts):
    assert mine_collocations(documents(spark, texts)).isEmpty()
