from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa

from tests.checks import index_by, to_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    documents,
    replace_random_words,
    split_lowercase_words,
    prose,
)
from tillbook.llm import bucket_pairs, near_duplicates, queries, signatures
from tillbook.llm.near_duplicates import group_near_duplicates
from tillbook.llm.signatures import SimilarityConfig, min_max_values, shingle_hashes

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def brute_force_components(
    texts: dict[int, str | None], shingle_size: int
) -> dict[int, tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = split_lowercase_words(text)
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingles[doc_id] = {
            " ".join(words[start : start + shingle_size]) for start in starts
        }
    component = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        min_size, max_size = sorted((len(shingles[a]), len(shingles[b])))
        if min_size and 5 * min_size >= 4 * max_size and component[a] != component[b]:
            overlap = len(shingles[a] & shingles[b])
            if 100 * overlap >= 80 * (min_size + max_size - overlap):
                low, high = sorted((component[a], component[b]))
                component = {
                    n: low if label == high else label for n, label in component.items()
                }
    return {n: (len(shingles[n]), component[n], component[n] == n) for n in texts}


def assert_matches_brute_force(
    spark, texts: list, config=SimilarityConfig(), **options
) -> dict:
    texts_by_id = {(n * 7919) % 1009 - 500: text for n, text in enumerate(texts)}
    grouped = index_by(
        group_near_duplicates(documents(spark, texts_by_id), config, **options),
        *COLUMNS,
    )
    assert grouped == brute_force_components(texts_by_id, config.shingle_words)
    return grouped


def test_query_matches_brute_force(spark, tables, texts):
    assert index_by(
        queries.near_duplicates(spark, tables), *COLUMNS
    ) == brute_force_components(texts, 4)


def test_handles_borderline_clusters_chains_and_edge_cases_in_small_blocks(spark):
    cluster = [
        replace_random_words(prose(1, 200), seed, 1 + seed % 5) for seed in range(90)
    ]
    star_cluster = [
        *(replace_random_words(prose(2, 200), seed, 4) for seed in range(30)),
        prose(2, 200),
    ]
    words = prose(3, 400).split()
    chain = [" ".join(words[start : start + 104]) for start in range(0, 290, 10)]
    near_threshold = [
        " ".join(prose(4, 104).split()[:length]) for length in (104, 84, 67)
    ]
    long_texts = [prose(5, 50_000), replace_random_words(prose(5, 50_000), 1, 100)]
    all_texts = (
        cluster
        + star_cluster
        + chain
        + near_threshold
        + long_texts
        + EDGE_CASE_TEXTS * 2
        + [prose(6, 50)] * 80
    )
    grouped = assert_matches_brute_force(spark, all_texts, block_bytes=4096)
    assert max(Counter(row[1] for row in grouped.values()).values()) >= 80


def test_finds_all_duplicates_despite_false_positive_candidates(spark, monkeypatch):
    # All-zero sketches filter nothing out, so most candidate pairs are false positives.
    monkeypatch.setattr(
        signatures,
        "_parity_sketches",
        lambda hashes, sizes: pa.array([bytes(32)] * len(sizes)),
    )
    monkeypatch.setattr(
        near_duplicates,
        "_likeliest_pairs",
        lambda members: members.selectExpr("leader AS a", "doc_id AS b").limit(0),
    )
    assert_matches_brute_force(
        spark,
        [replace_random_words(prose(1, 200), seed, 2 + seed % 3) for seed in range(40)],
    )


def test_large_cluster_avoids_all_pairs_verification(spark, as_if_huge, monkeypatch):
    pair_counts = []
    original_confirm = near_duplicates._confirm

    def confirm_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_confirm(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    assert_matches_brute_force(
        spark,
        [replace_random_words(prose(1, 150), seed, 1) for seed in range(300)],
        block_bytes=8192,
    )
    assert sum(pair_counts) < 2 * 300


def test_comparisons_scale_linearly_on_templated_pages(spark, monkeypatch):
    # Pages have a pairwise similarity of about 2/3. Some have a near-duplicate, and two are
    # near-duplicates of the template itself.
    counter = spark.sparkContext.accumulator(0)
    original_distance = bucket_pairs._distance
    monkeypatch.setattr(
        bucket_pairs,
        "_distance",
        lambda *pair: counter.add(1) or original_distance(*pair),
    )
    template, comparisons = prose(0, 170), []
    for count in (500, 2000):
        pages = {
            n: f"{template} {prose(n, 30 if n in (7, 9) else 45)}"
            for n in range(1, count)
        }
        pages |= {
            count + n: replace_random_words(pages[n], n, 1) for n in range(1, count, 50)
        } | {9999: template}
        grouped = index_by(
            group_near_duplicates(documents(spark, pages)), "doc_id", "component_id"
        )
        assert grouped == {n: 7 if n in (9, 9999) else n % count for n in pages}
        comparisons.append(counter.value - sum(comparisons))
    assert 0 < comparisons[1] < 6 * comparisons[0]


def test_finds_all_duplicates_in_oversized_buckets(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_MOST_STRANGERS", 3)
    pages = [f"{prose(0, 164)} {prose(n, 17 + n % 12)}" for n in range(1, 100)]
    pages += [f"{prose(1000, 164)} {prose(n, 21)}" for n in range(100, 130)]
    pages += [f"{prose(1000, 164)} {prose(n, 20)}" for n in range(130, 132)]
    assert_matches_brute_force(
        spark,
        pages + [replace_random_words(page, 1, 3) for page in pages[::5]],
        block_bytes=4096,
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = [(2, "a b", "en"), (2, "a b", "en"), (None, "a b", None), (3, "A\nb", None)]
    grouped = Counter(to_tuples(group_near_duplicates(make_documents_df(spark, rows))))
    assert grouped == {
        (2, 1, 2, True): 2,
        (3, 1, 2, False): 1,
        (None, 1, None, True): 1,
    }
    assert group_near_duplicates(documents(spark, [])).isEmpty()


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    word_lists = [[f"w{pair}-{n}" for n in range(100)] for pair in range(200)]
    texts = pa.array(
        [
            " ".join(subset)
            for words in word_lists
            for subset in (words[:80], words[20:])
        ]
    )
    hashes, offsets = shingle_hashes(texts, 1)
    values = min_max_values(hashes, offsets[:-1], SimilarityConfig())
    matches = values[:, ::2] == values[:, 1::2]
    assert all(abs(half.mean() - 0.6) < 0.015 for half in np.split(matches, 2))
    assert matches.mean(axis=0).var() < 1.2 * 0.6 * 0.4 / len(values)
