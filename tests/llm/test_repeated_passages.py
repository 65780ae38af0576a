import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.checks import index_by, to_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    documents,
    replace_random_words,
    prose,
)
from tillbook.llm import queries
from tillbook.llm.repeated_passages import compute_repeat_removals, remove_repeats
from tillbook.llm.suffix_buckets import bucket_pointers


def brute_force_deduplicate(
    texts: dict[int, str | None], window_size: int
) -> dict[int, tuple]:
    """Return each document's byte count, removed byte count, removed spans and retained bytes."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = np.zeros(len(data), bool)
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                removal_mask[start : start + window_size] = True
            seen.add(data[start : start + window_size])
        boundaries = np.flatnonzero(
            np.diff(removal_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        spans = [{"start": start, "end": end} for start, end in boundaries.tolist()]
        retained_bytes = np.frombuffer(data, np.uint8)[~removal_mask].tobytes()
        results[doc_id] = (len(data), int(removal_mask.sum()), spans, retained_bytes)
    return results


def assert_matches_brute_force(
    spark, texts: list, window_size: int, bucket_limit: int
) -> None:
    texts_by_id = {(n * 7919) % 1009 - 500: text for n, text in enumerate(texts)}
    removals_df = compute_repeat_removals(
        documents(spark, texts_by_id), window_size, bucket_limit
    )
    assert index_by(removals_df, *removals_df.columns) == brute_force_deduplicate(
        texts_by_id, window_size
    )


def test_query_matches_brute_force_deduplication(spark, tables, texts):
    result_df = queries.repeated_passages(spark, tables)
    assert index_by(result_df, *result_df.columns) == {
        doc_id: (
            byte_count,
            removed_count,
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (
            byte_count,
            removed_count,
            spans,
            retained_bytes,
        ) in brute_force_deduplicate(texts, 100).items()
    }


def test_handles_skewed_buckets_and_edge_case_texts(spark):
    passage, line = prose(1, 60), prose(2, 12)
    overlapping_texts = [
        f"{prose(n, 20)} {[passage, line][n % 2]} {prose(n, 30, 'fr')}"
        for n in range(9, 99)
    ]
    near_duplicates = [
        replace_random_words(prose(3, 200, "fr"), seed, 4) for seed in range(10)
    ]
    boundary_texts = [
        f"{marker}{prose(size, 40)[:size]}{marker}"
        for size in (99, 100, 101)
        for marker in "<>"
    ]
    long_texts = [prose(4, 30_000) + prose(4, 50), "é" * 100_000]
    periodic_texts = [
        f"<{word * repeats}>"
        for word, repeats in (("x", 101), ("yz ", 34), ("word ", 50))
    ]
    boundary_texts += periodic_texts
    assert_matches_brute_force(
        spark,
        overlapping_texts
        + near_duplicates
        + boundary_texts
        + long_texts
        + EDGE_CASE_TEXTS * 2
        + [passage] * 60,
        100,
        4,
    )


@pytest.mark.parametrize("size", [3, 12])
def test_short_windows_over_binary_alphabet(spark, as_if_huge, size):
    rng = random.Random(size)
    texts = ["".join(rng.choices("ab", k=rng.randrange(80))) for _ in range(40)]
    assert_matches_brute_force(spark, texts, size, 6)


def test_preserves_valid_utf8_and_drops_fully_removed_documents(spark):
    # In UTF-8, the accented characters before the passage share a last byte; those after share a first.
    passage = prose(1, 40)
    texts = [f"é{passage}è", f"xũ{passage}êy", passage, None, ""]
    deduplicated_texts = index_by(
        remove_repeats(documents(spark, texts)), "doc_id", "text"
    )
    assert deduplicated_texts == {0: texts[0], 1: "xy", 3: None, 4: ""}


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    text = prose(1, 40)
    rows = [(1, text, "en"), (1, text, "en"), (None, text, None), (2, text, None)]
    removals_df = compute_repeat_removals(make_documents_df(spark, rows)).select(
        "doc_id", "n_removed"
    )
    assert Counter(to_tuples(removals_df)) == {
        (1, 0): 2,
        (None, 0): 1,
        (2, len(text)): 1,
    }
    assert compute_repeat_removals(documents(spark, [])).isEmpty()


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([1, 2, 255]), min_size=1, max_size=200), st.integers(1, 30)
)
def test_bucket_pointers_order_suffixes_lexicographically(values, depth):
    data = bytes(values)
    pointers = bucket_pointers(np.frombuffer(data, np.uint8), depth)
    prefixes = [data[start : start + depth] for start in range(len(data))]
    # The suffixes that start in the padding sort first.
    assert (pointers - depth).tolist() == [
        sorted(prefixes).index(prefix) for prefix in prefixes
    ]
