import math

import numpy as np
import pyarrow as pa
import pytest

from tests.checks import to_tuples
from tests.llm.corpus import make_df, stored, with_conflicting_columns
from tillbook.llm import nearest_neighbours, queries
from tillbook.llm.nearest_neighbours import QuantisationConfig, build_index, search


def vectors(spark, rows):
    return make_df(
        spark, list(rows), vec_id=pa.int64(), embedding=pa.list_(pa.float32())
    )


def make_queries(ids: np.ndarray, matrix: np.ndarray):
    return nearest_neighbours._QueryBatch(
        ids, matrix[ids], np.full(len(ids), np.nan), QuantisationConfig()
    )


def assert_high_recall(
    results: list[tuple], vectors_by_id: dict, query_ids: list, k: int
) -> None:
    ids = list(vectors_by_id)
    matrix = np.array(list(vectors_by_id.values()), np.float32).astype(float)
    hits = 0
    for query_id in query_ids:
        exact_scores = dict(
            zip(ids, (matrix * matrix[ids.index(query_id)]).sum(axis=1))
        )
        true_top_k = sorted(
            exact_scores.keys() - {query_id}, key=lambda n: (-exact_scores[n], n)
        )[:k]
        _, ranks, neighbours, scores = zip(
            *sorted(row for row in results if row[0] == query_id)
        )
        assert ranks == tuple(range(1, k + 1)) and query_id not in neighbours
        assert scores == pytest.approx([exact_scores[n] for n in neighbours], rel=1e-12)
        assert list(neighbours) == sorted(
            neighbours, key=lambda n: (-exact_scores[n], n)
        )
        hits += len({*true_top_k} & {*neighbours})
    assert len(results) == k * len(query_ids)
    assert hits >= 0.99 * len(results)


def test_recall_on_embeddings_table(spark, tables):
    vectors_by_id = stored(tables, "embeddings", "vec_id", "embedding")
    results = to_tuples(queries.nearest_neighbours(spark, tables))
    assert_high_recall(
        results, vectors_by_id, [n for n in vectors_by_id if n % 20 == 0], 20
    )


def test_recall_across_blocks_with_varied_norms_nonzero_mean_and_duplicates(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(900, 24)) * rng.lognormal(size=(900, 1)) + 2
    matrix[::3] = 4 * matrix[0]
    vectors_by_id = dict(enumerate(matrix.tolist()))
    vectors_df = with_conflicting_columns(
        vectors(spark, vectors_by_id.items()), "block", "dimension", "score"
    )
    index = build_index(
        vectors_df, QuantisationConfig(block_values=24 * 75, batch_values=24 * 100)
    )
    results = to_tuples(search(index, vectors_df.filter("vec_id % 5 = 0"), 10))
    assert_high_recall(results, vectors_by_id, list(vectors_by_id)[::5], 10)


def test_recall_with_multiple_search_rounds_and_all_negative_dot_products(spark):
    matrix = np.random.default_rng(4).normal(size=(20_000, 64))
    matrix[:, 0] = np.where(np.arange(20_000) == 0, -50, np.abs(matrix[:, 0]) + 1)
    vectors_by_id = dict(enumerate(matrix.tolist()))
    vectors_df = vectors(spark, vectors_by_id.items())
    index = build_index(vectors_df, QuantisationConfig(block_values=64 * 1000))
    results = to_tuples(search(index, vectors_df.filter("vec_id % 200 = 0"), 20))
    assert_high_recall(results, vectors_by_id, list(vectors_by_id)[::200], 20)


def test_bounds_prune_most_exact_dot_products(spark):
    matrix = np.random.default_rng(2).normal(size=(4000, 64))
    index = build_index(vectors(spark, enumerate(matrix.tolist())))
    block = nearest_neighbours._IndexBlock(index.rows.toArrow(), index.codes, 21)
    rerank_counts = []
    original_exact = block._exact
    block._exact = lambda *args: rerank_counts.append(len(args[2])) or original_exact(
        *args
    )
    block.nearest(make_queries(np.arange(50), matrix), 20, skip_own_id=True)
    assert sum(rerank_counts) < 0.1 * 50 * 4000


def test_duplicates_outside_top_k_are_not_reranked(spark):
    matrix = (
        np.random.default_rng(3)
        .normal(size=(3000, 16))
        .astype(np.float32)
        .astype(float)
    )
    matrix[::3] = 4 * matrix[0]
    index = build_index(vectors(spark, enumerate(matrix.tolist())))
    block = nearest_neighbours._IndexBlock(index.rows.toArrow(), index.codes, 4)
    rerank_counts = []
    original_exact = block._exact
    block._exact = lambda *args: rerank_counts.append(len(args[2])) or original_exact(
        *args
    )
    _, neighbours, _ = block.nearest(
        make_queries(np.array([3, 2997]), matrix), 3, skip_own_id=True
    )
    assert neighbours.tolist() == [0, 6, 9, 0, 3, 6]
    assert sum(rerank_counts) < 50


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [math.inf, 1]]
    well_formed_rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (2, [2, 5]),
        (3, [2, -5]),
        (4, [-3e38, 0]),
        (5, [1, 1, 1]),
    ]
    vectors_df = vectors(
        spark, [*well_formed_rows, (None, [9, 9]), *enumerate(invalid_vectors, 10)]
    )
    results = sorted(to_tuples(search(build_index(vectors_df), vectors_df, 20)))
    assert [row[:3] for row in results[:3]] == [(1, 1, 2), (1, 2, 3), (1, 3, 4)]
    assert len(results) == 4 * 3
    assert search(build_index(vectors_df.limit(0)), vectors_df, 20).isEmpty()
    assert search(build_index(vectors_df), vectors_df.limit(0), 20).isEmpty()
