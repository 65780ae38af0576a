import re
from collections import defaultdict
from collections.abc import Callable
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from tests.checks import assert_same_rows, index_by, get_executed_plan, to_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, with_conflicting_columns
from tillbook.llm import queries
from tillbook.llm.manifest import (
    LEAF_FIELDS,
    build_manifest,
    extract_proofs,
    open_manifest,
    verify_documents,
)
from tillbook.llm.merkle_trees import TreeShape

LEAF_TYPES = dict(
    zip(LEAF_FIELDS, (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()))
)


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def hash_leaf(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def build_merkle_tree(nodes: list[str], arity: int) -> tuple[str, list[list[tuple]]]:
    """Return the root hash and each leaf's proof: its left and right siblings at every level."""
    proofs, indices = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, index in zip(proofs, indices):
            start = index - index % arity
            proof.append(
                (tuple(nodes[start:index]), tuple(nodes[index + 1 : start + arity]))
            )
        nodes = [
            digest(*nodes[start : start + arity])
            for start in range(0, len(nodes), arity)
        ]
        indices = [index // arity for index in indices]
    return nodes[0], proofs


def reference_manifest(rows: list[tuple], arity: int = 3) -> list[tuple]:
    """Return each row with its source's subroot, the overall root and its Merkle proof."""
    rows_by_source = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, hash_leaf(row))
    ):
        rows_by_source[row[1]].append(row)
    sources = sorted(
        rows_by_source, key=lambda source: (source is not None, (source or "").encode())
    )
    trees = [
        build_merkle_tree([hash_leaf(row) for row in rows_by_source[source]], arity)
        for source in sources
    ]
    root, source_proofs = build_merkle_tree([subroot for subroot, _ in trees], arity)
    return [
        (row, subroot, root, (*proof, *source_proof))
        for source, (subroot, proofs), source_proof in zip(
            sources, trees, source_proofs
        )
        for row, proof in zip(rows_by_source[source], proofs)
    ]


def expected_proofs(rows: list[tuple], arity: int = 3) -> list[tuple]:
    return [
        (*row[:2], hash_leaf(row), *rest)
        for row, *rest in reference_manifest(rows, arity)
    ]


def collect_proofs(result) -> list[tuple]:
    return [
        (
            *row[:5],
            tuple((tuple(step["before"]), tuple(step["after"])) for step in row[5]),
        )
        for row in to_tuples(result)
    ]


def make_dataset(source_sizes: dict) -> list[tuple]:
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    return [
        (n * 7919 % 10_007 - 3000, source, "en", n, f"text {n}")
        for n, source in enumerate(sources)
    ]


def expected_checks(table: pa.Table, transform_row: Callable[[tuple], tuple]) -> dict:
    expected = {}
    for row, subroot, root, proof in reference_manifest(
        to_tuples(table.select(LEAF_FIELDS))
    ):
        computed_hash = hash_leaf(transform_row(row))
        for left, right in proof:
            computed_hash = digest(*left, computed_hash, *right)
        siblings_hash = digest(
            *(node for left, right in proof for node in left + right)
        )
        expected[row[0]] = (
            hash_leaf(row),
            subroot,
            root,
            siblings_hash,
            computed_hash,
            computed_hash == root,
        )
    return expected


def test_verify_copy_detects_modified_language_tags(spark, tables):
    table = pq.read_table(f"{tables}/documents.parquet")
    expected = expected_checks(table, lambda row: (*row[:2], "en", *row[3:]))
    docs = queries.read_table(spark, tables, "documents")
    result = queries.verify_copy(docs, docs.withColumn("lang", lit("en")))
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result))
    assert index_by(result, *result.columns) == expected
    assert {verified for *_, verified in expected.values()} == {True, False}


@pytest.mark.parametrize(
    "shape", [TreeShape(3, 2), TreeShape(3, 4), TreeShape(2, 3)], ids=str
)
def test_proofs_match_reference_around_stored_level_boundaries(spark, shape):
    rows = make_dataset(
        {f"s{size}": size for size in (*range(1, 12), 26, 27, 28, 64, 80, 81, 82, 163)}
    )
    manifest = build_manifest(make_df(spark, rows, **LEAF_TYPES), shape=shape)
    assert_same_rows(
        collect_proofs(extract_proofs(manifest)), expected_proofs(rows, shape.arity)
    )


def test_verifies_edge_case_rows_with_skewed_source_and_id(spark, as_if_huge):
    rows = make_dataset({"hot": 200, None: 4, "": 1, "-": 2, "～": 1, "😀": 3})
    rows += [
        (10**15 + n, "odd", None, None, text) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (1, "long", "fr", 0, "é" * 2_000_000),
        (None,) * 5,
        (None, "hot", "", 1, "-"),
    ]
    rows += [(2, "hot", "en", 4, "same")] * 120 + [(2, "odd", "en", 5, "other")]
    conflicting_columns = (
        "tree",
        "id",
        "digest",
        "row",
        "copy",
        "position",
        "range",
        "root",
        "proof",
    )
    docs = with_conflicting_columns(
        make_df(spark, rows, **LEAF_TYPES), *conflicting_columns
    )
    result = verify_documents(build_manifest(docs), docs).toArrow()
    assert_same_rows(collect_proofs(result), expected_proofs(rows))
    assert set(result["verified"].to_pylist()) == {True}


def test_saved_manifest_skips_intermediate_levels_and_detects_changes(spark, tmp_path):
    rows = make_dataset({"a": 100, "b": 2})
    manifest_dir = str(tmp_path / "manifest")
    build_manifest(make_df(spark, rows, **LEAF_TYPES), manifest_dir, TreeShape(3, 2))
    level_sizes = {
        path.name: len(pq.read_table(path))
        for path in Path(manifest_dir, "documents").iterdir()
    }
    assert level_sizes == {"level-0": 102, "level-2": 13, "level-4": 2, "level-6": 1}
    with pytest.raises(AnalysisException, match="already exists"):
        build_manifest(make_df(spark, rows[1:], **LEAF_TYPES), manifest_dir)

    manifest = open_manifest(spark, manifest_dir)
    ids = [row[0] for row in rows]
    requested_ids_df = make_df(
        spark, [(ids[50],), (ids[50],), (ids[101],), (None,)], doc_id=pa.int64()
    )
    expected = [row for row in expected_proofs(rows) if row[0] in (ids[50], ids[101])]
    assert_same_rows(
        collect_proofs(extract_proofs(manifest, requested_ids_df)), expected
    )

    edited = (*rows[1][:4], "edited")
    moved = (ids[2], "b", *rows[2][2:])
    added = (10**9, *rows[0][1:])
    result = verify_documents(
        manifest, make_df(spark, [edited, moved, added, *rows[3:]], **LEAF_TYPES)
    )
    failed = index_by(result.where("NOT verified"), "doc_id", "leaf", "folded_root")
    assert {doc_id: tuple(map(bool, hashes)) for doc_id, hashes in failed.items()} == {
        ids[0]: (True, False),
        ids[1]: (True, True),
        ids[2]: (True, True),
        10**9: (False, False),
    }


def test_root_is_leaf_hash_for_single_document_and_none_for_empty_input(spark):
    (row,) = rows = make_dataset({"a": 1})
    single_df = make_df(spark, rows, **LEAF_TYPES)
    empty_df = make_df(spark, [], **LEAF_TYPES)
    result = verify_documents(build_manifest(single_df), single_df)
    assert to_tuples(result) == [
        (*row[:2], *[hash_leaf(row)] * 3, [], hash_leaf(row), True)
    ]
    empty_manifest = build_manifest(empty_df)
    assert (
        empty_manifest.root is None
        and verify_documents(empty_manifest, empty_df).isEmpty()
    )
