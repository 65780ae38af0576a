import math
import os
import struct
import zlib
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.checks import assert_same_rows, to_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, documents, prose
from tillbook.llm import queries
from tillbook.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)


def vocabulary(name: str = queries.PACKING_VOCABULARY) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_pieces(rows, capacity: int, tokenizer_path: str) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = []
    encodings = tokenizer.encode_batch(
        [row[1] or "" for row in rows], add_special_tokens=False
    )
    for row, encoding in zip(rows, encodings):
        ids = [*encoding.ids, 1]
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            tokens = ids[start : start + capacity]
            pieces.append(
                (
                    row[0],
                    piece_index,
                    start,
                    len(tokens),
                    struct.pack(f"<{len(tokens)}I", *tokens),
                )
            )
    return pieces


def validate_and_count_sequences(packed_rows: list[tuple], capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity, and return the sequence count.

    Each row must end with (length, <ignored>, sequence_id, offset).
    """
    sequence_lengths = defaultdict(int)
    for *_, length, _, sequence_id, offset in sorted(
        packed_rows, key=lambda row: row[-1]
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_packing_is_lossless_and_near_optimal(spark, tables, texts):
    packed = to_tuples(queries.best_fit_packing(spark, tables))
    pieces = expected_pieces(list(texts.items()), 4096, vocabulary())
    assert_same_rows(
        (row[:5] for row in packed), ((*p[:4], zlib.crc32(p[4])) for p in pieces)
    )
    assert (
        validate_and_count_sequences(packed, 4096)
        <= math.ceil(sum(p[3] for p in pieces) / 4096) + 1
    )


@pytest.mark.parametrize("name", [queries.PACKING_VOCABULARY, "byte_bpe_50k.json"])
def test_splitting_matches_full_text_tokenization_on_edge_cases(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        "x ́y ΟΔΟΣ Σ",
        prose(1, 20_000),
        "\x01 a\x01",
    ]
    rows = [
        *((n, text, None) for n, text in enumerate(texts)),
        *[(None, "twice", None)] * 2,
    ]
    pieces = split_into_pieces(
        make_documents_df(spark, rows), vocabulary(name), 64, end_id=1
    )
    assert_same_rows(to_tuples(pieces), expected_pieces(rows, 64, vocabulary(name)))


def test_packing_is_independent_of_input_partitioning(spark, as_if_huge):
    docs = documents(spark, [prose(n, n % 40) for n in range(150)])
    pieces = split_into_pieces(
        docs.union(docs.filter("doc_id < 3")), vocabulary(), 64, end_id=1
    )
    packed_df, repartitioned_df = (
        pack_pieces(df, 64, 8, 30) for df in (pieces, pieces.repartition(5))
    )
    packed = to_tuples(packed_df)
    assert_same_rows(packed, to_tuples(repartitioned_df))
    assert (
        validate_and_count_sequences(packed, 64)
        < 1.15 * sum(row[3] for row in packed) / 64
    )
    sequences = dict(
        to_tuples(assemble_sequences(packed_df).select("sequence_id", "ids"))
    )
    assert all(
        sequences[s][4 * offset :].startswith(ids) for *_, ids, s, offset in packed
    )


def test_handles_conflicting_columns_invalid_lengths_and_empty_input(spark):
    pieces = spark.range(3).selectExpr("id AS doc_id", "0 AS piece", "id + 1 AS length")
    conflicting_columns = ("row", "lane", "sequence", "sequence_id", "offset")
    packed = pack_pieces(
        pieces.withColumns(dict.fromkeys(conflicting_columns, lit("mine"))), 6
    )
    assert sorted(to_tuples(packed.select(*conflicting_columns))) == [
        (*["mine"] * 3, 0, n) for n in (0, 3, 5)
    ]
    with pytest.raises(ValueError, match="1 to 2 tokens"):
        pack_pieces(pieces, 2)
    assert pack_pieces(
        split_into_pieces(documents(spark, []), vocabulary(), 8, 1), 8
    ).isEmpty()


@settings(deadline=None)
@given(st.lists(st.integers(1, 20)), st.integers(1, 5))
def test_bitset_packer_matches_free_list_reference(lengths, max_open_bins):
    packer, free_list = BestFitPacker(20, max_open_bins), []
    for length in lengths:
        best_fit = min((space for space in free_list if space >= length), default=20)
        if best_fit < 20 or len(free_list) == max_open_bins:
            free_list.remove(best_fit if best_fit < 20 else min(free_list))
        free_list += [best_fit - length] if best_fit > length else []
        assert packer.place(length)[1] == 20 - best_fit
