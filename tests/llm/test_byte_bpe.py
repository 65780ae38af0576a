import base64
import os
import random
import re
from hashlib import sha256
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken

from tests.checks import index_by, get_executed_plan, to_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    documents,
    make_df,
    prose,
    with_conflicting_columns,
)
from tillbook.llm import queries
from tillbook.llm.byte_bpe import (
    SPLIT_PATTERN,
    decode_documents,
    encode_documents,
    load_ranks,
)


@pytest.fixture(scope="module")
def ranks_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], queries.BYTE_VOCABULARY)


@pytest.fixture(scope="module")
def tokenizer(ranks_file):
    return load_ranks(str(ranks_file))


@pytest.fixture(scope="module")
def other_library(ranks_file) -> tiktoken.Encoding:
    lines = map(bytes.split, ranks_file.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_query_matches_tiktoken_and_round_trips(spark, tables, texts, other_library):
    expected = {}
    for doc_id, text in texts.items():
        ids = other_library.encode_ordinary(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )
        expected[doc_id] = (len(ids), *digests)
    result = queries.byte_bpe_round_trip(spark, tables)
    assert index_by(result, *result.columns) == expected


def test_query_plan_includes_token_offsets(spark, tables):
    plan = get_executed_plan(queries.byte_bpe_round_trip(spark, tables))
    assert re.search(r"MapInArrow .*starts#\d+, ends#\d+", plan)


def test_edge_case_texts_round_trip_with_correct_offsets(
    spark, tokenizer, other_library
):
    rng = random.Random(1)
    parts = [*" \t\n\r\x0b\x1c\x85  　'sé1²!—語😀́", " ", "  ", "'ll", "the", "aa"]
    texts = [*EDGE_CASE_TEXTS, prose(1, 20_000, "fr"), " " * 500, "=" * 999]
    texts += ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(500)]
    encoded = encode_documents(documents(spark, texts), tokenizer)
    for doc_id, ids, starts, ends in to_tuples(encoded):
        text = texts[doc_id] or ""
        assert ids == other_library.encode_ordinary(text)
        byte_to_char = [
            index for index, character in enumerate(text) for _ in character.encode()
        ]
        byte_offsets = [
            0,
            *accumulate(map(len, other_library.decode_tokens_bytes(ids))),
        ]
        assert starts == [byte_to_char[offset] for offset in byte_offsets[:-1]]
        assert ends == [byte_to_char[offset - 1] + 1 for offset in byte_offsets[1:]]
    decoded = index_by(decode_documents(encoded, tokenizer), "doc_id", "text")
    assert decoded == {doc_id: text or "" for doc_id, text in enumerate(texts)}


def test_whitespace_merges_are_independent_of_next_row(spark, tmp_path):
    tokens = [*(bytes([value]) for value in range(256)), b"  "]
    lines = (
        f"{base64.b64encode(token).decode()} {rank}\n"
        for rank, token in enumerate(tokens)
    )
    (tmp_path / "ranks").write_text("".join(lines))
    docs = (
        documents(spark, ["a  ", "b", "a  ", "", "c", "a  "]).coalesce(1).sort("doc_id")
    )
    ids = index_by(
        encode_documents(docs, load_ranks(str(tmp_path / "ranks"))), "doc_id", "ids"
    )
    assert ids[0] == ids[2] == ids[5] == [ord("a"), 256]


def test_decode_replaces_truncated_characters_and_unknown_ids(
    spark, tokenizer, other_library
):
    ids = other_library.encode_ordinary("a𓀀")
    id_lists = [ids, ids[:-1], [ids[0], None, -1, 10**6], None]
    encoded = make_df(
        spark, list(enumerate(id_lists)), doc_id=pa.int64(), ids=pa.list_(pa.int32())
    )
    decoded = index_by(
        decode_documents(encoded, tokenizer), "doc_id", "text", "decoded"
    )
    assert [decoded[n][0] for n in range(4)] == ["a𓀀", "a�", "a" + "�" * 3, ""]
    assert decoded[1][1] == other_library.decode_bytes(ids[:-1])


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, tokenizer):
    null_docs = with_conflicting_columns(
        make_documents_df(spark, [(None, None, None)] * 2), "ids", "decoded"
    )
    encoded = encode_documents(null_docs, tokenizer, round_trip=True)
    assert to_tuples(encoded) == [(None, [], [], [], b"")] * 2
    assert encode_documents(documents(spark, []), tokenizer).isEmpty()
