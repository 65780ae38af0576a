"""Tests for secret scanning. All credentials and keys are synthetic and grant no access."""

import base64
import json
import random
import re
import textwrap
from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.checks import index_by, to_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, documents
from tillbook.llm import queries, secret_scan
from tillbook.llm.key_formats import private_key
from tillbook.llm.secret_scan import (
    BASE_KINDS,
    find_spans,
    redact_secrets,
    scan_documents,
)

random_bytes = random.Random(1).randbytes


def encode_der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    length = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2)
    return bytes([tag]) + length + body


def encode_ssh_strings(*parts: bytes) -> bytes:
    return b"".join(len(part).to_bytes(4) + part for part in parts)


def b64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def b64_wrapped(data: bytes, line_break: str = "\n") -> str:
    return line_break.join(textwrap.wrap(b64(data), 64))


def make_jwt(header: dict, signature_length: int) -> str:
    parts = (
        json.dumps(header).encode(),
        b'{"sub": "nobody"}',
        random_bytes(signature_length),
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


ALGORITHM_IDENTIFIER = encode_der(0x30, encode_der(6, b"\x2b\x65\x70"))
RSA_KEY = encode_der(
    0x30, encode_der(2, b"\0"), *(encode_der(2, random_bytes(65)) for _ in range(8))
)
EC_KEY = encode_der(
    0x30,
    encode_der(2, b"\1"),
    encode_der(4, random_bytes(32)),
    encode_der(0xA0, encode_der(6, random_bytes(8))),
)
PKCS8_KEY = encode_der(
    0x30,
    encode_der(2, b"\0"),
    ALGORITHM_IDENTIFIER,
    encode_der(4, encode_der(4, random_bytes(32))),
)
PUBLIC_KEY = encode_der(0x30, ALGORITHM_IDENTIFIER, encode_der(3, random_bytes(65)))
OPENSSH_KEY = b"".join(
    [
        b"openssh-key-v1\0"
        + encode_ssh_strings(b"none", b"none", b"")
        + (1).to_bytes(4),
        encode_ssh_strings(
            encode_ssh_strings(b"ssh-ed25519", random_bytes(32)),
            b"samesame" + random_bytes(120),
        ),
    ]
)
OPENSSH_PREFIX = b64(OPENSSH_KEY[:21])
PEM_KEY = f"-----BEGIN PRIVATE KEY-----\n{b64_wrapped(PKCS8_KEY)}\n-----END PRIVATE KEY-----\n"


def expected_base_spans(text: str | None, with_names: bool = False) -> list[tuple]:
    patterns = [
        (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
            2,
            6,
        ),
        ("AKIA[A-Z0-9]+", 0, 20),
        ("[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span(0 if with_names else group))
        for kind, (pattern, group, min_length) in zip(BASE_KINDS, patterns)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def find_validated_secrets(text: str) -> list[tuple]:
    return [
        (kind, text[start:end])
        for kind, start, end in find_spans(text)
        if kind not in BASE_KINDS
    ]


def test_query_matches_expected_counts_and_spans(spark, tables, texts):
    expected = {}
    for doc_id, text in texts.items():
        spans = expected_base_spans(text, with_names=True)
        counts = (sum(span[0] == kind for span in spans) for kind in BASE_KINDS)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected[doc_id] = (
            *counts,
            sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
    result_df = queries.secret_scan(spark, tables)
    assert index_by(result_df, *result_df.columns) == expected


def test_assignment_span_starts_at_credential_name(spark, tmp_path):
    expected_by_text = {
        f'😀 Token = "{"0f" * 12}"': (1, 0, 1, "assign:2:35,hex:11:35"),
        f"my_APIKEY:AKIA{'Z' * 16}": (1, 1, 0, "assign:3:30,access:10:30"),
        "password=short secret':abcdef": (1, 0, 0, "assign:15:29"),
        None: (0, 0, 0, ""),
    }
    documents(spark, list(expected_by_text)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = queries.secret_scan(spark, str(tmp_path))
    assert index_by(result_df, *result_df.columns) == {
        doc_id: (
            *counts,
            sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
        for doc_id, (*counts, serialized_spans) in enumerate(expected_by_text.values())
    }


@pytest.mark.parametrize(
    ("kind", "secret"),
    [
        ("der_key", b64(RSA_KEY)),
        ("der_key", b64_wrapped(RSA_KEY)),
        ("der_key", b64_wrapped(RSA_KEY, "\\n")),
        ("der_key", b64_wrapped(RSA_KEY, " ")),
        ("der_key", b64_wrapped(EC_KEY, "\r\n    ")),
        ("der_key", b64(PKCS8_KEY)),
        ("der_key", PKCS8_KEY.hex().upper()),
        ("openssh_key", b64_wrapped(OPENSSH_KEY)),
        ("wrapped_key", b64(PEM_KEY.encode())),
        ("signed_token", make_jwt({"alg": "HS256"}, 32)),
        ("signed_token", make_jwt({"typ": "JWT", "alg": "RS256"}, 256)),
    ],
    ids=lambda value: value[:12],
)
def test_detects_exact_secret_span(kind, secret):
    for prefix, suffix in [
        ("😀 -----\n", "\n-----"),
        ("é ", "\nprose goes on"),
        ('"\\n', '"'),
    ]:
        assert find_validated_secrets(prefix + secret + suffix) == [(kind, secret)]


@pytest.mark.parametrize("size", [50_000, 3_000_000])
def test_detects_very_large_keys(size):
    openssh = OPENSSH_KEY[: OPENSSH_KEY.index(b"samesame") - 4] + encode_ssh_strings(
        b"samesame" + random_bytes(size)
    )
    body = (
        encode_der(2, b"\0")
        + ALGORITHM_IDENTIFIER
        + b"\x04\x83"
        + size.to_bytes(3)
        + random_bytes(size)
    )
    pkcs8 = b"\x30\x83" + len(body).to_bytes(3) + body
    pem = PEM_KEY.replace(b64_wrapped(PKCS8_KEY), b64(pkcs8)).encode()
    keys = [
        ("openssh_key", b64(openssh)),
        ("der_key", b64(pkcs8)),
        ("wrapped_key", b64(pem)),
    ]
    for kind, secret in [*keys, ("der_key", "0x" + pkcs8.hex())]:
        assert find_validated_secrets(f"see {secret}, there") == [(kind, secret)]


@pytest.mark.parametrize(
    "word", ["Mary", "30", "MIL//wIBAA", "LS0tLS1CRUdJTiBB", OPENSSH_PREFIX]
)
def test_decoded_byte_count_scales_linearly_with_text_length(monkeypatch, word):
    decoded_counts = Counter()
    original_getitem = secret_scan._LazyDecodedBytes.__getitem__

    def counting_getitem(data, byte_slice):
        decoded_counts[word_count] += len(range(*byte_slice.indices(len(data))))
        return original_getitem(data, byte_slice)

    monkeypatch.setattr(secret_scan._LazyDecodedBytes, "__getitem__", counting_getitem)
    for word_count in (10_000, 25_000, 40_000):
        assert find_validated_secrets("A" * 40 + f" {word}" * word_count) == []
    assert decoded_counts[40_000] - decoded_counts[25_000] == pytest.approx(
        decoded_counts[25_000] - decoded_counts[10_000]
    )
    assert 0 < decoded_counts[40_000] <= 200 * 40_000


def test_detects_single_line_pem_and_adjacent_keys():
    text = PEM_KEY.replace("\n", "") + f" {b64(PKCS8_KEY)} {b64(RSA_KEY)}"
    assert find_validated_secrets(text) == [
        ("der_key", b64(key)) for key in (PKCS8_KEY, PKCS8_KEY, RSA_KEY)
    ]


@pytest.mark.parametrize(
    "lookalike",
    [
        b64_wrapped(PUBLIC_KEY),
        b64_wrapped(RSA_KEY[:-9]),
        b64_wrapped(RSA_KEY[:8] + b"\x40" + RSA_KEY[9:]),
        b64_wrapped(OPENSSH_KEY.replace(b"samesame", b"sameelse")),
        "M" + b64(random_bytes(300)),
        make_jwt({"alg": "HS256"}, 33),
        make_jwt({"alg": "none"}, 32),
        make_jwt({"alg": ["HS256"]}, 32),
    ],
    ids=range(8),
)
def test_ignores_public_keys_and_malformed_secrets(lookalike):
    assert find_validated_secrets(f"see {lookalike} here") == []


text_fragments = [
    "Token",
    "api_KEY",
    "toKen",
    "=",
    ": ",
    "'",
    " ",
    "AKIA",
    "A" * 15,
    "0f" * 11,
    "abc",
    "é",
]


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([*text_fragments, "\n", "M", "30", "ey", "."])).map(
        "".join
    ),
    st.binary(),
)
def test_patterns_and_parsers_on_arbitrary_input(text, data):
    assert [
        span for span in find_spans(text) if span[0] in BASE_KINDS
    ] == expected_base_spans(text)
    assert private_key(b"\x30" + data[:6]) is None


def test_scans_and_redacts_edge_case_rows(spark):
    text_with_secrets = f'é token = "{"ab" * 20}" and AKIA{"Z" * 16}, {PEM_KEY}'
    clean_texts = [
        *(text for text in EDGE_CASE_TEXTS if not expected_base_spans(text)),
        "z" * 300_000,
        "password=short",
    ]
    rows = [
        *((n, text, None) for n, text in enumerate(clean_texts)),
        *[(None, text_with_secrets, "en")] * 2,
    ]
    documents_df = make_documents_df(spark, rows)
    counts_by_kind = Counter(
        span["kind"]
        for _, spans in to_tuples(scan_documents(documents_df))
        for span in spans
    )
    assert counts_by_kind == {"assign": 2, "hex": 2, "access": 2, "der_key": 2}
    redacted_text = 'é token = "#" and #, ' + PEM_KEY.replace(
        b64_wrapped(PKCS8_KEY), "#"
    )
    expected = [*rows[:-2], *[(None, redacted_text, "en")] * 2]
    assert Counter(to_tuples(redact_secrets(documents_df, "#"))) == Counter(expected)
    assert scan_documents(documents(spark, [])).isEmpty()


def test_redacts_every_checksum_in_large_manifest(spark):
    names = [f"pièce-{number}" for number in range(100_000)]
    manifest = "".join(
        f"{sha256(name.encode()).hexdigest()[:32]} {name}\n" for name in names
    )
    redacted = index_by(
        redact_secrets(documents(spark, {1: manifest}), "#"), "doc_id", "text"
    )
    assert redacted == {1: "".join(f"# {name}\n" for name in names)}
