"""Detect credentials in text using pattern matching and structural validation.

Three regexes detect password assignments, access key ids and long hex strings. In addition, every
base64 or hex run is a candidate, but is reported only if it decodes to the structure of a private
key or signed token (see ``key_formats``). This excludes certificates, public keys, images and
random strings, and detects keys even without PEM armour.

Documents are scanned independently, with no shuffle. Candidates are decoded lazily as the parser
follows their length fields, so keys can be any size and rejecting a non-key takes only a few bytes.
"""

import base64
import binascii
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col

from tillbook.llm.columns import nest_row, unnest_row
from tillbook.llm.key_formats import is_signed_token, private_key

# Tie-break order for spans with the same start offset.
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "der_key", "openssh_key", "wrapped_key", "signed_token")

Span = tuple[str, int, int]

_SECRET_NAMES = "password|passwd|secret|token|api_?key"
_ASSIGNMENT = re.compile(
    rf"""({_SECRET_NAMES})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_MIN_ASSIGNED_LENGTH = 6
_ACCESS_KEY = re.compile("AKIA[A-Z0-9]{16,}")
_HEX = re.compile("[0-9a-f]{24,}")

# Encoded keys are often line-wrapped. The line breaks are escaped in JSON and become spaces in
# text extracted from a page.
_BREAK = re.compile(r"(?:\r?\n|(?:\\r)?\\n)[ \t]*| ")
_BASE64_RUN = re.compile(
    rf"(?:\\n|KEY-----)?([\w+/-]{{40,}}(?:(?:{_BREAK.pattern})[\w+/-]+)*+={{0,2}})",
    re.ASCII,
)
_HEX_PREFIX = re.compile("(?:0x)?(?=[0-9A-Fa-f]{40})")
_HEX_DIGITS = re.compile("[0-9A-Fa-f]*")
_TOKEN = re.compile(
    r"(?:(?<![\w-])|(?<=\\n))(e[wy][\w-]{10,})\.([\w-]*)\.([\w-]{40,})", re.ASCII
)
_ARMOUR = re.compile(rb"-----BEGIN [A-Z ]+-----([^-]+)-----END [A-Z ]+-----\r?\n?")
_ARMOUR_DASHES = 20
# Base64 prefixes of a DER sequence, an OpenSSH key and PEM armour, then hex DER sequence prefixes.
_KEY_PREFIXES = ("M", "b3BlbnNzaC1rZXk", "LS0tLS1CRUdJTi", "30", "0x30")

# Every secret contains a match for this pattern, so other texts can be filtered out in bulk.
_PREFILTER_PATTERN = (
    rf"(?i:{_SECRET_NAMES})[\"']? *[:=]|AKIA|[0-9a-f]{{24}}|[\w+/-]{{40}}"
)

_SPANS = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)


def scan_documents(docs: DataFrame, with_names: bool = False) -> DataFrame:
    """Return ``doc_id`` and secret ``spans`` (``kind``, ``start``, ``end``) for each input row.

    Offsets are zero-based code points, with an exclusive end. Spans are sorted by start and then in
    ``KINDS`` order; spans of different kinds may overlap. An assignment's span covers its value,
    or everything from the name to the end of the value if ``with_names`` is set.

    Null or empty texts have no spans, and long texts are scanned in full. Null and duplicate ids
    are passed through, other columns are ignored, and empty input gives no rows.
    """
    return docs.select("doc_id", secret_spans(col("text"), with_names).alias("spans"))


def redact_secrets(docs: DataFrame, placeholder: str = "[SECRET]") -> DataFrame:
    """Replace each secret in ``text`` with ``placeholder``, preserving all rows and columns.

    Overlapping spans are replaced by a single placeholder. Null text stays null.
    """

    # Return null for unchanged texts to avoid serialising them back from Python.
    @arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        redacted: list[str | None] = [None] * len(texts)
        for row_index, text in _find_candidate_texts(texts):
            if spans := find_spans(text):
                redacted[row_index] = placeholder.join(_split_around_spans(text, spans))
        return pa.array(redacted, pa.string())

    text = coalesce(redact("text"), "text").alias("text")
    return unnest_row(nest_row(docs, "text").select("row", text), col("text"))


def secret_spans(text: Column, with_names: bool = False) -> Column:
    """Return the secret spans of a text column, as described in ``scan_documents``."""

    @arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def scan(texts: pa.Array) -> pa.Array:
        spans: list[list[Span]] = [[]] * len(texts)
        for row_index, text in _find_candidate_texts(texts):
            spans[row_index] = find_spans(text, with_names)
        return pa.array(spans, _SPANS)

    return scan(text)


def find_spans(text: str, with_names: bool = False) -> list[Span]:
    """Return the secret spans in a text, sorted by start offset and then in ``KINDS`` order."""
    spans = [*_pattern_spans(text, with_names), *_key_spans(text), *_token_spans(text)]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def _find_candidate_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    """Yield the row index and text of each row that matches the prefilter."""
    row_indices = pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    ).to_pylist()
    return ((row_index, texts[row_index].as_py()) for row_index in row_indices)


def _pattern_spans(text: str, with_names: bool) -> Iterator[Span]:
    for match in _ASSIGNMENT.finditer(text):
        if len(match[2]) >= _MIN_ASSIGNED_LENGTH:
            yield "assign", *match.span(0 if with_names else 2)
    yield from (("access", *match.span()) for match in _ACCESS_KEY.finditer(text))
    yield from (("hex", *match.span()) for match in _HEX.finditer(text))


def _token_spans(text: str) -> Iterator[Span]:
    for match in _TOKEN.finditer(text):
        if is_signed_token(_from_base64(match[1]), _from_base64(match[3])):
            yield "signed_token", *match.span()


def _key_spans(text: str) -> Iterator[Span]:
    """Yield spans of keys that start a line of an encoded run, sized by their length fields."""
    for run in _BASE64_RUN.finditer(text):
        lines = _BREAK.split(run[1])
        line_starts = [
            run.start(1),
            *(
                run.start(1) + line_break.end()
                for line_break in _BREAK.finditer(run[1])
            ),
        ]
        digits = "".join(lines)
        offset, remaining = 0, 0
        for line, line_start in zip(lines, line_starts):
            if remaining <= 0 and line.startswith(_KEY_PREFIXES):
                kind, remaining = _match_key_at(digits, offset) or (None, 0)
                key_start = line_start
            if 0 < remaining <= len(line):
                yield kind, key_start, line_start + remaining
            offset = offset + len(line)
            remaining = remaining - len(line)


@dataclass(frozen=True)
class _LazyDecodedBytes:
    """A view of the bytes encoded in ``digits[start:]`` that decodes only the requested slices."""

    digits: str
    start: int
    decode: Callable[[str], bytes]
    # Number of bytes per group of four encoded characters.
    group_bytes: int

    def __len__(self) -> int:
        padding = self.digits[-2:].count("=")
        return (len(self.digits) - padding - self.start) * self.group_bytes // 4

    def __getitem__(self, part: slice) -> bytes:
        byte_start, byte_end, _ = part.indices(len(self))
        group_index, group_offset = divmod(byte_start, self.group_bytes)
        encoded_end = self.start + 4 * -(-byte_end // self.group_bytes)
        return self.decode(self.digits[self.start + 4 * group_index : encoded_end])[
            group_offset:
        ][: byte_end - byte_start]


def _match_key_at(digits: str, start: int) -> tuple[str, int] | None:
    """Return the kind and encoded length of the key at ``start``, or None if there is no key."""
    if hex_prefix := _HEX_PREFIX.match(digits, start):
        kind, n_bytes = private_key(
            _LazyDecodedBytes(digits, hex_prefix.end(), bytes.fromhex, 2)
        ) or (None, 0)
        end = hex_prefix.end() + 2 * n_bytes
        return (
            kind
            and _HEX_DIGITS.fullmatch(digits, hex_prefix.end(), end)
            and (kind, end - start)
        )
    data = _LazyDecodedBytes(digits, start, _from_base64, 3)
    key_match = private_key(data) or _match_armoured_key(data)
    if not key_match:
        return None
    length = -(-4 * key_match[1] // 3)
    return key_match[0], length + digits.count("=", start + length, start + length + 2)


def _match_armoured_key(data: _LazyDecodedBytes) -> tuple[str, int] | None:
    """Match a PEM private key file that was itself base64-encoded, as in configuration files."""
    if (prefix := data[:11]) != b"-----BEGIN ":
        return None
    # PEM has no length field, so decode until the closing dashes and line break are included.
    while prefix[:-2].count(b"-") < _ARMOUR_DASHES and len(prefix) < len(data):
        prefix = data[: 2 * len(prefix)]
    pem_match = _ARMOUR.match(prefix)
    if pem_match and private_key(
        _from_base64(b"".join(pem_match[1].split()).decode("latin-1"))
    ):
        return "wrapped_key", pem_match.end()
    return None


def _from_base64(digits: str) -> bytes:
    """Decode standard or URL-safe base64 with optional padding. Return empty bytes on failure."""
    digits = digits.rstrip("=")
    trimmed = digits[:-1] if len(digits) % 4 == 1 else digits
    try:
        return base64.urlsafe_b64decode(trimmed + "==")
    except (binascii.Error, ValueError):
        return b""


def _split_around_spans(text: str, spans: list[Span]) -> Iterator[str]:
    """Yield the text before, between and after the spans, treating overlapping spans as one."""
    max_end = 0
    for _, start, end in spans:
        if start >= max_end:
            yield text[max_end:start]
        max_end = max(max_end, end)
    yield text[max_end:]
