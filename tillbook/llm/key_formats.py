"""Detect private keys and signed tokens by validating their structure."""

import json
import re
from typing import Protocol

# Single-letter codes for DER tags.
_TAG_LETTERS = {
    0x02: "i",  # integer
    0x03: "b",  # bit string
    0x04: "o",  # octet string
    0x05: "n",  # null
    0x06: "d",  # object identifier
    0x30: "S",  # sequence
    0xA0: "P",  # first optional field
    0xA1: "Q",  # second optional field
}
_CONSTRUCTED = 0x20
_MAX_DEPTH = 12

# DER tag patterns of the private key formats, where v is a version number of 0 or 1.
_KEY_OUTLINE = re.compile(
    r"""S\((?:
        v[iv]{8}(?:S\(.*\))?          # RSA, PKCS #1
      | v[iv]{5}                      # DSA
      | vo(?:P\(.*\))?(?:Q\(b\))?     # elliptic curve, SEC 1
      | vS\(d.*\)o.*                  # any algorithm, PKCS #8
      | S\(dS\(.*\)\)o                # encrypted PKCS #8
    )\)""",
    re.VERBOSE,
)

_OPENSSH_MAGIC = b"openssh-key-v1\0"

# Valid signature sizes, in bytes, for each JSON Web Signature algorithm.
_RSA_SIZES = range(128, 2049)
_SIGNATURE_SIZES = {
    "HS256": [32],
    "HS384": [48],
    "HS512": [64],
    "ES256": [64],
    "ES256K": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
    **{
        f"{family}{bits}": _RSA_SIZES
        for family in ("RS", "PS")
        for bits in (256, 384, 512)
    },
}


class Sliceable(Protocol):
    """Any object that returns bytes when sliced. The parsers read only headers."""

    def __len__(self) -> int: ...

    def __getitem__(self, part: slice, /) -> bytes: ...


def private_key(data: Sliceable) -> tuple[str, int] | None:
    """Return the format and size of the private key at the start of ``data``, or None."""
    try:
        if data[: len(_OPENSSH_MAGIC)] == _OPENSSH_MAGIC:
            return "openssh_key", _find_openssh_end(data)
        outline, end = _parse_der_outline(data, 0, len(data), _MAX_DEPTH)
    except ValueError:
        return None
    return ("der_key", end) if _KEY_OUTLINE.fullmatch(outline) else None


def is_signed_token(header: bytes, signature: bytes) -> bool:
    """Check whether the signature length is valid for the algorithm in the token's header."""
    try:
        fields = json.loads(header)
    except (ValueError, RecursionError):
        return False
    algorithm = fields.get("alg") if isinstance(fields, dict) else None
    return len(signature) in _SIGNATURE_SIZES.get(str(algorithm), [])


def _parse_der_outline(
    data: Sliceable, start: int, limit: int, max_depth: int
) -> tuple[str, int]:
    """Return the tag outline and end offset of the element at ``start``. Children must fill it."""
    if start + 2 > limit or max_depth == 0:
        raise ValueError("no room for an element")
    tag, length = data[start : start + 2]
    start += 2
    if length >= 0x80:
        length_octets = length - 0x80
        length = int.from_bytes(data[start : start + length_octets])
        start += length_octets
    end = start + length
    if end > limit:
        raise ValueError("an element overruns its parent")
    letter = _TAG_LETTERS.get(tag, "?")
    if not tag & _CONSTRUCTED:
        return (
            "v"
            if letter == "i" and length == 1 and data[start:end] <= b"\1"
            else letter
        ), end
    children = []
    while start < end:
        child, start = _parse_der_outline(data, start, end, max_depth - 1)
        children.append(child)
    return f"{letter}({''.join(children)})", end


def _find_openssh_end(data: Sliceable) -> int:
    """Parse cipher, KDF, KDF options, one public key and private section; return the end offset."""
    cipher = header_field = _locate_ssh_string(data, len(_OPENSSH_MAGIC))
    for _ in ("derivation", "options"):
        header_field = _locate_ssh_string(data, header_field.stop)
    key_count = int.from_bytes(data[header_field.stop : header_field.stop + 4])
    public_key = _locate_ssh_string(data, header_field.stop + 4)
    key_type = _locate_ssh_string(data, public_key.start)
    private_section = _locate_ssh_string(data, public_key.stop)
    # An unencrypted private section starts with two identical check integers.
    check_ints = data[
        private_section.start : min(private_section.start + 8, private_section.stop)
    ]
    is_encrypted = len(cipher) != 4 or data[cipher.start : cipher.stop] != b"none"
    has_type = key_type and key_type.stop <= public_key.stop
    if (
        key_count != 1
        or not has_type
        or not private_section
        or not (is_encrypted or check_ints[:4] == check_ints[4:])
    ):
        raise ValueError("not a private key")
    return private_section.stop


def _locate_ssh_string(data: Sliceable, start: int) -> range:
    """Return the byte range of the payload of the length-prefixed string at ``start``."""
    end = start + 4 + int.from_bytes(data[start : start + 4])
    if end > len(data):
        raise ValueError("a string overruns its container")
    return range(start + 4, end)
