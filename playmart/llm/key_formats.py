"""Structural validation of decoded private keys and signed token headers."""

from __future__ import annotations

import json
import re
from collections.abc import Callable

_SEQUENCE = 0x30
_CONSTRUCTED = 0x20
_LONG_FORM = 0x80
_MAX_NESTING = 16

# Top-level field tags of each DER key format: 02 integer, 04 octet string, 30 sequence; the rest are optional.
_DER_LAYOUTS = {
    "rsa_key": rb"\x02{9}\x30?",
    "dsa_key": rb"\x02{6}",
    "ec_key": rb"\x02\x04\xa0?\xa1?",
    "pkcs8_key": rb"\x02\x30\x04\xa0?[\x81\xa1]?",
}
_VERSIONS = (b"\x00", b"\x01")

# OID prefixes of the PKCS #5 and PKCS #12 password-based encryption schemes.
_PBE_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)

_OPENSSH_MAGIC = b"openssh-key-v1\x00"

# Signature size in bytes for JWT algorithms with fixed-length signatures (RFC 7518).
_SIGNATURE_BYTES = {
    "HS256": 32,
    "HS384": 48,
    "HS512": 64,
    "ES256": 64,
    "ES384": 96,
    "ES512": 132,
}


def detect_key_format(data: bytes) -> str | None:
    """Return the private key format of `data`, or None for anything else, including public keys and certificates."""
    if data.startswith(_OPENSSH_MAGIC):
        return (
            "openssh_key"
            if _openssh_size(lambda offset, size: data[offset : offset + size])
            == len(data)
            else None
        )
    outer = _parse_der_fields(data)
    if not outer or len(outer) > 1 or outer[0][0] != _SEQUENCE:
        return None
    fields = _parse_der_fields(outer[0][1])
    tags = bytes(tag for tag, _ in fields)
    if tags == b"\x30\x04":
        return (
            "encrypted_key" if fields[0][1][2:].startswith(_PBE_OID_PREFIXES) else None
        )
    matches = (
        kind
        for kind, layout in _DER_LAYOUTS.items()
        if re.fullmatch(layout, tags) and fields[0][1] in _VERSIONS
    )
    return next(matches, None)


def read_declared_size(read: Callable[[int, int], bytes]) -> int | None:
    """Return a key's declared total size in bytes using `read(offset, size)`, or None if there is no key header."""
    header = read(0, len(_OPENSSH_MAGIC))
    if header == _OPENSSH_MAGIC:
        return _openssh_size(read)
    if len(header) < 2 or header[0] != _SEQUENCE:
        return None
    num_length_bytes = max(header[1] - _LONG_FORM, 0)
    if not header.startswith((b"\x02", b"\x30"), 2 + num_length_bytes):
        return None
    return (
        2
        + num_length_bytes
        + (
            int.from_bytes(header[2 : 2 + num_length_bytes])
            if num_length_bytes
            else header[1]
        )
    )


def is_signed_token(header: bytes, signature: bytes) -> bool:
    """Return whether the header is a JSON object that names an algorithm and the signature length is valid for it."""
    try:
        fields = json.loads(header)
    except (ValueError, RecursionError):
        return False
    algorithm = fields.get("alg") if isinstance(fields, dict) else None
    if not isinstance(algorithm, str) or algorithm.lower() == "none":
        return False
    return len(signature) == _SIGNATURE_BYTES.get(algorithm, max(len(signature), 32))


def _parse_der_fields(data: bytes, depth: int = 0) -> list[tuple[int, bytes]] | None:
    """Parse DER bytes into (tag, content) pairs. Return None if the lengths are inconsistent at any depth."""
    fields, offset = [], 0
    while offset + 2 <= len(data) and depth < _MAX_NESTING:
        tag = data[offset]
        length = data[offset + 1]
        offset = offset + 2
        if length & _LONG_FORM:
            num_length_bytes = length - _LONG_FORM
            if not 1 <= num_length_bytes <= 4:
                return None
            length = int.from_bytes(data[offset : offset + num_length_bytes])
            offset = offset + num_length_bytes
        content = data[offset : offset + length]
        offset = offset + length
        if (
            offset > len(data)
            or tag & _CONSTRUCTED
            and _parse_der_fields(content, depth + 1) is None
        ):
            return None
        fields.append((tag, content))
    return fields if offset == len(data) else None


def _openssh_size(read: Callable[[int, int], bytes]) -> int | None:
    """Return the size of an OpenSSH key, or None if its key count is not 1.

    The layout is three cipher/KDF strings, the key count, then the public and private keys. Strings are length-prefixed.
    """

    def skip_string(offset: int) -> int:
        return offset + 4 + int.from_bytes(read(offset, 4))

    count_offset = skip_string(skip_string(skip_string(len(_OPENSSH_MAGIC))))
    return (
        skip_string(skip_string(count_offset + 4))
        if int.from_bytes(read(count_offset, 4)) == 1
        else None
    )
