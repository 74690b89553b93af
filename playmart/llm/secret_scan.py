"""Secret detection using three simple regex rules plus structural validation of key and token candidates.

A candidate is any base64 or hex sequence, single-line or wrapped, or three such sequences joined by dots. Candidates
are decoded and parsed (see `key_formats`), so private keys are detected even without PEM armor, and images and
checksums are not mistaken for keys. The scan is a single pass over the texts and needs no shuffle.
"""

from __future__ import annotations

import base64
import re
from array import array
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.expressions import text_or_empty
from playmart.llm.key_formats import (
    read_declared_size,
    is_signed_token,
    detect_key_format,
)
from playmart.operators.sizing import repartition_if_small
from playmart.tasks import ship_package

# Maps each regex-only finding kind to (pattern, capture group, minimum length of that group).
_PLAIN_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
PLAIN_KINDS = tuple(_PLAIN_RULES)

_BASE64_CHAR = "[A-Za-z0-9+/_-]"
_SEPARATOR = r"(?:\s|\\[rn])++"
_PEM_BLOCK = re.compile(
    r"-----BEGIN ([A-Z0-9 ]++)-----([A-Za-z0-9+/=\s\\]++)-----END \1-----"
)
_LINE = re.compile(rf"\\[rn]|({_BASE64_CHAR}++={{0,2}})")
_JWT = re.compile(
    rf"(e(?<!{_BASE64_CHAR}e)[wy][\w-]{{8,}}+)\.[\w-]*+\.([\w-]++)", re.ASCII
)

# Key prefixes in base64 and hex: a DER sequence, the OpenSSH magic string, or the dashes of an encoded PEM header.
_BASE64_STARTS = [*(f"M{char}" for char in "ABCDEFGHI"), "b3BlbnNzaC", "LS0tLS"]
_HEX_STARTS = ["30", "6f70656e737368", "2d2d2d2d2d"]
_BASE64_START, _HEX_START = (
    "|".join(map(f"(?:{_SEPARATOR})?".join, prefixes))
    for prefixes in (_BASE64_STARTS, _HEX_STARTS)
)
_KEY_START = re.compile(f"{_BASE64_START}|(?P<hex>(?i:{_HEX_START}))")

# Matches a line starting with a key prefix and all encoded lines that follow it, regardless of line width.
_LINES = re.compile(
    rf"(?=[{''.join(prefix[0] for prefix in _BASE64_STARTS + _HEX_STARTS)}])(?:(?<!{_BASE64_CHAR})|(?<=\\[rn]))"
    rf"(?={_KEY_START.pattern}){_BASE64_CHAR}++(?:{_SEPARATOR}{_BASE64_CHAR}++)*+={{0,2}}"
)

_FINDINGS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)

Finding = tuple[str, int, int]


def scan(docs: DataFrame, output_col: str = "secrets") -> DataFrame:
    """Scan the full `text` of each row and add the findings (kind, start, end) as `output_col`.

    Offsets are in code points, with an exclusive end. Findings are sorted by start, then by kind, with `PLAIN_KINDS`
    first in their listed order. Findings of different kinds may overlap. Null or empty text has no findings. Rows are
    scanned independently, so duplicate rows get the same result and empty input gives empty output. Other columns
    pass through, and an existing `output_col` is overwritten.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def find_secrets_udf(texts: pa.Array) -> pa.Array:
        return pa.array([_find_secrets(text.as_py()) for text in texts], _FINDINGS_TYPE)

    return repartition_if_small(docs).withColumn(
        output_col, find_secrets_udf(text_or_empty())
    )


def redact(
    docs: DataFrame, output_col: str = "redacted", mask: str = "[SECRET]"
) -> DataFrame:
    """Add `output_col` containing `text` with each `scan` finding masked. Overlapping findings share one mask.

    The column is null when there are no findings, including for null or empty text. Runtime is linear in text length,
    regardless of the number of findings. Duplicate rows, empty input and other columns are handled as in `scan`.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("string")
    def mask_secrets_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_mask_secrets(text.as_py(), mask) for text in texts], texts.type
        )

    return repartition_if_small(docs).withColumn(
        output_col, mask_secrets_udf(text_or_empty())
    )


def _mask_secrets(text: str, mask: str) -> str | None:
    clean_segments, cursor = [], 0
    for _, start, end in _find_secrets(text):
        if start >= cursor:
            clean_segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return mask.join([*clean_segments, text[cursor:]]) if clean_segments else None


def _find_secrets(text: str) -> list[Finding]:
    regex_findings = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in _PLAIN_RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    pem_keys = list(_find_pem_keys(text))
    bare_keys = [
        key
        for key in _find_bare_keys(text)
        if not any(start <= key[1] < end for _, start, end in pem_keys)
    ]
    return sorted(
        [*regex_findings, *pem_keys, *bare_keys, *_find_signed_tokens(text)],
        key=lambda finding: finding[1],
    )


def _find_pem_keys(text: str) -> Iterator[Finding]:
    for block in _PEM_BLOCK.finditer(text):
        if kind := detect_key_format(_from_base64(re.sub(_SEPARATOR, "", block[2]))):
            yield kind, *block.span()


def _find_bare_keys(text: str) -> Iterator[Finding]:
    for candidate in _LINES.finditer(text):
        yield from dict.fromkeys(_KeyCandidate(text, *candidate.span()).keys())


class _KeyCandidate:
    """Concatenated encoded lines that may contain keys. `digit_bits` is 4 for hex and 6 for base64."""

    def __init__(self, text: str, start: int, end: int):
        self._digits = re.sub(_SEPARATOR, "", text[start:end]).rstrip("=")
        self._starts = array("q")
        self._ends = array("q")
        self._borders = array("q", [0])
        for line in _LINE.finditer(text, start, end):
            if line[1]:
                self._starts.append(line.start())
                self._ends.append(line.end())
                self._borders.append(self._borders[-1] + len(line[1].rstrip("=")))

    def keys(self) -> Iterator[Finding]:
        """Yield keys spanning one or more complete lines. A key's last line can only be determined by parsing it."""
        pem_starts = defaultdict(list)
        for start in self._borders:
            if not (prefix_match := _KEY_START.match(self._digits, start)):
                continue
            digit_bits = 4 if prefix_match["hex"] else 6
            read = partial(self._read, start, digit_bits)
            if read(0, 4) == b"----":
                pem_starts[digit_bits, start * digit_bits % 8].append(start)
            elif size := read_declared_size(read):
                end = start + _encoded_length(size, digit_bits)
                if self._borders[bisect_right(self._borders, end) - 1] == end and (
                    kind := detect_key_format(read(0, size))
                ):
                    yield kind, *self._span(start, end)
        for (digit_bits, _), line_starts in pem_starts.items():
            yield from self._encoded_armours(line_starts, digit_bits)

    def _encoded_armours(
        self, line_starts: list[int], digit_bits: int
    ) -> Iterator[Finding]:
        """Yield keys from re-encoded PEM blocks or key and certificate bundles, which are common in config files.

        The lines at `line_starts` begin with a PEM header and share a byte alignment, so one decode covers them all.
        """
        cursor = base_offset = line_starts[0]
        encoded = self._digits[base_offset:]
        encoded = encoded[: _encoded_length(len(encoded) * digit_bits // 8, digit_bits)]
        # The candidate includes any words between or after the PEM blocks, and these may not be valid hex.
        decoded = (
            _from_hex(re.sub("[^0-9a-fA-F]", "0", encoded))
            if digit_bits == 4
            else _from_base64(encoded)
        )
        for kind, start, end in _find_pem_keys(decoded.decode("latin-1")):
            key_start = base_offset + start * 8 // digit_bits
            bundle_start = line_starts[bisect_right(line_starts, key_start) - 1]
            key_start = bundle_start if bundle_start >= cursor else key_start
            cursor = base_offset + _encoded_length(end, digit_bits)
            yield kind, *self._span(key_start, cursor)

    def _read(self, start: int, digit_bits: int, offset: int, size: int) -> bytes:
        """Read up to `size` decoded bytes at byte `offset` of the data that begins at digit `start`."""
        # Align to three bytes, which is a whole number of digits in both encodings.
        skip = offset % 3
        end = min(offset + size, (len(self._digits) - start) * digit_bits // 8)
        encoded = self._digits[
            start
            + _encoded_length(offset - skip, digit_bits) : start
            + _encoded_length(end, digit_bits)
        ]
        return (_from_hex if digit_bits == 4 else _from_base64)(encoded)[skip:]

    def _span(self, start: int, end: int) -> tuple[int, int]:
        """Return the source text span of the lines containing the given digit range."""
        return (
            self._starts[bisect_right(self._borders, start) - 1],
            self._ends[bisect_left(self._borders, end) - 1],
        )


def _encoded_length(num_bytes: int, digit_bits: int) -> int:
    return -(-num_bytes * 8 // digit_bits)


def _find_signed_tokens(text: str) -> Iterator[Finding]:
    for token in _JWT.finditer(text):
        if is_signed_token(_from_base64(token[1]), _from_base64(token[2])):
            yield "signed_token", *token.span()


def _from_hex(encoded: str) -> bytes:
    return (
        bytes.fromhex(encoded) if re.fullmatch("(?:[0-9a-fA-F]{2})++", encoded) else b""
    )


def _from_base64(encoded: str) -> bytes:
    """Decode standard or URL-safe base64, with or without padding. Return empty bytes for invalid input."""
    try:
        return base64.urlsafe_b64decode(encoded + "==")
    except ValueError:
        return b""
