"""Tests for secret scanning. All credentials are fake: the keys are well-formed structures filled with random bytes."""

from __future__ import annotations

import base64
import random
import re
import textwrap
from hashlib import sha256

from pyspark.sql import functions as F

from playmart.llm import queries, secret_scan
from tests.comparing import to_multiset
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, stored_rows


def random_bytes(size):
    return random.Random(size).randbytes(size)


def encode_der(tag, *parts):
    content = b"".join(parts)
    length = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2)
    )
    return bytes([tag]) + length + content


def encode_length_prefixed(*strings):
    return b"".join(len(string).to_bytes(4) + string for string in strings)


KEYS = {
    "rsa_key": encode_der(
        0x30, encode_der(2, b"\0"), *(encode_der(2, random_bytes(64)) for _ in range(8))
    ),
    "dsa_key": encode_der(
        0x30, encode_der(2, b"\0"), *(encode_der(2, random_bytes(41)) for _ in range(5))
    ),
    "ec_key": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, random_bytes(32)),
        encode_der(0xA0, encode_der(6, random_bytes(8))),
    ),
    "pkcs8_key": encode_der(
        0x30,
        encode_der(2, b"\0"),
        encode_der(0x30, encode_der(6, b"+ep")),
        encode_der(4, encode_der(4, random_bytes(32))),
    ),
    "encrypted_key": encode_der(
        0x30,
        encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))),
        encode_der(4, random_bytes(200)),
    ),
    "openssh_key": b"openssh-key-v1\0"
    + encode_length_prefixed(b"none", b"none", b"")
    + b"\0\0\0\1"
    + encode_length_prefixed(random_bytes(51), random_bytes(136)),
}


def b64(data):
    return base64.b64encode(data).decode()


def armoured(data, newline="\n"):
    return newline.join(
        [
            "-----BEGIN PRIVATE KEY-----",
            *textwrap.wrap(b64(data), 64),
            "-----END PRIVATE KEY-----",
        ]
    )


def make_jwt(header, signature_size):
    parts = (header.encode(), b'{"sub":"nobody"}', random_bytes(signature_size))
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def scan_findings(spark, texts):
    scanned_df = secret_scan.scan(documents(spark, enumerate(texts))).orderBy("doc_id")
    return [list(map(tuple, row.secrets)) for row in scanned_df.collect()]


def scan_validated_findings(spark, texts):
    return [
        [finding for finding in findings if finding[0] not in secret_scan.PLAIN_KINDS]
        for findings in scan_findings(spark, texts)
    ]


def expected_plain_findings(text):
    keyword_pattern = re.sub(
        "[a-z]",
        lambda letter: f"[{letter[0]}{letter[0].upper()}]",
        "password|passwd|secret|token|api_?key",
    )
    assignment_matches = re.finditer(
        rf"""({keyword_pattern})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text
    )
    findings = [
        ("assign", *match.span()) for match in assignment_matches if len(match[2]) >= 6
    ]
    findings += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    findings += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(findings, key=lambda finding: finding[1])


def test_plain_patterns_match_reference_on_edge_cases(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        '🙂 "API_KEY" : "abc.def" apikey=short passwd=\'sixsix\'',
        "secret: token = abcdefgh, ſecret=abcdefgh, toKen=abcdefgh",
        f"AKIA{'X' * 15} AKIA{'1' * 30} {'a' * 23} {'f' * 24} token={'0' * 24}",
        f"{generate_text(1, 100_000)} password=hunter22",
        "M" * 500_000,
        "ey" * 250_000,
    ]
    assert scan_findings(spark, texts) == [
        expected_plain_findings(text or "") for text in texts
    ]


def test_detects_keys_in_every_encoding(spark):
    encoders = [
        armoured,
        lambda key: armoured(key, "\\n"),
        lambda key: armoured(key, "\r\n  "),
        b64,
        bytes.hex,
        lambda key: key.hex().upper(),
        lambda key: "\n".join(textwrap.wrap(b64(key), 64)),
        lambda key: b64(armoured(key).encode()),
    ]
    cases = [(kind, encode(key)) for kind, key in KEYS.items() for encode in encoders]
    cases += [
        ("signed_token", make_jwt('{"alg":"HS256"}', 32)),
        ("signed_token", make_jwt('{ "alg": "RS256"}', 256)),
    ]
    texts = [f"é🙂 {secret} and more" for _, secret in cases]
    assert scan_validated_findings(spark, texts) == [
        [(kind, 3, 3 + len(secret))] for kind, secret in cases
    ]


def test_detects_keys_at_any_line_width(spark):
    key_variants = [
        (kind, data)
        for kind, key in KEYS.items()
        for data in (key, armoured(key).encode())
    ]
    encoded_keys = [
        (kind, encoded)
        for kind, data in key_variants
        for encoded in (b64(data).rstrip("="), data.hex().upper())
    ]
    layouts = [(1, "\n"), (2, " "), (7, "\\n"), (32, "\n"), (39, "\r\n  ")]
    cases = [
        (kind, separator.join(textwrap.wrap(encoded, width)))
        for kind, encoded in encoded_keys
        for width, separator in layouts
    ]
    texts = [f"MAY 30 {secret} and more" for _, secret in cases]
    assert scan_validated_findings(spark, texts) == [
        [(kind, 7, 7 + len(secret))] for kind, secret in cases
    ]


def test_detects_and_redacts_all_keys_in_large_encoded_bundle(spark):
    certificates = [
        armoured(random_bytes(900 + n)).replace("PRIVATE KEY", "CERTIFICATE")
        for n in range(40)
    ]
    bundle = b64(
        "\n".join(
            [*certificates, armoured(KEYS["rsa_key"]), armoured(KEYS["ec_key"])]
        ).encode()
    )
    wrapped = "\n".join(textwrap.wrap(bundle, 76))
    single_line_findings, (first, second) = scan_validated_findings(
        spark, [f"tls: {bundle} end", f"{wrapped} end"]
    )
    assert single_line_findings == [
        ("rsa_key", 5, 5 + len(bundle)),
        ("ec_key", 5, 5 + len(bundle)),
    ]
    assert (first[0], second[0], second[2]) == (
        "rsa_key",
        "ec_key",
        len(wrapped),
    ) and second[1] <= first[2] + 1
    assert (
        secret_scan.redact(documents(spark, [(1, f"tls: {bundle} end")]), mask="#")
        .first()
        .redacted
        == "tls: # end"
    )


def test_detects_large_key_without_pem_headers(spark):
    secret = b64(
        encode_der(
            0x30,
            encode_der(2, b"\0"),
            *(encode_der(2, random_bytes(4000)) for _ in range(8)),
        )
    )
    assert scan_validated_findings(spark, [secret]) == [[("rsa_key", 0, len(secret))]]


def test_ignores_public_keys_and_malformed_credentials(spark):
    public_key = encode_der(
        0x30, encode_der(0x30, encode_der(6, b"+ep")), encode_der(3, random_bytes(33))
    )
    wrong_inner_length = KEYS["ec_key"][:-9] + b"\x07" + KEYS["ec_key"][-8:]
    invalid_private_keys = [
        random_bytes(300),
        public_key,
        wrong_inner_length,
        *(key[:-1] for key in KEYS.values()),
    ]
    texts = [
        encode(data)
        for data in invalid_private_keys
        for encode in (armoured, b64, bytes.hex)
    ]
    texts += [
        make_jwt('{"alg":"none"}', 32),
        make_jwt('{"alg":"HS256"}', 20),
        make_jwt('{"typ":"JWT"}', 32),
        make_jwt('{"alg', 32),
    ]
    assert scan_validated_findings(spark, texts) == [[]] * len(texts)


def test_redaction_masks_overlapping_findings_once(spark):
    texts = [None, "clean", f"é token={'a' * 30}, {'b' * 24}", "password=abcdefg end"]
    redacted_df = secret_scan.redact(
        documents(spark, [*enumerate(texts), (1, "clean")]), mask="#"
    )
    output_text_df = redacted_df.select(F.coalesce("redacted", "text"))
    assert to_multiset(output_text_df) == to_multiset(
        [(None,), ("clean",), ("clean",), ("é #, #",), ("# end",)]
    )
    assert to_multiset(
        redacted_df.filter("redacted IS NOT NULL").select("doc_id")
    ) == to_multiset([(2,), (3,)])


def test_redacts_long_text_with_many_secrets(spark):
    docs_df = documents(spark, [(1, "é token=abcdef\n")]).withColumn(
        "text", F.repeat("text", 200_000)
    )
    assert (
        secret_scan.redact(docs_df, mask="#").select("redacted").first()[0]
        == "é #\n" * 200_000
    )


def test_empty_input(spark):
    assert scan_findings(spark, []) == []
    assert secret_scan.redact(documents(spark, [])).collect() == []


def test_secret_spans_query_matches_reference(spark, small_dir):
    expected = []
    for doc_id, text in stored_rows(small_dir, "documents", "doc_id", "text"):
        findings = expected_plain_findings(text)
        counts = [
            sum(finding[0] == kind for finding in findings)
            for kind in secret_scan.PLAIN_KINDS
        ]
        spans = ",".join(f"{kind}:{start}:{end}" for kind, start, end in findings)
        expected.append((doc_id, *counts, sha256(spans.encode()).hexdigest(), spans))
    assert to_multiset(queries.secret_spans(spark, small_dir)) == to_multiset(expected)
