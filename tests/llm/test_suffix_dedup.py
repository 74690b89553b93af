from __future__ import annotations

import random
import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm import fragments, queries, suffix_dedup
from playmart.llm.arrays import select_id_and_bytes
from tests.comparing import to_multiset
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, stored_rows


def brute_force_dedup(rows, window):
    """Yield the expected (doc_id, n_bytes, spans, kept) for each row by indexing every byte window in a dict."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_id_by_window = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for start in range(len(text) - window + 1):
            min_doc_id_by_window.setdefault(text[start : start + window], doc_id)
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if (
                doc_id is not None
                and min_doc_id_by_window[text[start : start + window]] < doc_id
            ):
                duplicate_mask[start : start + window] = b"\1" * window
        spans = tuple(match.span() for match in re.finditer(b"\x01+", duplicate_mask))
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


def assert_equals_brute_force(spark, rows, window, **kwargs):
    result = suffix_dedup.remove_duplicate_substrings(
        documents(spark, rows), window, **kwargs
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in result
    ]
    assert to_multiset(actual) == to_multiset(list(brute_force_dedup(rows, window)))


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=20, max_size=300),
    st.integers(1, 20),
)
def test_radix_sort_returns_exactly_the_repeated_windows_in_order(
    values, prefix_length
):
    windows = [
        bytes(values[start : start + prefix_length])
        for start in range(len(values) - prefix_length + 1)
    ]
    starts, group_ids = suffix_dedup.group_suffixes_by_prefix(
        np.array(values, np.uint8), np.arange(len(windows)), prefix_length
    )
    repeated = sorted({window for window in windows if windows.count(window) > 1})
    expected = sorted(
        (repeated.index(window), start)
        for start, window in enumerate(windows)
        if window in repeated
    )
    assert list(zip(group_ids.tolist(), starts.tolist())) == expected


@pytest.mark.parametrize("window", [2, 11, 20])
def test_two_letter_alphabet_matches_brute_force(spark, window):
    rng = random.Random(window)
    rows = [
        (doc_id, "".join(rng.choices("aé", k=rng.randrange(200))))
        for doc_id in range(-20, 20)
    ]
    assert_equals_brute_force(spark, rows, window)


def test_edge_cases_match_brute_force(spark):
    passage = generate_text(1, 30)
    long_text = generate_text(2, 60_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (-(2**63), f"{passage} {passage}"),
        (2**63 - 1, f"before {passage} after"),
        (None, passage),
        (20, passage[:49]),
        (21, passage[:50]),
        (21, passage[:50]),
        (22, long_text),
        (23, f"shifted {long_text[100_000:300_000]}"),
        (24, "a" * 300_000),
        (25, "b" + "a" * 200_000),
    ]
    assert_equals_brute_force(spark, rows, 50)


def test_empty_input(spark):
    assert_equals_brute_force(spark, [], 50)


def make_docs_with_common_phrase(num_docs):
    return [
        (
            n,
            f"{generate_text(n % 900, 12)} All rights reserved by us. {generate_text(-n, 12)}",
        )
        for n in range(num_docs)
    ]


def test_splitting_hot_anchors_preserves_results(spark):
    assert_equals_brute_force(
        spark, make_docs_with_common_phrase(1200), 50, shard_bytes=8000
    )


def test_duplicates_and_common_phrases_do_not_cause_shard_skew(spark):
    rows = [
        *make_docs_with_common_phrase(2000),
        *((n, generate_text(7, 30)) for n in range(2000, 3000)),
    ]
    texts_df = select_id_and_bytes(documents(spark, rows))

    def compute_max_shard_fraction(hot_anchors):
        shuffle_blocks = pa.Table.from_batches(
            suffix_dedup._partition_fragments(
                texts_df.toArrow().to_batches(), 50, 200, hot_anchors
            )
        )
        shard_sizes = np.zeros(200)
        for block in shuffle_blocks.to_pylist():
            if block["body"]:
                shard_sizes[block["shard"]] += len(
                    fragments.decompress_fragments(block["header"], block["body"])
                )
        return shard_sizes.max() / shard_sizes.sum()

    assert compute_max_shard_fraction(np.empty(0, np.int64)) > 0.05
    assert (
        compute_max_shard_fraction(suffix_dedup._find_hot_anchors(texts_df, 50, 2000))
        < 0.01
    )


def test_repeated_passages_query_matches_brute_force(spark, small_dir):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force_dedup(
            stored_rows(small_dir, "documents", "doc_id", "text"), 50
        )
    ]
    assert to_multiset(queries.repeated_passages(spark, small_dir)) == to_multiset(
        expected
    )
