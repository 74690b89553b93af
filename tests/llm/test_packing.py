from __future__ import annotations

import random
import zlib
from itertools import accumulate, groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playmart.llm import queries
from playmart.llm.packing import PackingConfig, find_optimal_cuts, pack, pack_documents
from playmart.llm.word_tokens import tokenize
from playmart.operators.frames import create_local_df
from tests.comparing import to_multiset, to_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, stored_rows


@pytest.fixture(scope="module")
def tokenizer_file():
    return queries.tokenizer_file(queries.PACKING_TOKENIZER)


def assert_valid_packing(segments, rows, tokenizer_file, sequence_length):
    """Assert that the packed segments reproduce the rows' token IDs in order, and return the padding ratio."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    segments = sorted(
        segments, key=lambda segment: (segment.sequence_id, segment.offset)
    )
    segment_iter = iter(segments)
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        position = 0
        while position < len(token_ids):
            segment = next(segment_iter)
            expected = (
                doc_id,
                position,
                len(token_ids),
                zlib.crc32(token_ids[position : position + segment.length].tobytes()),
            )
            assert (
                segment.doc_id,
                segment.start,
                segment.doc_tokens,
                segment.ids_crc32,
            ) == expected
            position += segment.length
    assert next(segment_iter, None) is None
    padding_lengths = []
    for _, sequence in groupby(segments, lambda segment: segment.sequence_id):
        sequence = list(sequence)
        *offsets, num_tokens = accumulate(
            (segment.length for segment in sequence), initial=0
        )
        assert [
            segment.offset for segment in sequence
        ] == offsets and num_tokens <= sequence_length
        padding_lengths.append(
            0 if num_tokens.bit_count() == 1 else sequence_length - num_tokens
        )
        assert {segment.padding for segment in sequence} == {padding_lengths[-1]}
    return np.mean(padding_lengths) / sequence_length


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(1, 10), st.integers(0, 15)), max_size=40))
def test_optimal_cuts_match_naive_dynamic_programming(steps):
    positions = list(accumulate((gap for gap, _ in steps), initial=0))
    penalties = [0, *(cost for _, cost in steps)]

    def compute_window_cost(start, end):
        return 10 - (end - start) + penalties[positions.index(end)]

    min_costs = {0: 0}
    for end in positions[1:]:
        min_costs[end] = min(
            cost + compute_window_cost(start, end)
            for start, cost in min_costs.items()
            if end - start <= 10
        )
    windows = list(pairwise(find_optimal_cuts(positions, penalties, 10)))
    assert all(end - start <= 10 for start, end in windows)
    assert (
        sum(compute_window_cost(*window) for window in windows)
        == min_costs[positions[-1]]
    )


def test_cuts_prefer_document_then_sentence_boundaries(spark):
    rows = [(1, bytes(4 * 7), [3]), (2, bytes(4 * 6), [2]), (3, bytes(4 * 12), [3, 8])]
    tokenized_df = create_local_df(
        spark, rows, "doc_id long, ids binary, sentence_ends array<int>"
    )
    segments_df = pack(tokenized_df, [], PackingConfig(10, 1, 3, stride=1))
    expected = [(0, 1, 0, 7), (1, 2, 0, 6), (1, 3, 0, 3), (2, 3, 3, 9)]
    assert (
        to_tuples(segments_df.select("sequence_id", "doc_id", "start", "length"))
        == expected
    )


def test_packs_edge_cases_deterministically_across_shards_and_chunks(
    spark, tokenizer_file
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 20_000),
        "no stop " * 3000,
        *(generate_text(seed, seed) for seed in range(150)),
    ]
    rows = [(None, "no id"), (-5, "twice."), (-5, "twice."), *enumerate(texts)]

    def pack_and_collect(docs_df):
        segments_df = pack_documents(
            docs_df,
            tokenizer_file,
            2,
            PackingConfig(100, stretch=3000),
            shard_bytes=30_000,
        )
        return segments_df.selectExpr(
            "* EXCEPT (ids)", "crc32(ids) AS ids_crc32"
        ).collect()

    segments = pack_and_collect(documents(spark, rows))
    assert_valid_packing(segments, rows, tokenizer_file, 100)
    assert to_multiset(
        pack_and_collect(documents(spark, rows[::-1]).coalesce(1))
    ) == to_multiset(segments)


def test_token_ids_match_reference_tokenizer_for_arbitrary_characters(
    spark, tokenizer_file
):
    rng = random.Random(1)
    alphabet = [*map(chr, range(0x600)), *"aZ.,!?;:'s 1" * 60, "<|endoftext|>"]
    text = " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(30_000)
    )
    expected = (
        Tokenizer.from_file(tokenizer_file).encode(text, add_special_tokens=False).ids
    )
    actual = tokenize(documents(spark, [(1, text)]), tokenizer_file, 2).first().ids
    assert np.frombuffer(actual, "<u4").tolist() == [*expected, 2]


def test_sentence_ends_are_token_offsets(spark, tokenizer_file):
    tokenized_df = tokenize(
        documents(spark, [(1, 'a cat. the "dog!" a'), (2, None)]), tokenizer_file, 2
    )
    assert sorted(to_tuples(tokenized_df.select("doc_id", "sentence_ends"))) == [
        (1, [3, 7]),
        (2, []),
    ]


def test_rejects_tokenizer_that_encodes_whitespace(spark):
    with pytest.raises(ValueError, match="white space"):
        tokenize(documents(spark, []), queries.tokenizer_file("byte_bpe_50k.json"), 2)


def test_empty_input(spark, tokenizer_file):
    assert pack_documents(documents(spark, []), tokenizer_file, 2).collect() == []


def test_packed_sequences_query_is_valid_with_low_padding(
    spark, small_dir, tokenizer_file
):
    rows = sorted(stored_rows(small_dir, "documents", "doc_id", "text"))
    assert (
        assert_valid_packing(
            queries.packed_sequences(spark, small_dir).collect(),
            rows,
            tokenizer_file,
            4096,
        )
        < 0.015
    )
