from __future__ import annotations

import random
from hashlib import sha256

import pytest
import tiktoken
from pyspark.sql import functions as F

from playmart.llm import bpe, queries
from tests.comparing import to_multiset
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, stored_rows


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.from_rank_file(queries.tokenizer_file(queries.RANK_FILE))


@pytest.fixture(scope="module")
def library_ids(vocabulary):
    encoding = tiktoken.Encoding(
        "own",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.mark.parametrize("lexicon_words", [0, 50, 1_000_000])
def test_edge_cases_match_tiktoken_and_round_trip(
    spark, vocabulary, library_ids, lexicon_words
):
    rng = random.Random(1)
    alphabets = (
        "ae",
        ".-",
        " \n",
        "01",
        "哈嗯",
        "ha's ",
        "o.!é1 \t",
        "a é \xa0\u3000\n\x1c",
    )
    random_texts = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in alphabets
        for length in (1, 2, 61, 62, 63, 600)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a" * 100_001,
        "." * 999,
        generate_text(1, 5000),
        generate_text(2, 300).replace(" ", ""),
    ]
    rows = [*enumerate(texts), (None, "no id"), (99, "twice"), (99, "twice")]
    encoded_df = bpe.encode(documents(spark, rows), vocabulary, lexicon_words)
    result = encoded_df.withColumn(
        "decoded", bpe.decode(F.col("ids"), vocabulary)
    ).collect()
    expected = [
        (doc_id, tuple(library_ids(text)), (text or "").encode())
        for doc_id, text in rows
    ]
    assert to_multiset(
        [(row.doc_id, tuple(row.ids), bytes(row.decoded)) for row in result]
    ) == to_multiset(expected)


def test_empty_input(spark, vocabulary):
    assert bpe.encode(documents(spark, []), vocabulary).collect() == []


def test_decode_skips_unknown_token_ids(spark, vocabulary):
    token_ids = F.array(
        *map(
            F.lit, (vocabulary.ranks[b"\xff"], -1, 10**6, None, vocabulary.ranks[b"a"])
        )
    )
    assert (
        spark.range(1)
        .select(bpe.decode(token_ids, vocabulary).alias("text"))
        .first()
        .text
        == b"\xffa"
    )


def test_vocabulary_requires_all_256_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})


def test_byte_pair_tokens_query_matches_tiktoken(spark, small_dir, library_ids):
    expected = [
        (
            doc_id,
            len(token_ids),
            sha256(",".join(map(str, token_ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in stored_rows(small_dir, "documents", "doc_id", "text")
        for token_ids in [library_ids(text)]
    ]
    assert to_multiset(queries.byte_pair_tokens(spark, small_dir)) == to_multiset(
        expected
    )
