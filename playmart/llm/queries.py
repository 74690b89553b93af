"""Queries that run the corpus operators on a dataset directory with production parameters. Large outputs are hashed."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import (
    bpe,
    language,
    packing,
    secret_scan,
    simhash,
    suffix_dedup,
    url_filter,
    vector_search,
)
from playmart.llm.exact_dedup import DedupStream
from playmart.llm.url_filter import ALLOW, BLOCK, Rule

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a vocabulary file in `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 50-byte substring that occurs in an earlier document and return per-document statistics."""
    return suffix_dedup.remove_duplicate_substrings(
        read_table(spark, data_dir), window=50
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def byte_pair_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and the decoded bytes."""
    vocabulary = bpe.Vocabulary.from_rank_file(tokenizer_file(RANK_FILE, tokenizer_dir))
    return bpe.encode(read_table(spark, data_dir), vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2(bpe.decode(F.col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 4-word shingles and its group, linking pairs within Hamming distance 4."""
    groups_df = simhash.near_duplicate_groups(
        read_table(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other vectors by integer inner product for each vector whose id is divisible by 50."""
    vectors_df = vector_search.quantize(
        read_table(spark, data_dir, "embeddings"), scale=256
    )
    return vector_search.top_k(
        vectors_df.filter(F.col("vec_id") % 50 == 0), vectors_df, k=5
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the documents."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs_df = read_table(spark, data_dir)
    predictions_df = language.identify_language(
        docs_df.select("doc_id", "text"), language.fit(docs_df.filter(~is_held_out))
    )
    return predictions_df.select("doc_id", is_held_out.alias("held_out"), "language.*")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the document with the highest id as kept."""
    groups_df = DedupStream(spark, f"{data_dir}/documents.parquet").catch_up().groups()
    return groups_df.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets: plain pattern matches, plus structurally validated keys and tokens."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return secret_scan.scan(
        read_table(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PLAIN_KINDS
        ),
        F.sha2(format_findings(filter_by_kind(*secret_scan.PLAIN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_findings(F.col("secrets")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by the rules that match its URL or one of its aliases."""
    return url_filter.classify_pages(read_table(spark, data_dir, "pages"), URL_RULES)


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4096-token training sequences and return one row per document piece."""
    tokenizer_path = tokenizer_file(PACKING_TOKENIZER, tokenizer_dir)
    pieces_df = packing.pack_documents(
        read_table(spark, data_dir),
        tokenizer_path,
        END_OF_DOCUMENT,
        packing.PackingConfig(4096),
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "padding",
    )
