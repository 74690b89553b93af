"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last return the
columns of `documents`. Null text is treated as empty and dropped in the first stage; duplicate rows are dropped in the
second. Extra columns pass through, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import exact_dedup, language, packing, secret_scan, simhash
from playmart.llm.expressions import unique_column_name
from playmart.llm.queries import (
    END_OF_DOCUMENT,
    PACKING_TOKENIZER,
    read_table,
    tokenizer_file,
)
from playmart.session import configured, materialize, scratch_folder
from playmart.tasks import get_small_batch_settings


def _set_small_batch_size(spark: SparkSession) -> None:
    """Apply the small-batch settings. Stages are evaluated lazily, so a standalone call leaves them set on the session."""
    for key, value in get_small_batch_settings(spark).items():
        spark.conf.set(key, value)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on the document labels and drop documents that match no known language."""
    _set_small_batch_size(spark)
    prediction_col = unique_column_name(docs, "language")
    return (
        language.identify_language(docs, language.fit(docs), output=prediction_col)
        .filter(~F.col(prediction_col)["rejected"])
        .drop(prediction_col)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the highest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates using SimHash, keeping the document with the lowest id in each group."""
    _set_small_batch_size(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update `n_chars`. Documents without secrets are unchanged."""
    _set_small_batch_size(spark)
    redacted_col = unique_column_name(docs, "redacted")
    masked = secret_scan.redact(docs, redacted_col).withColumn(
        "text", F.coalesce(redacted_col, "text")
    )
    if "n_chars" in docs.columns:
        masked = masked.withColumn(
            "n_chars", F.coalesce(F.length(redacted_col), "n_chars")
        )
    return masked.drop(redacted_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences, returning one row per segment with its token ids and their checksum."""
    _set_small_batch_size(spark)
    segments = packing.pack_documents(
        docs,
        tokenizer_file(PACKING_TOKENIZER),
        END_OF_DOCUMENT,
        packing.PackingConfig(4096),
    )
    return segments.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    with configured(spark, get_small_batch_settings(spark)), scratch_folder(
        spark, "corpus"
    ) as scratch_dir:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir), scratch_dir)
        return materialize(final_stage(spark, docs, sf_dir))
