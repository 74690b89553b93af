"""Tests for the corpus pipeline. The documents, including the password in one of them, are synthetic."""

from __future__ import annotations

import corpus_pipeline
from playmart.operators.frames import create_local_df
from playmart.session import materialize
from tests.llm.corpus import generate_text, add_conflicting_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_removes_only_targeted_content(spark):
    clean_texts = {n: generate_text(n, 2000) for n in range(30)} | {
        30: "Ka lomi.",
        31: generate_text(31, 100_000),
    }
    unknown_language_texts = {
        40: None,
        41: "",
        42: "123 !",
        43: generate_text(1, 80, "αβ γο δε φι ψω"),
    }
    texts = (
        clean_texts
        | unknown_language_texts
        | {
            -1: clean_texts[1],
            50: f"{clean_texts[2]} ka",
            60: f"{generate_text(60, 90)} password=hunter22 ka",
        }
    )
    rows = [
        (n, text, "one" if n < 30 else None, None, text and len(text) or None)
        for n, text in texts.items()
    ]
    docs_df = add_conflicting_columns(create_local_df(spark, [*rows, rows[0]], SCHEMA))
    input_columns = docs_df.columns
    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, ""))
        assert docs_df.columns == input_columns
        doc_ids_by_stage.append(
            sorted(row.doc_id for row in docs_df.select("doc_id").collect())
        )

    assert doc_ids_by_stage == [
        [-1, 0, *clean_texts, 50, 60],
        [*clean_texts, 50, 60],
        [*clean_texts, 60],
        [*clean_texts, 60],
    ]
    expected = clean_texts | {60: f"{generate_text(60, 90)} [SECRET] ka"}
    assert {(row.doc_id, row.text, row.n_chars) for row in docs_df.collect()} == {
        (doc_id, text, len(text)) for doc_id, text in expected.items()
    }
    assert {
        row.doc_id
        for row in corpus_pipeline.pack_sequences(spark, docs_df, "").collect()
    } == set(expected)


def test_empty_input(spark, tmp_path):
    create_local_df(spark, [], SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_retained_documents_are_packed_without_token_loss(spark, small_dir):
    token_counts = (
        corpus_pipeline.run(spark, small_dir)
        .groupBy("doc_id", "doc_tokens")
        .sum("length")
        .collect()
    )
    assert all(
        doc_tokens == packed_tokens for _, doc_tokens, packed_tokens in token_counts
    )
    assert (
        0.8
        < len(token_counts)
        / spark.read.parquet(f"{small_dir}/documents.parquet").count()
        < 0.95
    )
