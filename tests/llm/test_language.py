from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from playmart.llm import language, queries
from playmart.operators.frames import create_local_df
from tests.comparing import to_multiset, to_tuples
from tests.llm.corpus import (
    documents,
    generate_text,
    stored_rows,
    add_conflicting_columns,
)

# Two synthetic languages; the second is written in two scripts.
LANGUAGE_SYLLABLES = [
    ("one", "ka lo mi ne su ra"),
    ("two", "brz gh yx wq ost"),
    ("two", "жа до пи ку ле"),
]


def fit_model(spark, rows, **kwargs):
    return language.fit(
        add_conflicting_columns(
            create_local_df(spark, rows, "lang string, text string")
        ),
        **kwargs,
    )


def predict_languages(spark, model, texts):
    predictions_df = language.identify_language(
        documents(spark, enumerate(texts)), model
    )
    return [tuple(row.language) for row in predictions_df.orderBy("doc_id").collect()]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(seed, 80, syllables))
        for lang, syllables in LANGUAGE_SYLLABLES
        for seed in range(30)
    ]
    edge_case_rows = [
        (None, "unlabelled"),
        ("three", None),
        ("three", "123"),
        *[rows[0]] * 50,
    ]
    return fit_model(spark, rows + edge_case_rows, texts_per_language=25)


def test_trained_languages_have_unit_norm_centroids(model):
    assert set(model.languages) == {"one", "two"}
    assert np.linalg.norm(model.centroids, axis=0) == pytest.approx(1, abs=1e-3)


@pytest.mark.parametrize("words", [3, 80, 100_000])
def test_classifies_unseen_texts_of_any_length(spark, model, words):
    predictions = predict_languages(
        spark,
        model,
        [
            generate_text(99, words, syllables).upper()
            for _, syllables in LANGUAGE_SYLLABLES
        ],
    )
    assert [(lang, rejected) for lang, _, rejected in predictions] == [
        (lang, False) for lang, _ in LANGUAGE_SYLLABLES
    ]


@pytest.mark.parametrize("points", [1, 2, 3, 4, 50])
def test_predictions_are_independent_of_chunk_size(model, monkeypatch, points):
    texts = [
        "a",
        "ab",
        *(generate_text(7, 40, syllables) for _, syllables in LANGUAGE_SYLLABLES),
    ]
    expected = [model.predict(text, 0.9) for text in texts]
    monkeypatch.setattr(language, "_POINTS_AT_ONCE", points)
    assert [model.predict(text, 0.9) for text in texts] == expected


def test_fits_separate_centroid_per_language_and_script(spark, model):
    assert all(
        score > 0.85
        for _, score, _ in predict_languages(
            spark, model, [generate_text(99, 500, s) for _, s in LANGUAGE_SYLLABLES]
        )
    )


def test_rejects_unknown_language(spark, model):
    [(lang, score, rejected)] = predict_languages(
        spark, model, [generate_text(1, 80, "αβ γο δε φι ψω")]
    )
    assert lang in model.languages and 0 <= score < 0.1 and rejected


@pytest.mark.parametrize("unlearned", ["en", "de"])
def test_rejects_unknown_language_in_known_script(spark, small_dir, unlearned):
    docs_df = queries.read_table(spark, small_dir)
    model = language.fit(docs_df.withColumn("lang", F.nullif("lang", F.lit(unlearned))))
    grouped_predictions = language.identify_language(docs_df, model).groupBy(
        F.col("lang") == unlearned
    )
    rejection_rates = dict(
        grouped_predictions.agg(F.avg(F.col("language.rejected").cast("int"))).collect()
    )
    assert rejection_rates[True] > 0.95 and rejection_rates[False] < 0.01
    # Synthetic text of random letters must also be rejected.
    assert model.predict(
        generate_text(1, 20_000, " ".join("abcdefghijklmnopqrstuvwxyz"))
    )[2]


def test_model_trained_on_few_long_texts_accepts_short_texts(spark, small_dir):
    texts = [
        text
        for lang, text in stored_rows(small_dir, "documents", "lang", "text")
        if lang == "en"
    ]
    model = fit_model(spark, [("en", text) for text in texts if len(text) > 2000][:4])
    assert (
        np.mean(
            [
                model.predict(text[:length])[2]
                for text in texts
                for length in (30, 300, None)
            ]
        )
        < 0.02
    )


def test_texts_without_letters_are_undetermined(spark, model):
    assert (
        predict_languages(spark, model, [None, "", " 12 ½ !? 🙂"])
        == [("und", 0.0, True)] * 3
    )


def test_empty_input(spark, model):
    assert predict_languages(spark, model, []) == []
    assert predict_languages(spark, fit_model(spark, []), ["words", None]) == [
        ("und", 0.0, False),
        ("und", 0.0, True),
    ]


def test_holdout_predictions_are_accurate_without_label_leakage(
    spark, small_dir, tmp_path
):
    labels = dict(stored_rows(small_dir, "documents", "doc_id", "lang"))
    predictions = to_tuples(queries.predicted_languages(spark, small_dir))
    assert {row[:2] for row in predictions} == {
        (n, zlib.crc32(str(n).encode()) % 4 == 2) for n in labels
    }
    assert (
        np.mean(
            [
                lang == labels[doc_id]
                for doc_id, is_holdout, lang, *_ in predictions
                if is_holdout
            ]
        )
        > 0.98
    )
    assert np.mean([rejected for *_, rejected in predictions]) < 0.01

    is_holdout = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    corrupted_label = F.when(is_holdout, "xx").otherwise(F.col("lang"))
    relabelled_df = queries.read_table(spark, small_dir).withColumn(
        "lang", corrupted_label
    )
    relabelled_df.repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    assert to_multiset(
        queries.predicted_languages(spark, str(tmp_path))
    ) == to_multiset(predictions)
