"""Language identification with a nearest-centroid classifier.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. Spherical k-means fits several
centroids per language to cover different scripts or genres. A text is assigned the language of the centroid with the
highest cosine similarity, and is rejected if it is much further from it than similarly sized texts in that language.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.expressions import text_or_empty
from playmart.operators.joins import lookup_join
from playmart.operators.ranking import top_per_group
from playmart.operators.sizing import repartition_if_small
from playmart.session import materialize, scratch_folder
from playmart.tasks import Batches, map_batches, ship_package

UNDETERMINED = "und"

# A centroid takes 256 KB. With four per language, this caps the broadcast model at 512 MB.
MAX_LANGUAGES = 512

_FEATURE_BITS = 16
_FEATURES = 2**_FEATURE_BITS
_LONGEST_GRAM = 4
_SPACE = ord(" ")

# Longer texts are processed in chunks of this many code points to avoid holding or sorting all n-grams at once.
_POINTS_AT_ONCE = 2**16

# 2^32 divided by the golden ratio, the standard constant for multiplicative hashing.
_MULTIPLIER = np.uint32(0x9E3779B1)

# Prefix lengths, in characters, used to calibrate cutoffs for short texts even if all training texts are long.
_OPENINGS = [2**power for power in range(2, 12)]

# Each cutoff uses at least this many distances, and a quantile that is robust to a few incorrect labels.
_LEAST_DISTANCES = 40
_QUANTILE = 0.95

# A text must reach this fraction of the similarity (1 - distance) at that quantile, allowing for names and noise.
_LEAST_CLOSENESS = 0.35

_PREDICTION = pa.struct(
    [("lang_pred", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())]
)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: IDF weights, unit-length centroids (one per column), and the language of each centroid.

    `cutoffs` holds each language's maximum accepted distance, indexed by the bit length of the distinct feature count.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    cutoffs: dict[str, list[float]]

    @cached_property
    def _reach(self) -> np.ndarray:
        """Upper bounds on cosine similarity with each centroid. Row n - 1 applies to texts with n distinct features."""
        return np.sqrt(
            np.cumsum(np.square(np.sort(self.centroids, axis=0)[::-1]), axis=0)
        )

    def predict(
        self, text: str | None, max_distance: float | None = None
    ) -> tuple[str, float, bool]:
        features, counts = _count_ngrams(text)
        if not len(features) or not self.languages:
            return UNDETERMINED, 0.0, not len(features)
        lang, score, distance = self.nearest(
            features, _normalized_tfidf(features, counts, self.idf)
        )
        if max_distance is None:
            max_distance = self.cutoffs[lang][len(features).bit_length()]
        return lang, score, distance > max_distance

    def nearest(
        self, features: np.ndarray, weights: np.ndarray
    ) -> tuple[str, float, float]:
        """Return the language, cosine similarity and distance of the centroid nearest to a sparse unit vector."""
        similarities = weights @ self.centroids.take(features, axis=0)
        nearest_index = int(similarities.argmax())
        distance = (
            1
            - similarities[nearest_index]
            / self._reach[len(features) - 1, nearest_index]
        )
        return (
            self.languages[nearest_index],
            min(float(similarities[nearest_index]), 1.0),
            float(distance),
        )


def fit(
    train_df: DataFrame, centroids_per_language: int = 4, texts_per_language: int = 1000
) -> LanguageModel:
    """Fit a model on the `text` and `lang` columns, ignoring rows with a null language or no letters.

    Document frequencies are computed over all labelled rows. Each language's centroids and cutoffs are fitted on at
    most `texts_per_language` distinct, untruncated texts, sampled by hash.
    """
    spark = train_df.sparkSession
    train_df = train_df.select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    )
    train_df = train_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    with scratch_folder(spark, "languages") as scratch_dir:
        hashes_df = train_df.groupBy("lang", F.xxhash64("text").alias("draw")).count()
        hashes_df = materialize(hashes_df, scratch_dir)
        lang_counts_df = hashes_df.groupBy("lang").agg(
            F.sum("count").alias("texts"), F.count("*").alias("draws")
        )
        lang_counts_df = materialize(lang_counts_df, scratch_dir)
        num_texts, num_languages = lang_counts_df.agg(
            F.sum("texts"), F.count("*")
        ).first()
        if num_languages > MAX_LANGUAGES:
            raise ValueError(
                f"`lang` has {num_languages} values; a model holds at most {MAX_LANGUAGES}"
            )
        idf = _compute_idf(train_df, num_texts or 0)

        # Hashes are uniformly distributed, so their values estimate rank well enough to drop most rows before ranking.
        estimated_rank = (F.col("draw") / 2.0**64 + 0.5) * F.col("draws")
        hashes_df = lookup_join(hashes_df, lang_counts_df, ["lang"]).filter(
            estimated_rank < 1.2 * texts_per_language + 50
        )
        sampled_df = top_per_group(hashes_df, ["lang"], ["draw"], texts_per_language)
        max_hashes_df = materialize(
            sampled_df.groupBy("lang").agg(F.max("draw").alias("last_draw")),
            scratch_dir,
        )
        candidates_df = lookup_join(
            train_df.withColumn("draw", F.xxhash64("text")), max_hashes_df, ["lang"]
        )
        schema = (
            "lang string, draw long, features binary, weights binary, opening string"
        )
        vectors_df = map_batches(
            candidates_df.filter("draw <= last_draw"), _vectorize_texts, schema, idf=idf
        ).distinct()

        def fit_language(vectors: pa.Table) -> pa.Table:
            sorted_vectors = vectors.sort_by("draw")
            clusters = _fit_spherical_kmeans(sorted_vectors, centroids_per_language)
            return clusters.append_column(
                "cutoffs",
                pa.array(
                    [_calibrate_cutoffs(sorted_vectors, centroids_per_language, idf)]
                    * len(clusters)
                ),
            )

        schema = "lang string, centroid binary, cutoffs array<double>"
        centroid_rows = (
            vectors_df.groupBy("lang").applyInArrow(fit_language, schema).collect()
        )
    centroid_rows.sort()
    cutoffs = {row.lang: row.cutoffs for row in centroid_rows}
    return LanguageModel(
        idf,
        _centroid_matrix([row.centroid for row in centroid_rows]),
        [row.lang for row in centroid_rows],
        cutoffs,
    )


def identify_language(
    docs_df: DataFrame,
    model: LanguageModel,
    max_distance: float | None = None,
    output: str = "language",
) -> DataFrame:
    """Add a struct column `output` with `lang_pred`, `score` and `rejected`, computed from the full `text`.

    The score is the cosine similarity to the nearest centroid. Short texts cannot score highly against any centroid,
    so distance is defined as 1 - score / (best possible score at that size). A text is rejected if its distance exceeds
    `max_distance`, which defaults to the model's cutoff for that language and size.

    Null texts and texts with no letters are labelled `und` with score 0 and rejected. An empty model labels every text
    `und` but rejects no others. Rows are classified independently, so duplicates get the same result and empty input
    returns no rows. Other columns pass through; an existing `output` column is replaced.
    """
    ship_package(docs_df.sparkSession)
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                broadcast_model.value.predict(text.as_py(), max_distance)
                for text in texts
            ],
            _PREDICTION,
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    return repartition_if_small(docs_df).withColumn(
        output, predict.asNondeterministic()(text_or_empty())
    )


@cache
def _letter_lookup_table() -> np.ndarray:
    """Return a table that maps letters to themselves and all other code points to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return np.where(
        np.char.isalpha(code_points.view("U1")), code_points, np.uint32(_SPACE)
    )


def _count_ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's hashed n-gram features and their counts. Runs of non-letters collapse to a single space."""
    code_points = _letter_lookup_table().take(
        np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le"), np.uint32)
    )
    is_letter = code_points != _SPACE
    if not is_letter.any():
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    code_points = code_points[np.append(True, is_letter[1:] | is_letter[:-1])]
    if len(code_points) <= _POINTS_AT_ONCE:
        return np.unique(_extract_ngram_features(code_points, 0), return_counts=True)
    counts = np.zeros(_FEATURES, np.int64)
    for start in range(0, len(code_points), _POINTS_AT_ONCE):
        counts += np.bincount(
            _extract_ngram_features(code_points, start), minlength=_FEATURES
        )
    return np.flatnonzero(counts).astype(np.uint32), counts[counts > 0]


def _extract_ngram_features(code_points: np.ndarray, start: int) -> np.ndarray:
    """Return the feature index of every n-gram that begins in the chunk at `start`."""
    code_points = code_points[start : start + _POINTS_AT_ONCE + _LONGEST_GRAM - 1]
    ngram_hashes = [code_points * _MULTIPLIER]
    for length in range(1, _LONGEST_GRAM):
        ngram_hashes.append(
            (ngram_hashes[-1][:-1] ^ code_points[length:]) * _MULTIPLIER
        )
    return np.concatenate([hashes[:_POINTS_AT_ONCE] for hashes in ngram_hashes]) >> (
        32 - _FEATURE_BITS
    )


def _normalized_tfidf(
    features: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
    return weights / np.linalg.norm(weights)


def _compute_idf(train_df: DataFrame, texts: int) -> np.ndarray:
    partial_counts_df = map_batches(
        repartition_if_small(train_df.select("text")),
        _count_document_frequencies,
        "feature long, texts long",
    )
    totals = (
        partial_counts_df.groupBy("feature")
        .agg(F.sum("texts").alias("texts"))
        .toArrow()
    )
    frequencies = np.zeros(_FEATURES)
    frequencies[totals["feature"].to_numpy()] = totals["texts"].to_numpy()
    return (1 + np.log((1 + texts) / (1 + frequencies))).astype(np.float32)


def _count_document_frequencies(batches: Batches) -> Batches:
    frequencies = np.zeros(_FEATURES, np.int64)
    for batch in batches:
        for text in batch["text"]:
            frequencies[_count_ngrams(text.as_py())[0].astype(np.intp)] += 1
    seen_features = np.flatnonzero(frequencies)
    yield pa.record_batch(
        {"feature": seen_features, "texts": frequencies[seen_features]}
    )


def _vectorize_texts(batches: Batches, idf: np.ndarray) -> Batches:
    """Yield the sparse unit vector and prefix of each distinct text. Both are bounded regardless of text length."""
    seen = set()
    for batch in batches:
        rows = []
        for lang, text_hash, text in zip(
            batch["lang"].to_pylist(), batch["draw"].to_pylist(), batch["text"]
        ):
            if (lang, text_hash) not in seen:
                seen.add((lang, text_hash))
                features, counts = _count_ngrams(text.as_py())
                weights = _normalized_tfidf(features, counts, idf)
                vector = {"features": features.tobytes(), "weights": weights.tobytes()}
                rows.append(
                    {
                        "lang": lang,
                        "draw": text_hash,
                        **vector,
                        "opening": text.as_py()[: _OPENINGS[-1]],
                    }
                )
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def _centroid_matrix(centroids: list[bytes]) -> np.ndarray:
    return np.ascontiguousarray(
        np.frombuffer(b"".join(centroids), np.float32).reshape(-1, _FEATURES).T
    )


def _calibrate_cutoffs(
    texts: pa.Table, max_clusters: int, idf: np.ndarray
) -> list[float]:
    """Compute one language's distance cutoff per size bucket, pooling nearby buckets when samples are too few."""
    buckets, distances = map(
        np.array, zip(*_held_out_distances(texts, max_clusters, idf))
    )
    cutoffs = []
    for bucket in range(_FEATURES.bit_length() + 1):
        gaps = np.abs(buckets - bucket)
        pooled_distances = distances[gaps <= np.sort(gaps)[:_LEAST_DISTANCES][-1]]
        cutoffs.append(
            1 - _LEAST_CLOSENESS * (1 - float(np.quantile(pooled_distances, _QUANTILE)))
        )
    return cutoffs


def _held_out_distances(
    texts: pa.Table, max_clusters: int, idf: np.ndarray
) -> Iterator[tuple[int, float]]:
    """Yield the size bucket and distance for each of one language's texts and their prefixes.

    Uses two-fold cross-validation, because distances are biased low for texts that a centroid was fitted on.
    If there is only one text, it is evaluated against itself.
    """
    folds = texts[: len(texts) // 2], texts[len(texts) // 2 :]
    for train, held_out in [folds, folds[::-1]] if len(texts) > 1 else [(texts, texts)]:
        clusters = _fit_spherical_kmeans(train, max_clusters).to_pydict()
        model = LanguageModel(
            idf, _centroid_matrix(clusters["centroid"]), clusters["lang"], {}
        )
        for text in held_out.to_pylist():
            prefix_ngrams = (
                _count_ngrams(text["opening"][:length])
                for length in _OPENINGS
                if length < len(text["opening"])
            )
            vectors = [
                (ngrams, _normalized_tfidf(ngrams, counts, idf))
                for ngrams, counts in prefix_ngrams
                if len(ngrams)
            ]
            vectors.append(
                (
                    np.frombuffer(text["features"], np.uint32),
                    np.frombuffer(text["weights"], np.float32),
                )
            )
            for features, weights in vectors:
                yield len(features).bit_length(), model.nearest(features, weights)[2]


def _fit_spherical_kmeans(texts: pa.Table, max_clusters: int) -> pa.Table:
    """Run spherical k-means on one language's vectors until convergence, starting from a round-robin assignment."""
    features = [
        np.frombuffer(value, np.uint32) for value in texts["features"].to_pylist()
    ]
    text_indices = np.repeat(
        np.arange(len(texts)), [len(text_features) for text_features in features]
    )
    features = np.concatenate(features).astype(np.intp)
    weights = np.frombuffer(b"".join(texts["weights"].to_pylist()), np.float32)
    assignments = np.arange(len(texts)) % max_clusters
    mean_similarity = -1.0
    while True:
        sums = np.bincount(
            assignments[text_indices] * _FEATURES + features,
            weights,
            max_clusters * _FEATURES,
        ).reshape(max_clusters, -1)
        centroids = [
            (total / np.linalg.norm(total)).astype(np.float32)
            for total in sums
            if total.any()
        ]
        similarities = np.array(
            [
                np.bincount(text_indices, weights * centroid[features], len(texts))
                for centroid in centroids
            ]
        )
        prev_similarity = mean_similarity
        assignments = similarities.argmax(axis=0)
        mean_similarity = similarities.max(axis=0).mean()
        if mean_similarity - prev_similarity < 1e-5:
            return pa.table(
                {
                    "lang": texts["lang"][: len(centroids)],
                    "centroid": [c.tobytes() for c in centroids],
                }
            )
