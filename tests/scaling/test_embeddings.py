"""Scaling tests for song embeddings on synthetic data."""

import random

import numpy as np

from playmart.learning.embeddings import song_embeddings
from tests import made_up
from tests.comparing import to_tuples


def _l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_embeddings_match_numpy_reference_without_shuffling_a_vector_per_play(
    spark, no_broadcast, stages_of
):
    play_matrix = np.zeros((3000, 100))
    for session_id in range(len(play_matrix)):
        play_matrix[session_id, random.Random(session_id).sample(range(100), 4)] = 1
    songs = [made_up.song(song_id=f"s{n:02}", title=f"s{n:02}") for n in range(100)]
    events = [
        made_up.event(sessionid=session_id, song=f"s{n:02}")
        for session_id, n in np.argwhere(play_matrix).tolist()
    ]
    history = made_up.history(spark, events, songs)
    with stages_of() as stages:
        actual = [vector for _, vector in sorted(to_tuples(song_embeddings(history)))]
    assert sum(
        stage.shuffleWriteBytes() + stage.outputBytes() for stage in stages
    ) < 200 * len(events)

    initial_vectors_df = history.catalog.selectExpr(
        "song_id", *(f"double(xxhash64(song_id, 'axis_{n}'))" for n in range(32))
    )
    vectors = np.array([row[1:] for row in sorted(initial_vectors_df.collect())])
    for _ in range(3):
        vectors = _l2_normalize(play_matrix.T @ _l2_normalize(play_matrix @ vectors))
    assert np.allclose(
        actual, _l2_normalize(vectors - vectors.sum(axis=0) / 101), atol=1e-5
    )
