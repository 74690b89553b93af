"""Scaling tests for song recommendations on synthetic listeners."""

import random
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

from playmart.learning import recommendations, tastes
from playmart.learning.queries import MODEL_CUTOFF_MS
from playmart.operators.frames import create_local_df
from tests import made_up
from tests.comparing import to_tuples

ARTIST_BY_SONG = {f"s{number:03}": f"a{number % 80}" for number in range(800)}
PLAYED_SONGS_BY_USER = {
    str(user): random.Random(user).sample(sorted(ARTIST_BY_SONG), 30)
    for user in range(100)
}


def _collect_recommendations(spark, **options):
    songs = [
        made_up.song(song_id=song, title=song, artist_id=artist)
        for song, artist in ARTIST_BY_SONG.items()
    ]
    events = [
        made_up.event(userid=user, song=song)
        for user, played_songs in PLAYED_SONGS_BY_USER.items()
        for song in played_songs
    ]
    return to_tuples(
        recommendations.recommend_songs(
            made_up.history(spark, events, songs), MODEL_CUTOFF_MS, **options
        )
    )


def test_does_not_shuffle_a_row_per_song_and_favourite_artist(
    spark, no_broadcast, stages_of
):
    with stages_of() as stages:
        assert len(_collect_recommendations(spark)) == 10 * len(PLAYED_SONGS_BY_USER)
    assert max(stage.shuffleWriteRecords() for stage in stages) < 4 * sum(
        map(len, PLAYED_SONGS_BY_USER.values())
    )


def test_partitioned_top_k_matches_brute_force_scoring(spark, monkeypatch):
    monkeypatch.setattr(tastes, "_FANS_PER_SLICE", 5)
    monkeypatch.setattr(recommendations, "_LIST_LENGTH", 8)
    song_counts = Counter(
        (user, ARTIST_BY_SONG[song])
        for user, played_songs in PLAYED_SONGS_BY_USER.items()
        for song in played_songs
    )
    song_counts = create_local_df(
        spark,
        [(*key, n) for key, n in song_counts.items()],
        "user_id string, artist_id string, songs long",
    )
    favourites = to_tuples(tastes.favourite_artists(song_counts, 10))
    artist_weights = Counter()
    song_weights = defaultdict(Counter)
    for user, artist, weight in favourites:
        artist_weights[artist] += weight
        song_weights[artist].update(dict.fromkeys(PLAYED_SONGS_BY_USER[user], weight))
    scores, expected = defaultdict(Counter), []
    for user, artist, weight in favourites:
        for song in song_weights[artist].keys() - PLAYED_SONGS_BY_USER[user]:
            share = Decimal(
                str(
                    float(song_weights[artist][song])
                    / (float(artist_weights[artist]) + 1)
                )
            )
            scores[user][song] += weight * share.quantize(
                Decimal("1e-7"), ROUND_HALF_UP
            )
    for user, user_scores in scores.items():
        top_songs = sorted((-score, song) for song, score in user_scores.items())[:10]
        expected += [
            (user, rank, song, float(-score))
            for rank, (score, song) in enumerate(top_songs, start=1)
        ]
    assert sorted(_collect_recommendations(spark, chart_length=15)) == sorted(expected)
