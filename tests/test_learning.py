"""Tests that evaluate the models on held-out weeks and on inputs too small to train on."""

import itertools
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from playmart.functions.dates import HOUR_MS
from playmart.learning import (
    embeddings,
    forecast,
    propensity,
    queries,
    recommendations,
    segments,
    sql,
)
from playmart.learning.queries import FORECAST_CUTOFF_MS, MODEL_CUTOFF_MS
from playmart.sources.dataset import read_history
from tests import made_up
from tests.comparing import run_sql, to_tuples


@pytest.fixture(params=["large_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _before(spark, data_dir, cutoff_ms):
    history = read_history(spark, data_dir)
    return history._replace(events=history.events.filter(F.col("ts") < cutoff_ms))


def _roc_auc(positives, negatives):
    negatives = np.sort(negatives)
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return doubled_ranks.mean() / 2 / len(negatives)


def test_recommendations_are_complete_and_beat_popularity_baseline(
    spark, data_dir, large_dir
):
    train_songs = defaultdict(set)
    holdout_songs = defaultdict(set)
    for user, song, is_holdout in to_tuples(run_sql(sql.SONGS_HEARD, data_dir)):
        (holdout_songs if is_holdout else train_songs)[user].add(song)
    listener_counts = Counter(itertools.chain(*train_songs.values()))
    popular_songs = sorted(
        listener_counts, key=lambda song: (-listener_counts[song], song)
    )

    recs_by_user = defaultdict(list)
    for user, *rec in sorted(to_tuples(queries.song_recommendations(spark, data_dir))):
        recs_by_user[user].append(rec)
    assert recs_by_user.keys() <= train_songs.keys()

    hits = baseline_hits = 0
    for user, played in train_songs.items():
        songs = {song for _, song, _ in recs_by_user[user]}
        scores = [score for _, _, score in recs_by_user[user]]
        assert [rank for rank, _, _ in recs_by_user[user]] == list(
            range(1, min(10, len(popular_songs) - len(played)) + 1)
        )
        assert (
            len(songs) == len(scores)
            and songs.isdisjoint(played)
            and songs <= listener_counts.keys()
        )
        assert scores == sorted(scores, reverse=True)
        hits += len(songs & holdout_songs[user])
        baseline_hits += len(
            holdout_songs[user].intersection(
                itertools.islice(
                    (song for song in popular_songs if song not in played), 10
                )
            )
        )
    if data_dir == large_dir:
        assert hits > 1.5 * baseline_hits


@pytest.mark.parametrize(
    ("query", "outcomes", "least_area"),
    [
        (queries.churn_scores, sql.CHURN_OUTCOMES, 0.70),
        (queries.upgrade_scores, sql.UPGRADE_OUTCOMES, 0.65),
    ],
    ids=["churn", "upgrade"],
)
def test_propensity_scores_exceed_min_auc(
    spark, data_dir, large_dir, query, outcomes, least_area
):
    predictions = to_tuples(query(spark, data_dir))
    assert sorted(row[:2] for row in predictions) == sorted(
        to_tuples(run_sql(outcomes, data_dir))
    )
    assert all(0 <= score <= 1 for _, _, score in predictions)
    if data_dir == large_dir:
        positives, negatives = (
            [score for _, outcome, score in predictions if outcome == label]
            for label in (True, False)
        )
        assert _roc_auc(positives, negatives) > least_area


@pytest.mark.parametrize("model", [propensity.churn_scores, propensity.upgrade_scores])
def test_propensity_scores_have_no_post_cutoff_leakage(spark, small_dir, model):
    histories = (
        read_history(spark, small_dir),
        _before(spark, small_dir, MODEL_CUTOFF_MS),
    )
    full_scores, pre_cutoff_scores = (
        dict(
            to_tuples(model(history.events, MODEL_CUTOFF_MS).select("user_id", "score"))
        )
        for history in histories
    )
    assert full_scores == pytest.approx(pre_cutoff_scores)


def test_segments_have_low_within_cluster_variance(spark, data_dir, large_dir):
    song_counts = dict(to_tuples(run_sql(sql.SONGS_PER_TIME_OF_DAY, data_dir)))
    assignments = to_tuples(queries.listener_segments(spark, data_dir))
    assert sorted(row[:2] for row in assignments) == sorted(
        (user, sum(counts)) for user, counts in song_counts.items()
    )
    if assignments:
        profiles = np.array(
            [np.array(song_counts[user]) / total for user, total, _ in assignments]
        )
        labels = np.array([row[2] for row in assignments])
        assert set(labels) == {0, 1, 2, 3}
        distances = np.array(
            [
                ((profiles - profiles[labels == n].mean(axis=0)) ** 2).sum(axis=1)
                for n in range(4)
            ]
        )
        assigned_distances = labels.choose(distances)
        assert np.mean(assigned_distances <= distances.min(axis=0)) >= 0.97
        if data_dir == large_dir:
            assert (
                assigned_distances.sum()
                < 0.4 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
            )


@pytest.mark.parametrize("profiles", [1, 2, 4])
def test_one_segment_per_profile_with_few_distinct_profiles(spark, profiles):
    hours = [0] * 50 + [4 * index for index in range(profiles)]
    events = [
        made_up.event(userid=str(user), ts=hour * HOUR_MS)
        for user, hour in enumerate(hours)
    ]
    assignments = segments.listener_segments(
        made_up.make_dataframe(spark, "app_events", events)
    ).collect()
    assert sorted(Counter(row.segment for row in assignments).values()) == [1] * (
        profiles - 1
    ) + [51]


def test_forecast_beats_mean_baseline_without_leakage(spark, data_dir, large_dir):
    hourly_plays = Counter(
        dict(to_tuples(run_sql(sql.PLAYS_PER_HOUR_FROM_CUTOFF, data_dir)))
    )
    forecast_rows = sorted(to_tuples(queries.hourly_play_forecast(spark, data_dir)))
    _, actual, predicted = map(np.array, zip(*forecast_rows, strict=True))
    pre_cutoff_forecast_df = forecast.hourly_forecast(
        _before(spark, data_dir, FORECAST_CUTOFF_MS), FORECAST_CUTOFF_MS
    )
    assert list(actual) == [hourly_plays[hour] for hour in range(168)]
    assert list(predicted) == [
        row[2] for row in sorted(to_tuples(pre_cutoff_forecast_df))
    ]
    assert (predicted >= 0).all()
    if data_dir == large_dir:
        baseline = np.mean([hourly_plays[hour] for hour in range(-672, 0)])
        assert abs(actual - predicted).sum() < 0.7 * abs(actual - baseline).sum()


def test_consecutive_songs_in_holdout_have_similar_embeddings(
    spark, data_dir, large_dir
):
    vectors = dict(
        to_tuples(embeddings.song_embeddings(_before(spark, data_dir, MODEL_CUTOFF_MS)))
    )
    assert np.allclose([np.linalg.norm(vector) for vector in vectors.values()], 1)
    if data_dir == large_dir:
        pairs = [
            pair
            for pair in to_tuples(run_sql(sql.NEXT_SONGS_AFTER_CUTOFF, data_dir))
            if set(pair) <= vectors.keys()
        ]
        previous_songs, next_songs = zip(*pairs, strict=True)
        shuffled_songs = np.random.default_rng(1).permutation(next_songs)
        negative_pairs = [
            (a, b)
            for a, b in zip(previous_songs, shuffled_songs, strict=True)
            if a != b
        ]
        positives, negatives = (
            [np.dot(vectors[a], vectors[b]) for a, b in sample]
            for sample in (pairs, negative_pairs)
        )
        assert _roc_auc(positives, negatives) > 0.65


def test_recommendations_are_personalized_for_two_small_user_groups(spark):
    artist_by_title = {
        f"{genre}{n}": f"{genre}{n % 2}" for genre in "ab" for n in range(6)
    }
    songs = [
        made_up.song(song_id=title, title=title, artist_id=artist)
        for title, artist in artist_by_title.items()
    ]
    genre_by_user = {str(user): "a" if user < 14 else "b" for user in range(20)}
    plays = [
        (user, f"{genre}{(int(user) + n) % 6}")
        for user, genre in genre_by_user.items()
        for n in range(3)
    ]
    events = [made_up.event(userid=user, song=title) for user, title in plays]
    recs = recommendations.recommend_songs(
        made_up.history(spark, events, songs), MODEL_CUTOFF_MS, limit=4
    ).collect()
    assert len(recs) == 80
    assert all(
        (rec.song_id[0] == genre_by_user[rec.user_id])
        == (rec.rank <= 3)
        == (rec.score > 0)
        for rec in recs
    )


def test_recommends_lower_ranked_songs_when_top_songs_already_played(spark):
    songs = [
        made_up.song(song_id=f"s{n:02}", title=f"s{n:02}", artist_id="a")
        for n in range(75)
    ]
    events = [
        made_up.event(userid=str(num_played), song=f"s{n:02}")
        for num_played in (65, 75)
        for n in range(num_played)
    ]
    recs_df = recommendations.recommend_songs(
        made_up.history(spark, events, songs), MODEL_CUTOFF_MS
    )
    assert sorted(to_tuples(recs_df.drop("rank"))) == [
        ("65", f"s{n}", pytest.approx(1 / 3)) for n in range(65, 75)
    ]


def test_chart_truncation_does_not_change_recommendations(spark, small_dir):
    history = read_history(spark, small_dir)
    truncated_df, full_df = (
        recommendations.recommend_songs(history, MODEL_CUTOFF_MS, chart_length=n)
        for n in (12, 10**6)
    )
    assert sorted(to_tuples(truncated_df)) == sorted(to_tuples(full_df))


@pytest.mark.parametrize("days", [7, 10, 40])
def test_forecast_matches_constant_traffic_regardless_of_history_length(spark, days):
    events = [
        made_up.event(ts=FORECAST_CUTOFF_MS - hours * HOUR_MS)
        for hours in range(1, 24 * days + 1)
    ]
    forecast_df = forecast.hourly_forecast(
        made_up.history(spark, events, [made_up.song()]), FORECAST_CUTOFF_MS
    )
    assert [row.forecast for row in forecast_df.collect()] == pytest.approx([1] * 168)
