"""Queries that run each model on a dataset directory. The default cutoffs hold out later weeks for evaluation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from playmart.learning import (
    embeddings,
    forecast,
    propensity,
    recommendations,
    segments,
)
from playmart.learning.propensity import TRAINING_OFFSET_DAYS
from playmart.sources.dataset import read_events, read_history
from playmart.sources.warehouse import Warehouse

# 24 December 2018 and 14 January 2019, UTC.
MODEL_CUTOFF_MS = 1_545_609_600_000
FORECAST_CUTOFF_MS = 1_547_424_000_000


def song_recommendations(
    spark: SparkSession, data_dir: str, cutoff_ms: int = MODEL_CUTOFF_MS
) -> DataFrame:
    """Save each listener's top ten recommendations among the songs they have not played."""
    recommended_songs = recommendations.recommend_songs(
        read_history(spark, data_dir), cutoff_ms
    )
    return Warehouse.scratch(spark).save("song_recommendations", recommended_songs)


def churn_scores(
    spark: SparkSession,
    data_dir: str,
    cutoff_ms: int = MODEL_CUTOFF_MS,
    training_offsets: Sequence[int] = TRAINING_OFFSET_DAYS,
) -> DataFrame:
    """Predict each recently active user's probability of being inactive for the next four weeks.

    `training_offsets` are the training snapshot dates, in days relative to the cutoff.
    """
    return propensity.churn_scores(
        read_events(spark, data_dir), cutoff_ms, training_offsets
    )


def upgrade_scores(
    spark: SparkSession,
    data_dir: str,
    cutoff_ms: int = MODEL_CUTOFF_MS,
    training_offsets: Sequence[int] = TRAINING_OFFSET_DAYS,
) -> DataFrame:
    """Predict each free user's probability of upgrading to the paid level within four weeks.

    See `churn_scores` for `training_offsets`.
    """
    return propensity.upgrade_scores(
        read_events(spark, data_dir), cutoff_ms, training_offsets
    )


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listeners into four segments by the time of day they listen."""
    return segments.listener_segments(read_events(spark, data_dir))


def hourly_play_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff_ms: int = FORECAST_CUTOFF_MS,
    lookback_weeks: int = 4,
) -> DataFrame:
    """Forecast one week of hourly plays from the preceding `lookback_weeks`, alongside the actual counts."""
    return forecast.hourly_forecast(
        read_history(spark, data_dir), cutoff_ms, lookback_weeks
    )


def song_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an embedding for each played song, for similarity search and radio."""
    return embeddings.song_embeddings(read_history(spark, data_dir))
