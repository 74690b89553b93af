"""Listener segments by time of day."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.dates import DAY_MS, trunc_div
from playmart.operators.frames import filter_not_null, count_by_key
from playmart.plans.events import filter_signed_in_events
from playmart.session import materialize, run_concurrently, scratch_folder

BLOCKS_PER_DAY = 6

# k-means can converge to a poor local optimum, so keep the best of several runs. Random initialization always
# yields one centroid per segment, whereas k-means|| may yield fewer when there are very few profiles.
_INIT_MODES = ("k-means||", "k-means||", "random")


def listener_segments(events: DataFrame, segments: int = 4) -> DataFrame:
    """Assign each listener a `segment` using k-means on their share of song events in each block of the UTC day."""
    time_block = trunc_div(F.pmod("ts", F.lit(DAY_MS)), DAY_MS // BLOCKS_PER_DAY)
    shares = F.array(
        *(
            F.count_if(time_block == index) / F.count("*")
            for index in range(BLOCKS_PER_DAY)
        )
    )
    listeners = materialize(
        filter_not_null(filter_signed_in_events(events), "song")
        .groupBy("user_id")
        .agg(F.count("*").alias("song_events"), shares.alias("profile"))
    )
    features = array_to_vector(F.col("profile"))
    with scratch_folder(events.sparkSession, "segments") as scratch:
        # Deduplicate profiles into weighted points, so that no two centroids are initialized at the same point.
        profiles = materialize(
            count_by_key(listeners, ["profile"], "listeners"), scratch
        ).withColumn("features", features)
        segments = min(segments, profiles.count())
        if segments < 2:
            return listeners.select("user_id", "song_events", F.lit(0).alias("segment"))
        fit_jobs = [
            partial(_fit_kmeans, profiles, segments, seed, init_mode)
            for seed, init_mode in enumerate(_INIT_MODES)
        ]
        _, model = max(
            run_concurrently(events.sparkSession, *fit_jobs),
            key=lambda result: result[0],
        )
    return model.transform(listeners.withColumn("features", features)).select(
        "user_id", "song_events", "segment"
    )


def _fit_kmeans(
    profiles: DataFrame, segments: int, seed: int, start: str
) -> tuple[tuple[int, float], KMeansModel]:
    """Fit k-means and return (score, model). The score favours more non-empty clusters, then lower training cost."""
    kmeans = KMeans(
        k=segments,
        initMode=start,
        seed=seed,
        maxIter=100,
        tol=1e-3,
        weightCol="listeners",
    )
    model = kmeans.setPredictionCol("segment").fit(profiles)
    return (
        sum(size > 0 for size in model.summary.clusterSizes),
        -model.summary.trainingCost,
    ), model
