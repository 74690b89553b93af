"""Song embeddings based on co-occurrence within listening sessions.

Song vectors are randomly initialized. Each iteration computes a vector for every context (a time window within a
session, the `stretch` column) as the normalized sum of its songs, then updates each song to the normalized sum of
its contexts (after Rychalska et al., "Cleora: a simple, strong and scalable graph embedding scheme", 2021).
An iteration is linear in the number of plays, and unlike word2vec no single machine holds all the vectors.

Contexts are hash-partitioned into blocks of bounded size. Each iteration shuffles a song's vector once to every block
containing it and gets one partial sum back, so no vector is shuffled per play and context vectors stay task-local.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.dates import HOUR_MS, floor_div
from playmart.operators.sizing import repartition_by_keys, estimate_task_count
from playmart.plans.events import SESSION_KEY
from playmart.plans.star import build_weighted_plays
from playmart.session import materialize, scratch_folder
from playmart.sources.dataset import History
from playmart.tasks import ship_package

CONTEXT_WINDOW_MS = 2 * HOUR_MS

# Approximate limit on the stored size of a block: one to two million (song, context) pairs.
_BLOCK_BYTES = 32 * 2**20


def song_embeddings(
    history: History, dimensions: int = 32, num_iterations: int = 3
) -> DataFrame:
    """Return a unit-length `embedding` for each played `song_id`, so that dot product equals cosine similarity.

    Plays are matched on title and artist name; otherwise songs with the same title would get the same vector.
    """
    plays = build_weighted_plays(
        history, "song_id", *SESSION_KEY, "ts", match=("title", "artist_name")
    )
    context_id = F.xxhash64(*SESSION_KEY, floor_div(F.col("ts"), CONTEXT_WINDOW_MS))
    vector_columns = [f"axis_{index}" for index in range(dimensions)]
    with scratch_folder(plays.sparkSession, "embeddings") as scratch_dir:
        song_contexts = materialize(
            plays.select("song_id", context_id.alias("stretch")).distinct(), scratch_dir
        )
        num_blocks = estimate_task_count(song_contexts, _BLOCK_BYTES)
        with_block = song_contexts.withColumn(
            "block", F.pmod("stretch", F.lit(num_blocks)).cast("int")
        )
        grouped = repartition_by_keys(with_block, "song_id", "block").groupBy(
            "song_id", "block"
        )
        adjacency = materialize(
            grouped.agg(F.collect_list("stretch").alias("stretches")), scratch_dir
        )
        embeddings = None
        for _ in range(num_iterations):
            embeddings = materialize(
                _update_embeddings(adjacency, embeddings, num_blocks, vector_columns),
                scratch_dir,
            )

        # Popular songs bias all vectors in the same direction, so subtract most of the mean. Leaving a small
        # residual avoids a zero vector for a song that equals the mean exactly.
        shrunk_mean = embeddings.selectExpr(
            *(
                f"coalesce(sum({column}), 0) / (count(*) + 1) AS {column}"
                for column in vector_columns
            )
        ).first()
        centered = _l2_normalize(
            embeddings.withColumns(
                {
                    column: F.col(column) - shrunk_mean[column]
                    for column in vector_columns
                }
            ),
            "song_id",
            vector_columns,
        )
        return materialize(
            centered.select("song_id", F.array(*vector_columns).alias("embedding"))
        )


def _update_embeddings(
    adjacency: DataFrame,
    embeddings: DataFrame | None,
    num_blocks: int,
    vector_columns: list[str],
) -> DataFrame:
    """Run one iteration over `adjacency`, which lists the contexts (`stretches`) per song_id and block.

    Vectors are randomly initialized if `embeddings` is None.
    """
    ship_package(adjacency.sparkSession)
    if embeddings is None:
        initial_vector = F.array(
            *(
                F.xxhash64("song_id", F.lit(column)).cast("double")
                for column in vector_columns
            )
        )
        partitioned = adjacency.repartitionById(num_blocks, "block").withColumn(
            "vector", initial_vector
        )
    else:
        vectors = embeddings.select("song_id", F.array(*vector_columns).alias("vector"))
        partitioned = adjacency.join(vectors, "song_id").repartitionById(
            num_blocks, "block"
        )
    partial_sums = partitioned.groupBy("block").applyInArrow(
        _sum_context_vectors, "song_id string, pull array<double>"
    )
    by_song = partial_sums.repartition(
        estimate_task_count(adjacency), "song_id"
    ).groupBy("song_id")
    sums = by_song.agg(
        *(
            F.sum(F.col("pull")[index]).alias(column)
            for index, column in enumerate(vector_columns)
        )
    )
    return _l2_normalize(sums, "song_id", vector_columns)


def _sum_context_vectors(block: pa.Table) -> pa.Table:
    """Sum each song's context vectors within a block. A context vector is the normalized sum of its song vectors."""
    context_lists = block["stretches"].combine_chunks()
    song_indices = context_lists.value_parent_indices().to_numpy()
    context_indices = context_lists.flatten().dictionary_encode().indices.to_numpy()
    song_vectors = (
        block["vector"].combine_chunks().flatten().to_numpy().reshape(len(block), -1)
    )
    context_sums = np.array(
        [
            np.bincount(context_indices, component[song_indices])
            for component in song_vectors.T
        ]
    )
    context_vectors = (context_sums / np.linalg.norm(context_sums, axis=0)).astype(
        np.float32
    )
    partial_sums = np.column_stack(
        [
            np.bincount(song_indices, component[context_indices])
            for component in context_vectors
        ]
    )
    offsets = np.arange(0, partial_sums.size + 1, len(context_vectors), dtype=np.int32)
    return pa.table(
        {
            "song_id": block["song_id"],
            "pull": pa.ListArray.from_arrays(offsets, partial_sums.ravel()),
        }
    )


def _l2_normalize(vectors: DataFrame, key: str, vector_columns: list[str]) -> DataFrame:
    norm = F.sqrt(
        F.expr(" + ".join(f"{column} * {column}" for column in vector_columns))
    )
    return vectors.withColumn("length", norm).selectExpr(
        key, *(f"float({column} / length) AS {column}" for column in vector_columns)
    )
