"""Exact top-k inner product search using a columnar branch-and-bound scan.

Queries and candidates are partitioned into blocks of bounded size, and each (query block, candidate block) pair is
searched independently, with candidates stored in dimension-major order. Scores are accumulated a few dimensions at a
time, and a candidate is pruned once the norm of its remaining dimensions is too small to reach the k-th best score
(de Vries et al., "Efficient k-NN search on vertically decomposed data", 2002).
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.ranking import top_per_group
from playmart.tasks import ship_package

# For vectors below this squared norm, neither an inner product nor any of its partial sums can overflow a long.
_MAX_MAGNITUDE = 9.2e18

# Bounds are computed in floating point and widened by this factor to absorb rounding errors.
_TOLERANCE_FACTOR = 1 + 1e-9

_HITS_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("query_id", "vec_id", "score")]
)


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return (vec_id, vector) rows, quantizing each component x of `embedding` to the integer floor(scale * x).

    Drops rows with a null id, a null vector, a null or non-finite component, or a vector large enough for its scores
    to overflow a long. Other columns are ignored.
    """
    scaled = F.transform(
        "embedding", lambda component: component.cast("double") * scale
    )
    # The filter also drops invalid components: a null makes the norm null, and Spark orders NaN above any number.
    squared_norm = F.aggregate(
        scaled, F.lit(0.0), lambda acc, component: acc + component * component
    )
    valid_df = embeddings.filter(
        F.col("vec_id").isNotNull() & (squared_norm < _MAX_MAGNITUDE)
    )
    return valid_df.select(
        F.col("vec_id").cast("long"),
        F.transform(scaled, lambda x: F.floor(x)).alias("vector"),
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    block_values: int = 2**20,
    step: int = 16,
) -> DataFrame:
    """Return up to `k` candidates per query by highest inner product, as query_id, rank (1-based), vec_id and score.

    Both inputs come from `quantize`. Ties go to the smaller vec_id, and a query never matches its own id. Shorter
    vectors, including empty ones, are zero-padded. Duplicate candidates are ranked once per row, while queries are
    deduplicated by id, keeping the lexicographically greatest vector. If either input is empty, so is the result.

    Each block holds about `block_values` components, and bounds are checked every `step` dimensions.
    """
    ship_package(queries.sparkSession)
    queries = queries.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    query_blocks = _block_count(queries, block_values // 4)
    candidate_blocks = _block_count(candidates, block_values)
    tile_keys = ["query_block", "candidate_block"]
    query_tiles = queries.select(
        "vec_id",
        "vector",
        _assign_block(query_blocks),
        _explode_blocks(candidate_blocks),
    )
    candidate_tiles = candidates.select(
        "vec_id",
        "vector",
        _explode_blocks(query_blocks),
        _assign_block(candidate_blocks),
    )
    query_tiles, candidate_tiles = (
        df.toDF("vec_id", "vector", *tile_keys).groupBy(*tile_keys)
        for df in (query_tiles, candidate_tiles)
    )

    def search(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_tile(query_table, candidate_table, k, step)

    hits = query_tiles.cogroup(candidate_tiles).applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    return top_per_group(hits, ["query_id"], [F.desc("score"), "vec_id"], k)


def _block_count(vectors: DataFrame, block_values: int) -> int:
    num_rows, dimensions = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    return max(1, min(num_rows, math.ceil(num_rows * (dimensions or 1) / block_values)))


def _assign_block(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")


def _explode_blocks(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))


class VerticalBlock:
    """Vectors stored as `stripes[stripe, dimension, vector]`, with the residual norm after each stripe in `remains`."""

    def __init__(self, vectors: pa.Table, dimensions: int, step: int):
        list_array = vectors["vector"].combine_chunks()
        width = max(1, math.ceil(dimensions / step)) * step
        matrix = np.zeros((len(list_array), width), np.int64)
        matrix[np.arange(width) < list_array.value_lengths().to_numpy()[:, None]] = (
            list_array.flatten().to_numpy()
        )
        self.ids = vectors["vec_id"].to_numpy()
        self.stripes = np.ascontiguousarray(matrix.T).reshape(-1, step, len(list_array))
        squared_norms = np.square(self.stripes, dtype=np.float64).sum(axis=1)
        self.remains = np.zeros_like(squared_norms)
        self.remains[:-1] = (
            np.sqrt(np.cumsum(squared_norms[:0:-1], axis=0)[::-1]) * _TOLERANCE_FACTOR
        )

    def contenders(
        self, query: np.ndarray, residual_norms: np.ndarray, query_id: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of the candidates left after pruning, which always include the top k."""
        active = np.flatnonzero(self.ids != query_id)
        scores = np.einsum("d,dv->v", query[0], self.stripes[0])[active]
        for stripe in range(1, len(query)):
            if len(active) > k:
                # Fully scoring the current top k gives a lower bound on the final k-th best score.
                top_indices = np.argpartition(scores, -k)[-k:]
                residual_scores = np.einsum(
                    "sd,sdv->v",
                    query[stripe:],
                    self.stripes[stripe:, :, active[top_indices]],
                )
                max_gain = (
                    residual_norms[stripe - 1] * self.remains[stripe - 1, active]
                ).astype(np.int64)
                keep_mask = (
                    scores + max_gain >= (scores[top_indices] + residual_scores).min()
                )
                active = active[keep_mask]
                scores = scores[keep_mask]
            scores += np.einsum(
                "d,dv->v", query[stripe], self.stripes[stripe].take(active, axis=1)
            )
        return self.ids[active], scores


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, step: int
) -> pa.Table:
    if not len(queries) or not len(candidates):
        return _HITS_SCHEMA.empty_table()
    dimensions = max(
        table["vector"].combine_chunks().value_lengths().to_numpy().max()
        for table in (queries, candidates)
    )
    query_block = VerticalBlock(queries, dimensions, step)
    candidate_block = VerticalBlock(candidates, dimensions, step)
    hits = []
    for i, query_id in enumerate(query_block.ids):
        ids, scores = candidate_block.contenders(
            query_block.stripes[:, :, i], query_block.remains[:, i], query_id, k
        )
        top_indices = np.lexsort((ids, -scores))[:k]
        hits.append(
            np.stack(
                [
                    np.full(len(top_indices), query_id),
                    ids[top_indices],
                    scores[top_indices],
                ]
            )
        )
    return pa.table(list(np.concatenate(hits, axis=1)), schema=_HITS_SCHEMA)
