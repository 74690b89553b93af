"""Top-k Jaccard similarity search for items in large baskets, computed in tiles without materializing all pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.frames import count_by_key
from playmart.operators.joins import lookup_join
from playmart.tasks import ship_package

# Approximate number of items on each side of a tile, and the number of baskets compared at a time.
TILE_SIZE = 2048


def find_top_overlaps(
    queries: DataFrame, candidates: DataFrame, limit: int, min_shared: int
) -> DataFrame:
    """Return rows (item, size, other_item, other_size, shared) that include each query item's top `limit` matches.

    Both inputs have columns (basket_no, item, size, baskets), where `baskets` lists all the item's large baskets; only
    those count as shared. Each basket's items are hashed into tiles. A tile counts overlaps by multiplying two binary
    matrices and emits `limit` rows per query item, so a basket of n items yields about n * n / `TILE_SIZE` * limit.
    """
    ship_package(queries.sparkSession)
    tile_keys = ["basket_no", "seeker_block", "partner_block"]
    sizes = count_by_key(queries, ["basket_no"], "seekers").join(
        count_by_key(candidates, ["basket_no"], "partners"), "basket_no"
    )

    def hash_to_block(count_col: str) -> Column:
        return F.pmod(F.xxhash64("item"), F.ceil(F.col(count_col) / TILE_SIZE))

    def explode_blocks(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.ceil(F.col(count_col) / TILE_SIZE) - 1))

    def assign_tiles(df: DataFrame, *blocks: Column) -> DataFrame:
        sized = lookup_join(df, sizes, ["basket_no"])
        return sized.select("basket_no", *blocks, "item", "size", "baskets").toDF(
            *tile_keys, "item", "size", "baskets"
        )

    def search(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_tile(
            query_table, candidate_table.sort_by("item"), limit, min_shared
        )

    query_tiles = assign_tiles(
        queries, hash_to_block("seekers"), explode_blocks("partners")
    ).groupBy(*tile_keys)
    candidate_tiles = assign_tiles(
        candidates, explode_blocks("seekers"), hash_to_block("partners")
    ).groupBy(*tile_keys)
    item_type = dict(queries.dtypes)["item"]
    schema = f"item {item_type}, size long, other_item {item_type}, other_size long, shared long"
    return query_tiles.cogroup(candidate_tiles).applyInArrow(search, schema)


def _build_incidence_matrix(items: pa.Table, baskets: np.ndarray) -> np.ndarray:
    basket_lists = items["baskets"].combine_chunks()
    basket_ids = basket_lists.flatten().to_numpy()
    matrix = np.zeros((len(items), len(baskets)), np.float32)
    mask = np.isin(basket_ids, baskets)
    matrix[
        basket_lists.value_parent_indices().to_numpy()[mask],
        np.searchsorted(baskets, basket_ids[mask]),
    ] = 1
    return matrix


def _search_tile(
    queries: pa.Table, candidates: pa.Table, limit: int, min_shared: int
) -> pa.Table:
    common = np.intersect1d(
        *(
            side["baskets"].combine_chunks().flatten().to_numpy()
            for side in (queries, candidates)
        )
    )
    overlaps = np.zeros((len(queries), len(candidates)))
    for start in range(0, len(common), TILE_SIZE):
        chunk = common[start : start + TILE_SIZE]
        overlaps += (
            _build_incidence_matrix(queries, chunk)
            @ _build_incidence_matrix(candidates, chunk).T
        )
    union_sizes = (
        queries["size"].to_numpy()[:, None] + candidates["size"].to_numpy() - overlaps
    )
    similarity = np.where(overlaps >= min_shared, overlaps / union_sizes, 0)
    query_idx = [np.empty(0, np.int64)]
    match_idx = [np.empty(0, np.int64)]
    # Take limit + 1 matches, since an item may match itself. On ties, argmax picks the first, which is the lowest item.
    for _ in range(min(limit + 1, len(candidates))):
        best = similarity.argmax(axis=1)
        matched = np.flatnonzero(similarity[np.arange(len(queries)), best])
        similarity[matched, best[matched]] = 0
        query_idx.append(matched)
        match_idx.append(best[matched])
    query_idx = np.concatenate(query_idx)
    match_idx = np.concatenate(match_idx)
    left = queries.select(["item", "size"]).take(query_idx)
    right = candidates.select(["item", "size"]).take(match_idx)
    columns = [
        *left.columns,
        *right.columns,
        overlaps[query_idx, match_idx].astype(np.int64),
    ]
    return pa.table(
        columns, names=["item", "size", "other_item", "other_size", "shared"]
    )
