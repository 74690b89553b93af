"""Exact top-k item similarity, using the Jaccard similarity of the items' basket sets.

Only narrow baskets are exploded into pairs, which produces a bounded number of rows per membership. Those pairs
give each item a lower bound on the similarity of its k-th neighbor. Wide baskets are then searched only for
candidates that could still reach that bound, using the prefix and positional filters of Xiao, Wang, Lin and
Shang ("Top-k set similarity joins", 2009). An item's widest basket is never searched, and the search returns
only the top candidates per item (see `overlaps`), so wide baskets are never exploded into pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators.frames import count_by_key, union_all
from playmart.operators.identity import with_identity
from playmart.operators.joins import lookup_join
from playmart.operators.overlaps import find_top_overlaps
from playmart.operators.ranking import desc_with_tie_breakers, top_per_group
from playmart.operators.sequences import with_sequence_number
from playmart.operators.sizing import repartition_by_keys, estimate_task_count
from playmart.session import materialize, scratch_folder

MAX_NARROW_BASKET_SIZE = 256

# Maximum number of baskets, widest first, compared when detecting equivalent candidates.
_COMPARED_BASKETS = 16

# Each membership row explodes into several pairs, so keep the input per pair-counting task small.
_TASK_BYTES = 2**20

# An item pair, with each item's basket count.
_PAIR_COLUMNS = ("item", "size", "other_item", "other_size")


def find_most_similar(
    memberships: DataFrame,
    limit: int,
    min_shared: int = 2,
    max_narrow_size: int = MAX_NARROW_BASKET_SIZE,
) -> DataFrame:
    """Return each item's top `limit` neighbors as (item, rank, partner, shared, similarity).

    Pairs must share at least `min_shared` baskets, and ties are broken by ascending partner.
    `memberships` has an `item` column; its other columns form the basket key.
    `max_narrow_size` is the largest basket to explode into pairs. It affects performance but not the result.
    """
    basket_keys = [name for name in memberships.columns if name != "item"]
    with scratch_folder(memberships.sparkSession, "similarity") as scratch_dir:
        deduplicated = materialize(memberships.distinct(), scratch_dir)
        item_sizes = count_by_key(deduplicated, ["item"], "size").filter(
            F.col("size") >= min_shared
        )
        # Encode items as numeric ids. The ids preserve item order, so tie-breaking is unchanged.
        item_lookup = materialize(
            with_identity(
                materialize(item_sizes.orderBy("item"), scratch_dir), "_number"
            ),
            scratch_dir,
        )
        encoded = lookup_join(deduplicated, item_lookup, ["item"]).select(
            F.col("_number").alias("item"), "size", *basket_keys
        )
        encoded = materialize(encoded, scratch_dir)
        members, items = encoded.drop("size"), item_lookup.select(
            F.col("_number").alias("item"), "size"
        )
        wide_baskets = materialize(
            count_by_key(members, basket_keys, "width").filter(
                F.col("width") > max_narrow_size
            ),
            scratch_dir,
        )
        narrow_members = lookup_join(members, wide_baskets, basket_keys, "anti")
        pairs = _count_cooccurrences(
            lookup_join(encoded, wide_baskets, basket_keys, "anti"),
            basket_keys,
            min_shared,
        )
        top_pairs = _rank_pairs(pairs, limit)
        if not wide_baskets.isEmpty():
            basket_lookup = materialize(
                with_identity(wide_baskets, "basket_no"), scratch_dir
            )
            wide_members = materialize(
                lookup_join(members, basket_lookup, basket_keys).drop(*basket_keys),
                scratch_dir,
            )
            top_pairs = materialize(top_pairs, scratch_dir)
            lower_bounds = top_pairs.filter(F.col("rank") == limit).select(
                "item", F.col("similarity").alias("floor")
            )
            item_baskets = materialize(
                wide_members.groupBy("item").agg(
                    F.collect_list("basket_no").alias("baskets")
                ),
                scratch_dir,
            )
            items = items.join(
                item_baskets.select("item", F.size("baskets").alias("wide")), "item"
            )
            items = materialize(
                items.join(lower_bounds, "item", "left").fillna(0, ["floor"]),
                scratch_dir,
            )
            ranked_by_width = with_sequence_number(
                wide_members, ["item"], -F.col("width"), ["basket_no"], "left"
            )
            search_index = materialize(
                lookup_join(ranked_by_width, items, ["item"], profile=wide_members),
                scratch_dir,
            )

            narrow_pairs = _count_cooccurrences(
                lookup_join(narrow_members, items, ["item"], profile=members),
                basket_keys,
                min_shared=1,
            )
            upper_bound = _jaccard(F.col("shared") + F.least("wide", "other_wide"))
            narrow_candidates = materialize(
                narrow_pairs.filter(upper_bound >= F.col("floor")).select(
                    *_PAIR_COLUMNS, "shared"
                ),
                scratch_dir,
            )
            wide_candidates = materialize(
                _find_wide_basket_candidates(
                    search_index, item_baskets, limit, min_shared, scratch_dir
                ),
                scratch_dir,
            )
            candidates = union_all(
                [
                    top_pairs,
                    _with_wide_overlap(narrow_candidates, item_baskets),
                    wide_candidates,
                ]
            )
            pairs = candidates.groupBy(*_PAIR_COLUMNS).agg(
                F.max("shared").alias("shared")
            )
            top_pairs = _rank_pairs(pairs.filter(F.col("shared") >= min_shared), limit)
        top_pairs = top_pairs.select(
            "item", "rank", "other_item", "shared", "similarity"
        )
        top_pairs = materialize(
            top_pairs.withColumnsRenamed({"item": "_number", "other_item": "_other"}),
            scratch_dir,
        )
        partners = lookup_join(
            top_pairs,
            item_lookup.select("_number", "item").toDF("_other", "partner"),
            ["_other"],
        )
        return materialize(
            partners.join(item_lookup, "_number").select(
                "item", "rank", "partner", "shared", "similarity"
            )
        )


def _jaccard(intersection_size: Column) -> Column:
    return intersection_size / (F.col("size") + F.col("other_size") - intersection_size)


def _rank_pairs(pairs: DataFrame, limit: int) -> DataFrame:
    scored = pairs.withColumn("similarity", _jaccard(F.col("shared")))
    return top_per_group(
        scored, ["item"], desc_with_tie_breakers("similarity", "other_item"), limit
    )


def _count_cooccurrences(
    members: DataFrame, basket_keys: list[str], min_shared: int
) -> DataFrame:
    """Count the narrow baskets `shared` by each ordered item pair. The second item's columns are prefixed `other_`.

    Pairs are counted in the partition of the less frequent item, which receives one array of partners per basket.
    This avoids shuffling individual pairs and limits skew: the most frequent items have the fewest partners to count.
    """
    item_columns = [
        "size",
        "item",
        *(
            name
            for name in members.columns
            if name not in ("size", "item", *basket_keys)
        ),
    ]
    other_columns = [f"other_{name}" for name in item_columns]
    pairs = (
        repartition_by_keys(members, *basket_keys)
        .groupBy(*basket_keys)
        .agg(F.sort_array(F.collect_list(F.struct(*item_columns))).alias("members"))
        .select("members", F.posexplode("members").alias("place", "one"))
        .filter(F.col("place") + 1 < F.size("members"))
        .select(
            "one.*",
            F.slice("members", F.col("place") + 2, F.size("members")).alias("partners"),
        )
        .repartition(estimate_task_count(members, _TASK_BYTES), "item")
        .select(*item_columns, F.inline("partners").alias(*other_columns))
    )
    pair_counts = count_by_key(pairs, pairs.columns, "shared").filter(
        F.col("shared") >= min_shared
    )
    symmetric_pairs = F.stack(
        F.lit(2), *item_columns, *other_columns, *other_columns, *item_columns
    )
    return pair_counts.select(
        symmetric_pairs.alias(*item_columns, *other_columns), "shared"
    )


def _find_wide_basket_candidates(
    members: DataFrame,
    item_baskets: DataFrame,
    limit: int,
    min_shared: int,
    scratch_dir: str,
) -> DataFrame:
    """Return pairs that could reach the top k on wide baskets alone, with their `shared` wide basket count.

    `left` counts an item's wide baskets from the current one to its widest. At a pair's narrowest common basket,
    that suffix contains all their common baskets, so positions with too short a suffix can be pruned. Candidates
    with identical suffixes are equivalent, so only the smallest few can reach any item's top k. This keeps the
    search linear even if several baskets each contain nearly every item.
    """
    is_comparable = F.col("left") <= _COMPARED_BASKETS
    can_meet_min_shared = F.col("left") >= min_shared
    suffix = F.collect_list("basket_no").over(
        Window.partitionBy("item").orderBy("left")
    )
    with_suffix = members.filter(is_comparable).withColumn("remaining", suffix)
    smallest_per_suffix = top_per_group(
        with_suffix, ["remaining"], ["size", "item"], limit + 1
    ).select(*members.columns)
    candidates = (
        members.filter(~is_comparable)
        .union(smallest_per_suffix)
        .filter(can_meet_min_shared)
    )
    probes = members.filter(
        can_meet_min_shared & (F.col("left") / F.col("size") >= F.col("floor"))
    )
    join_sides = [
        lookup_join(side.select("basket_no", "item", "size"), item_baskets, ["item"])
        for side in (probes, candidates)
    ]
    overlaps = find_top_overlaps(
        *(materialize(side, scratch_dir) for side in join_sides), limit, min_shared
    )
    return overlaps.filter("item != other_item")


def _with_wide_overlap(pairs: DataFrame, item_baskets: DataFrame) -> DataFrame:
    """Add the number of wide baskets containing both items to `shared`."""
    with_baskets = lookup_join(pairs, item_baskets, ["item"])
    with_both_baskets = lookup_join(
        with_baskets,
        item_baskets.toDF("other_item", "other_baskets"),
        ["other_item"],
        profile=pairs,
    )
    wide_overlap = F.size(F.array_intersect("baskets", "other_baskets"))
    return with_both_baskets.select(
        *_PAIR_COLUMNS, (F.col("shared") + wide_overlap).alias("shared")
    )
