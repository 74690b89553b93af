"""Tests that compare the generic operators with plain joins or brute-force Python implementations."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from playmart.functions.dates import HOUR_MS
from playmart.operators import identity, sequences
from playmart.operators.changes import apply_bloom_filter, find_new_rows
from playmart.operators.constraints import enforce_constraints
from playmart.operators.frames import create_local_df
from playmart.operators.fuzzy import edit_distance_join
from playmart.operators.graphs import page_rank, find_connected_components
from playmart.operators.joins import find_hot_keys, lookup_join
from playmart.operators.similarity import find_most_similar
from playmart.schema import Table, text
from playmart.session import materialize
from tests.comparing import to_multiset, to_tuples


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and a sixth have a null key."""
    return spark.range(6000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id % 500 END AS key", "id"
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_equals_plain_join(spark, no_broadcast, skewed, how):
    lookup_rows = [(0, "a"), (0, "a"), (0, "b"), (2, "c"), (None, "d"), (-1, "e")]
    lookup_df = create_local_df(spark, lookup_rows, "key int, name string")
    assert to_multiset(lookup_join(skewed, lookup_df, ["key"], how)) == to_multiset(
        skewed.join(lookup_df, "key", how)
    )


def test_salting_spreads_hot_key_across_partitions(
    spark, no_broadcast, configure, skewed
):
    configure({"spark.sql.adaptive.enabled": "false"})
    joined_df = lookup_join(skewed, spark.range(500).toDF("key"), ["key"])
    partition_sizes = Counter(
        partition_id
        for key, partition_id in to_tuples(
            joined_df.select("key", F.spark_partition_id())
        )
        if key == 0
    )
    assert sum(partition_sizes.values()) == skewed.filter("key = 0").count()
    assert max(partition_sizes.values()) < 800


def test_salting_spreads_duplicate_rows_across_partitions(
    spark, no_broadcast, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    duplicates_df = spark.range(0, 6000, numPartitions=60).selectExpr(
        "id div 6000 AS key"
    )
    partition_sizes = to_multiset(
        lookup_join(duplicates_df, spark.range(1).toDF("key"), ["key"]).select(
            F.spark_partition_id()
        )
    )
    assert partition_sizes.total() == 6000
    assert max(partition_sizes.values()) < 2000


def test_hot_keys_are_bounded_by_partition_count(spark, skewed):
    assert find_hot_keys(skewed, F.xxhash64("key")).count() == 2
    assert find_hot_keys(skewed, F.xxhash64("id")).count() == 0


def test_lookup_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="full"):
        lookup_join(skewed, skewed, ["key"], "full")


def test_find_new_rows_uses_null_safe_equality(spark):
    incoming_df = create_local_df(
        spark, [(1, None), (2, None), (2, None), (None, "")], "a int, b string"
    )
    existing_df = create_local_df(spark, [(1, None), (None, None)], "a int, b string")
    assert to_multiset(find_new_rows(incoming_df, existing_df)) == to_multiset(
        [(2, None), (None, "")]
    )


@pytest.mark.parametrize(
    ("inlined_files", "broadcast_files"),
    [(0, 0), (0, identity.MAX_BROADCAST_FILES), (120, 0)],
)
def test_identity_is_gapless_across_many_files_of_duplicate_rows(
    spark, monkeypatch, inlined_files, broadcast_files
):
    monkeypatch.setattr(identity, "MAX_INLINED_FILES", inlined_files)
    monkeypatch.setattr(identity, "MAX_BROADCAST_FILES", broadcast_files)
    uneven_df = spark.range(0, 1000, numPartitions=120).filter("id % 50 > 20")
    materialized_df = materialize(uneven_df.select(F.lit("same").alias("value")))
    numbered_df = identity.with_identity(materialized_df, "id", seed=5, step=2)
    assert sorted(to_tuples(numbered_df)) == [(5 + 2 * n, "same") for n in range(580)]


def test_identity_is_independent_of_file_splits(spark, configure, tmp_path):
    spark.range(0, 3000, numPartitions=2).write.option(
        "parquet.block.size", 1000
    ).parquet(str(tmp_path / "rows"))
    for max_partition_bytes, min_partitions in (("128m", 1), ("1000", 8)):
        configure({"spark.sql.files.maxPartitionBytes": max_partition_bytes})
        numbered_df = identity.with_identity(
            spark.read.parquet(str(tmp_path / "rows")), "number"
        )
        assert (
            len(to_multiset(numbered_df.select(F.spark_partition_id())))
            >= min_partitions
        )
        assert sorted(to_tuples(numbered_df)) == [(n, n) for n in range(3000)]


@pytest.mark.parametrize(
    ("name", "message"),
    [(None, "people.name: null_value"), ("Anna", "people.name: too_long")],
)
def test_enforce_constraints_raises_even_on_count(spark, name, message):
    table = Table("people", (text("name", 3, required=True),))
    assert (
        enforce_constraints(
            create_local_df(spark, [("Ann",), ("",)], table.schema), table
        ).count()
        == 2
    )
    with pytest.raises(SparkRuntimeException, match=message):
        enforce_constraints(
            create_local_df(spark, [("Ann",), (name,)], table.schema), table
        ).count()


@pytest.fixture(scope="module")
def timed():
    """Return (key, time, value) rows with ties, empty blocks, and times straddling block boundaries and the epoch."""
    rng = random.Random(5)
    times = [
        hour * HOUR_MS + offset
        for hour in (-2, 0, 1, 2, 9)
        for offset in (-1, 0, 1, 500)
    ]
    return sorted(
        {
            (rng.choice("aaabcdefg"), rng.choice(times), rng.randrange(3))
            for _ in range(150)
        }
    )


def test_previous_value(spark, timed):
    df = create_local_df(spark, timed, "key string, time long, value int")
    expected = [
        (*row, prev[2] if prev[0] == row[0] else None)
        for prev, row in itertools.pairwise([(None,), *timed])
    ]
    assert to_multiset(
        sequences.with_previous(df, ["key"], "time", "value", "previous")
    ) == to_multiset(expected)


def test_next_time(spark, timed):
    df = create_local_df(spark, timed * 2, "key string, time long, value int")
    expected = [
        (
            *row,
            min(
                (t for key, t, _ in timed if key == row[0] and t > row[1]), default=None
            ),
        )
        for row in timed
    ]
    assert to_multiset(
        sequences.with_next_time(df, ["key"], "time", "next")
    ) == to_multiset(expected * 2)


def test_sequence_number(spark, timed):
    df = create_local_df(spark, timed, "key string, time long, value int")
    numbered_df = sequences.with_sequence_number(
        df, ["key"], sequences.time_block("time"), ["time", "value"], "place"
    )
    assert to_multiset(numbered_df) == to_multiset(
        [
            (*row, sum(other[0] == row[0] and other <= row for other in timed))
            for row in timed
        ]
    )


def test_merge_intervals(spark):
    rng = random.Random(6)
    starts = [(rng.choice("ab"), rng.randrange(-600, 600)) for _ in range(150)]
    intervals = [
        (key, start, start + rng.choice([0, 0, 0, 3, 40]), 1) for key, start in starts
    ]
    expected = []
    for key, start, end, count in sorted(intervals):
        if expected and expected[-1][0] == key and start - expected[-1][2] <= 10:
            _, start, prev_end, prev_count = expected.pop()
            end = max(end, prev_end)
            count = count + prev_count
        expected.append((key, start, end, count))
    df = create_local_df(
        spark, intervals, "key string, start long, end long, count long"
    )
    assert to_multiset(
        sequences.merge_intervals(df, ["key"], "start", "end", gap=10)
    ) == to_multiset(expected)


def _edit_distance(source, target):
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                    prev_costs[j] + (source_char != target_char),
                )
            )
    return costs[-1]


@pytest.mark.parametrize("crowd", [0, 64])
@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_edit_distance_join_finds_all_pairs(spark, max_distance, crowd):
    rng = random.Random(7)
    rows = {
        (rng.randrange(2), "".join(rng.choices("aé\U0001f3b5", k=rng.randrange(10))))
        for _ in range(300)
    }
    left_df, right_df = (
        create_local_df(spark, rows, f"key int, {name} string")
        for name in ("one", "other")
    )
    pairs = [
        (key, a, b, _edit_distance(a, b))
        for key, a in rows
        for other_key, b in rows
        if key == other_key
    ]
    joined_df = edit_distance_join(
        left_df, right_df, ["key"], "one", "other", max_distance, crowd
    )
    assert to_multiset(joined_df) == to_multiset(
        [pair for pair in pairs if pair[3] <= max_distance]
    )


def test_edit_distance_join_avoids_all_pairs_comparison_on_common_segments(spark):
    """Joining on either of the two shared segments alone would produce 2.5 billion candidate pairs."""
    title_expr = "'Live session ' || left(md5(string(id)), 12) || ' (remastered)'"
    titles_df = spark.range(50_000).selectExpr("0", title_expr)
    misspelled_df = titles_df.toDF("key", "one").withColumn(
        "one", F.overlay("one", F.lit("?"), 20)
    )
    joined_df = edit_distance_join(
        misspelled_df, titles_df.toDF("key", "other"), ["key"], "one", "other", 2
    )
    assert to_multiset(joined_df.select("distance")) == {(1,): 50_000}


def test_connected_components_of_long_chains_rings_and_stars(spark):
    nodes = random.Random(8).sample(range(1000), 300)
    chain = nodes[:200]
    ring = nodes[200:230]
    star = nodes[230:]
    edges = [
        *itertools.pairwise(chain),
        *itertools.pairwise([*ring, ring[0]]),
        *((star[0], leaf) for leaf in star[1:]),
    ]
    edges_df = create_local_df(
        spark, [(max(edge), min(edge)) for edge in edges * 2], "node int, root int"
    )
    expected = [
        (node, min(component))
        for component in (chain, ring, star)
        for node in component
        if node != min(component)
    ]
    assert to_multiset(find_connected_components(edges_df)) == to_multiset(expected)


def test_page_rank_with_hub_source_and_dangling_nodes(spark, no_broadcast):
    rng = random.Random(9)
    edges = Counter(
        (rng.choice([0, rng.randrange(20)]), rng.randrange(5, 30)) for _ in range(200)
    )
    nodes = {node for edge in edges for node in edge}
    out_weights = Counter(source for source, _ in edges.elements())
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(3):
        dangling_mass = sum(
            score for node, score in scores.items() if node not in out_weights
        )
        contributions = defaultdict(float)
        for (source, target), weight in edges.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes)
            + 0.85 * (contributions[node] + dangling_mass / len(nodes))
            for node in nodes
        }
    weighted_edges = [(*edge, weight) for edge, weight in edges.items()]
    edges_df = create_local_df(
        spark, weighted_edges, "source int, target int, weight long"
    )
    assert dict(to_tuples(page_rank(edges_df, iterations=3))) == pytest.approx(scores)


def _random_memberships(rng, first_id):
    """Generate (item, basket) pairs for up to 50 items across small baskets and a few large ones."""
    items = rng.sample(range(first_id, first_id + 50), rng.randrange(5, 50))
    popularity = [1 / (rank + 1) for rank in range(len(items))]
    basket_sizes = rng.choices(range(1, 8), k=rng.randrange(40)) + rng.choices(
        range(20, 200), k=rng.randrange(5)
    )
    baskets = [rng.choices(items, popularity, k=size) for size in basket_sizes]
    return [
        (item, basket)
        for basket, members in enumerate(baskets, start=first_id)
        for item in members
    ]


@pytest.mark.parametrize(
    ("narrow", "limit", "min_shared"),
    [(1, 1, 2), (5, 3, 2), (3, 1, 3), (6, 2, 1), (100, 3, 2)],
)
def test_most_similar_is_exact_for_any_basket_size_threshold(
    spark, narrow, limit, min_shared
):
    rng = random.Random(10)
    memberships = [
        row
        for first_id in range(0, 5000, 100)
        for row in _random_memberships(rng, first_id)
    ]
    baskets_by_item = defaultdict(set)
    for item, basket in memberships:
        baskets_by_item[item].add(basket)
    expected = []
    for item, baskets in baskets_by_item.items():
        overlaps = [
            (
                -len(baskets & other_baskets) / len(baskets | other_baskets),
                other,
                len(baskets & other_baskets),
            )
            for other, other_baskets in baskets_by_item.items()
        ]
        top_k = sorted(
            overlap
            for overlap in overlaps
            if overlap[1] != item and overlap[2] >= min_shared
        )[:limit]
        expected += [
            (item, rank, other, shared, -score)
            for rank, (score, other, shared) in enumerate(top_k, start=1)
        ]
    memberships_df = create_local_df(spark, memberships, "item int, basket int")
    assert to_multiset(
        find_most_similar(memberships_df, limit, min_shared, narrow)
    ) == to_multiset(expected)


def test_baskets_containing_all_items_are_not_expanded_into_pairs(spark):
    """Expanding these three baskets would produce 7.5 billion pairs."""
    memberships_df = spark.range(150_000).selectExpr(
        "id div 3 AS item", "id % 3 AS basket"
    )
    expected = [(item, 1, 0 if item else 1, 3, 1.0) for item in range(50_000)]
    assert to_multiset(find_most_similar(memberships_df, limit=1)) == to_multiset(
        expected
    )


@pytest.fixture
def stored_row_counts(monkeypatch):
    """Record the row count of each intermediate result materialized by the similarity and fuzzy operators."""
    counts = []

    def materialize_and_count(df, folder=None):
        materialized_df = materialize(df, folder)
        counts.append(materialized_df.count())
        return materialized_df

    for module in ("similarity", "fuzzy"):
        monkeypatch.setattr(
            f"playmart.operators.{module}.materialize", materialize_and_count
        )
    return counts


def test_large_overlapping_baskets_are_not_expanded_into_pairs(
    spark, stored_row_counts
):
    """Expanding 60 baskets that each contain half of the items would produce 15 million pairs."""
    is_member = np.random.default_rng(1).random((1000, 60)) < 0.5
    shared_counts = is_member.astype(int) @ is_member.T
    jaccard = shared_counts / (
        is_member.sum(axis=1)[:, None] + is_member.sum(axis=1) - shared_counts
    ) - np.eye(1000)
    top_k = np.argsort(-jaccard, axis=1, kind="stable")[:, :5]
    result_df = find_most_similar(
        create_local_df(spark, np.argwhere(is_member).tolist(), "item int, basket int"),
        limit=5,
    )
    expected = [
        (item, rank + 1, neighbor) for (item, rank), neighbor in np.ndenumerate(top_k)
    ]
    assert to_multiset(result_df.select("item", "rank", "partner")) == to_multiset(
        expected
    )
    assert max(stored_row_counts) <= 6 * is_member.sum()


def test_long_common_substrings_do_not_cause_row_explosion(spark, stored_row_counts):
    title_expr = "repeat('Symphony in D, ', 3) || left(md5(string(id)), 9) || repeat(' (live version)', 3)"
    titles_df = spark.range(2000).selectExpr("0", title_expr)
    misspelled_df = titles_df.toDF("key", "one").withColumn(
        "one", F.overlay("one", F.lit(""), 5, 1)
    )
    joined_df = edit_distance_join(
        misspelled_df, titles_df.toDF("key", "other"), ["key"], "one", "other", 2
    )
    assert to_multiset(joined_df.select("distance")) == {(1,): 2000}
    assert sum(stored_row_counts) <= 5 * 2000 + 1


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000).selectExpr("int(nullif(id, 7)) AS key", "id")
    keys_df = spark.range(0, 100_000, 7).selectExpr("nullif(id, 7) AS key")
    candidate_ids = {row.id for row in apply_bloom_filter(df, keys_df).collect()}
    assert (
        candidate_ids >= set(range(0, 100_000, 7))
        and len(candidate_ids) < 100_000 / 7 + 100
    )
