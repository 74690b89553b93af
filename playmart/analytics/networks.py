"""Artist graph analytics, with edges from shared names, shared sessions and play transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.analytics.sessions import transitions
from playmart.functions.text import normalize_text
from playmart.operators.frames import filter_not_null, count_by_key
from playmart.operators.graphs import (
    link_to_min_node,
    page_rank,
    find_connected_components,
)
from playmart.operators.joins import lookup_join
from playmart.operators.similarity import find_most_similar
from playmart.plans.events import SESSION_KEY
from playmart.plans.star import build_weighted_plays
from playmart.sources.dataset import History


def identity_groups(catalog: DataFrame) -> DataFrame:
    """Group artist ids that share a name, directly or transitively, ignoring case and leading or trailing spaces.

    Each group is identified by its lowest artist id. An id with no shared name forms a singleton group.
    """
    artist_names = (
        filter_not_null(catalog, "artist_id")
        .select("artist_id", normalize_text(F.col("artist_name")))
        .toDF("node", "name")
    )
    components = find_connected_components(
        link_to_min_node(artist_names.filter("name != ''"), "name")
    )
    artists = artist_names.select("node").distinct()
    artist_groups = artists.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    groups_with_counts = lookup_join(
        artist_groups,
        count_by_key(components, ["root"], "others"),
        ["root"],
        "left",
        profile=components,
    ).fillna(0)
    return groups_with_counts.select("node", "root", F.col("others") + 1).toDF(
        "artist_id", "group_id", "group_size"
    )


def similar_artists(
    history: History, limit: int = 5, min_shared_sessions: int = 2
) -> DataFrame:
    """Return the most similar artists for each artist, ranked by the Jaccard similarity of their sessions."""
    plays = build_weighted_plays(history, "artist_id", *SESSION_KEY)
    similar_pairs = find_most_similar(
        plays.select(F.col("artist_id").alias("item"), *SESSION_KEY),
        limit,
        min_shared_sessions,
    )
    return similar_pairs.toDF(
        "artist_id", "rank", "similar_artist_id", "shared_sessions", "similarity"
    )


def compute_artist_pagerank(events: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute PageRank over the artist transition graph, excluding self-loops."""
    edges = transitions(events, "artist").filter("source != target")
    return page_rank(edges, iterations).withColumnRenamed("node", "artist")
