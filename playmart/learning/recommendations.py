"""Song recommendations based on what other fans of a listener's favourite artists play.

The model holds one song chart per artist and uses the same algorithm at any data size. A listener's candidates come
from the charts of their favourite artists, which avoids a cross join of listeners and songs.

The top-k songs are computed exactly, using the three-phase algorithm of Cao and Wang ("Efficient top-k query
calculation in distributed networks", 2004): the top chart entries give a lower bound, the entries above a cutoff bound
every score, and only the remaining candidates are fully scored. Songs are shuffled as arrays of integer indices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from playmart.learning.tastes import (
    UNITS,
    split_by_slice,
    build_fan_charts,
    favourite_artists,
    to_fixed_point,
    unpack_share,
    unpack_song,
    with_fan_totals,
)
from playmart.operators.frames import count_by_key, union_all
from playmart.operators.joins import lookup_join
from playmart.operators.ranking import desc_with_tie_breakers, top_per_group
from playmart.operators.sequences import with_sequence_number
from playmart.operators.sizing import repartition_by_keys, estimate_task_count
from playmart.plans.events import exclude_guests
from playmart.plans.star import build_weighted_plays
from playmart.session import materialize, scratch_folder
from playmart.sources.dataset import History

# Number of hash bits used to break popularity ties, so that the long tail can be ranked in parallel.
_TIE_BITS = 6

# Charts are scanned down to this fraction of a listener's lower bound. Lower values leave fewer songs to fully score.
_CUTOFF = 0.75

# Target input size per task. Kept small because each listening history row expands to about ten chart entries.
_TASK_BYTES = 2**20

# Approximate maximum number of songs per listening history array.
_LIST_LENGTH = 4096


def recommend_songs(
    history: History,
    cutoff_ms: int,
    limit: int = 10,
    artists: int = 10,
    chart_length: int = 60,
) -> DataFrame:
    """Recommend `limit` unheard songs to each listener, using only plays before the cutoff.

    Each listener is profiled by their top `artists` artists, each with a chart of all songs its fans play. `score`
    estimates the share of similar listeners who play the song. Short lists are padded with popular songs at score 0.
    The search starts from the top `chart_length` songs of each chart, which affects performance but not the result.
    """
    train_history = history._replace(
        events=history.events.filter(F.col("ts") < cutoff_ms)
    )
    plays = exclude_guests(
        build_weighted_plays(train_history, "user_id", "song_id", "artist_id")
    )
    with scratch_folder(plays.sparkSession, "recommendations") as scratch:
        user_songs = materialize(
            plays.groupBy("user_id", "song_id").agg(
                F.min("artist_id").alias("artist_id")
            ),
            scratch,
        )
        tasks = estimate_task_count(user_songs, _TASK_BYTES)
        user_artist_counts = materialize(
            count_by_key(user_songs, ["user_id", "artist_id"], "songs"), scratch
        )
        favourites = materialize(
            favourite_artists(user_artist_counts, artists), scratch
        )
        favourites = materialize(with_fan_totals(favourites, artists), scratch)

        # A song's global popularity rank (`place`) also serves as its integer index.
        song_ranks = materialize(
            _rank_by_popularity(
                materialize(count_by_key(user_songs, ["song_id"], "listeners"), scratch)
            ),
            scratch,
        )
        indexed_songs = lookup_join(
            user_songs.select("user_id", "song_id"), song_ranks, ["song_id"]
        )
        indexed_songs = materialize(indexed_songs.select("user_id", "place"), scratch)
        user_totals = materialize(
            count_by_key(indexed_songs, ["user_id"], "total"), scratch
        )
        history_lists = materialize(
            _build_history_lists(indexed_songs, user_totals), scratch
        )
        entries = build_fan_charts(history_lists, favourites, tasks).withColumn(
            "band", _log2_bucket(unpack_share(F.col("entry")))
        )
        bands = entries.groupBy("artist_id", "slice", "band").agg(
            F.collect_list("entry").alias("entries")
        )
        charts = materialize(
            bands.withColumn("entries", F.sort_array("entries", asc=False)), scratch
        )

        tastes = favourites.select(
            "user_id",
            "artist_id",
            "slices",
            to_fixed_point(F.col("weight")).alias("weight"),
        )
        lower_bounds = materialize(
            _score_lower_bounds(
                history_lists, tastes, charts, chart_length, limit, tasks
            ),
            scratch,
        )
        candidates = materialize(
            _generate_candidates(
                history_lists, tastes, charts, lower_bounds, artists, limit, tasks
            ),
            scratch,
        )
        scores = union_all(
            [
                _score_candidates(candidates, tastes, charts, tasks),
                _popular_unheard(history_lists, limit),
            ]
        )
        song_scores = scores.groupBy("user_id", "place").agg(
            F.sum("score").alias("score"), F.min("filler").alias("filler")
        )
        order = [F.desc("score"), F.asc_nulls_last("filler")]
        ranked = song_scores.fillna(0, ["score"]).withColumn(
            "tier", F.rank().over(_listener_window(*order))
        )
        top_with_ties = materialize(
            ranked.filter(F.col("tier") <= limit).drop("tier"), scratch
        )
        top_songs = top_per_group(
            lookup_join(top_with_ties, song_ranks, ["place"]),
            ["user_id"],
            [*order, "song_id"],
            limit,
        )
        return materialize(
            top_songs.select(
                "user_id", "rank", "song_id", (F.col("score") / UNITS**2).alias("score")
            )
        )


def _listener_window(*order: Column) -> WindowSpec:
    return Window.partitionBy("user_id").orderBy(*order)


def _rank_by_popularity(songs: DataFrame) -> DataFrame:
    """Assign each song_id a unique 1-based rank (`place`), ordered by `listeners` descending."""
    block = F.struct(
        -F.col("listeners"), F.shiftright(F.xxhash64("song_id"), 64 - _TIE_BITS)
    )
    return with_sequence_number(songs, [], block, ["song_id"], "place").drop(
        "listeners"
    )


def _build_history_lists(indexed_songs: DataFrame, user_totals: DataFrame) -> DataFrame:
    """Collect each listener's song indices into `songs` with their `total` count, splitting long arrays across rows."""
    part = F.col("place") % F.ceil(F.col("total") / _LIST_LENGTH)
    partitioned = repartition_by_keys(
        lookup_join(indexed_songs, user_totals, ["user_id"]).withColumn("part", part),
        "user_id",
        "part",
    )
    return (
        partitioned.groupBy("user_id", "part", "total")
        .agg(F.collect_list("place").alias("songs"))
        .drop("part")
    )


def _partial_scores(
    user_charts: DataFrame, history_lists: DataFrame, tasks: int, *extra_aggs: Column
) -> DataFrame:
    """Sum the weighted chart `entries` into a `score` per user_id and unheard song, along with any extra aggregates."""
    heard_entries = history_lists.select("user_id", F.col("songs").alias("entries"))
    entries = (
        union_all([user_charts, heard_entries])
        .repartition(tasks, "user_id")
        .withColumn("entry", F.explode_outer("entries"))
    )
    grouped = entries.groupBy("user_id", unpack_song(F.col("entry")).alias("place"))
    score = F.sum(F.col("weight") * unpack_share(F.col("entry"))).alias("score")
    return (
        grouped.agg(score, F.max(F.isnull("weight")).alias("heard"), *extra_aggs)
        .filter("NOT heard")
        .drop("heard")
    )


def _score_lower_bounds(
    history_lists: DataFrame,
    tastes: DataFrame,
    charts: DataFrame,
    length: int,
    limit: int,
    tasks: int,
) -> DataFrame:
    """Compute a lower bound (`floor`) on each listener's top `limit` scores from the top `length` entries per chart.

    Listeners with fewer than `limit` unheard songs among those entries are omitted.
    """
    sorted_entries = F.sort_array(
        F.flatten(F.collect_list(F.slice("entries", 1, length))), asc=False
    )
    top_entries = charts.groupBy("artist_id").agg(
        F.slice(sorted_entries, 1, length).alias("entries")
    )
    scores = _partial_scores(
        lookup_join(tastes, top_entries, ["artist_id"]), history_lists, tasks
    )
    top_scores = top_per_group(
        scores.select("user_id", "score"), ["user_id"], [F.desc("score")], limit
    )
    return top_scores.filter(F.col("rank") == limit).select(
        "user_id", F.col("score").alias("floor")
    )


def _generate_candidates(
    history_lists: DataFrame,
    tastes: DataFrame,
    charts: DataFrame,
    lower_bounds: DataFrame,
    artists: int,
    limit: int,
    tasks: int,
) -> DataFrame:
    """Return the unheard `songs` that could rank in each user_id's top `limit`, including ties.

    A score is a weighted mean of shares, so at least one share must reach the lower bound. Joining on the share bucket
    (`band`) skips the long tail of each chart. Any skipped share is below the cutoff, which gives an upper bound
    (`ceiling`) on each song's score.
    """
    user_bands = (
        tastes.drop("slices").join(lower_bounds, "user_id", "left").fillna(0, ["floor"])
    )
    user_bands = user_bands.withColumn(
        "cutoff", F.floor(F.col("floor") / UNITS * _CUTOFF)
    )
    user_bands = user_bands.withColumn(
        "band", F.explode(F.sequence(F.lit(0), _log2_bucket(F.col("cutoff"))))
    )
    above_cutoff = F.filter(
        "entries", lambda entry: unpack_share(entry) >= F.col("cutoff")
    )
    user_charts = lookup_join(user_bands, charts, ["artist_id", "band"])
    user_charts = user_charts.filter(
        unpack_share(F.col("entries")[0]) >= F.col("cutoff")
    ).withColumn("entries", above_cutoff)
    extra_aggs = [
        F.sum("weight").alias("met"),
        F.max("cutoff").alias("cutoff"),
        F.max("floor").alias("floor"),
    ]
    # The rounded weights can sum to slightly more than 1.
    upper_bound = F.col("score") + (UNITS + artists - F.col("met")) * F.col("cutoff")
    candidates = (
        _partial_scores(user_charts, history_lists, tasks, *extra_aggs)
        .withColumn("ceiling", upper_bound)
        .filter("ceiling >= floor")
    )
    full_window = _listener_window(F.desc("score")).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_refined_bounds = candidates.withColumn(
        "floor", F.coalesce(F.nth_value("score", limit).over(full_window), F.lit(0))
    )
    return (
        with_refined_bounds.filter("ceiling >= floor")
        .groupBy("user_id")
        .agg(F.collect_list("place").alias("songs"))
    )


def _score_candidates(
    candidates: DataFrame, tastes: DataFrame, charts: DataFrame, tasks: int
) -> DataFrame:
    """Return each full artist chart's contribution to a candidate's score, as (user_id, place, score) rows."""
    lookups = split_by_slice(candidates.join(tastes, "user_id")).withColumnRenamed(
        "songs", "entries"
    )
    copartitioned = union_all([lookups, charts]).repartition(
        tasks, "artist_id", "slice"
    )
    entries = copartitioned.withColumn("entry", F.explode_outer("entries")).withColumn(
        "place", unpack_song(F.col("entry"))
    )
    share = unpack_share(
        F.max("entry").over(Window.partitionBy("place", "artist_id", "slice"))
    )
    return entries.select(
        "user_id", "place", (F.col("weight") * share).alias("score")
    ).filter("score > 0")


def _log2_bucket(share: Column) -> Column:
    """Return the log2 bucket of a share scaled by `UNITS`. Bucket 0 holds the largest shares."""
    return F.floor(F.log2(UNITS / F.greatest(share, F.lit(1))))


def _popular_unheard(history_lists: DataFrame, limit: int) -> DataFrame:
    """Return the `place` of each listener's most popular unheard songs, with their fallback rank in `filler`.

    These songs lie within `limit` ranks after the top of the ranking or after a heard song, and their rank is at most
    the number of songs heard plus `limit`. The cost therefore scales with the listening history, not the catalogue.
    """
    heard_ranks = history_lists.withColumn(
        "place", F.explode(F.array_prepend("songs", F.lit(0).cast("long")))
    )
    anchors = heard_ranks.filter(F.col("place") <= F.col("total") + limit)
    rank_range = F.posexplode(F.sequence("place", F.col("place") + limit))
    candidates = anchors.select("user_id", rank_range.alias("after", "place"))
    unheard = (
        candidates.groupBy("user_id", "place")
        .agg(F.min("after").alias("after"))
        .filter("after > 0")
        .drop("after")
    )
    return top_per_group(unheard, ["user_id"], ["place"], limit).withColumnRenamed(
        "rank", "filler"
    )
