"""Listener taste profiles: each listener's most distinctive artists, and charts of what those artists' fans play."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators.frames import count_by_key
from playmart.operators.joins import lookup_join
from playmart.operators.ranking import desc_with_tie_breakers, top_per_group

# Shrinkage constant that stabilizes artists with few listeners. Evidence from this many listeners gets half weight.
_HALF_TRUST = 10

# Fixed-point scale. Weights and shares have seven decimal places and are stored as integers in charts and scores.
UNITS = 10**7

# A chart entry is packed into one long, with the 24-bit share above the song index, so entries sort by share.
_SONG_BITS = 39

# An artist's chart is sharded by song, with one slice per this many fans. Each slice is processed independently.
_FANS_PER_SLICE = 2048


def favourite_artists(user_artist_counts: DataFrame, artists: int) -> DataFrame:
    """Return each listener's most distinctive artists, with weights normalized to sum to 1.

    `user_artist_counts` holds the number of `songs` per user_id and artist_id. Weights are TF-IDF style: they rise with
    the songs heard and the artist's rarity, but are shrunk for artists with too few other fans to learn from.
    """
    fans = F.col("fans")
    total_users = user_artist_counts.agg(F.count_distinct("user_id")).scalar()
    smoothed_idf = F.log1p(total_users / fans) * (fans - 0.9) / (fans + _HALF_TRUST)
    artist_idf = count_by_key(user_artist_counts, ["artist_id"], "fans").select(
        "artist_id", smoothed_idf.alias("telling")
    )
    weighted = lookup_join(user_artist_counts, artist_idf, ["artist_id"]).withColumn(
        "weight", F.col("songs") * F.col("telling")
    )
    top_artists = top_per_group(
        weighted, ["user_id"], desc_with_tie_breakers("weight", "artist_id"), artists
    )
    normalized_weight = F.col("weight") / F.sum("weight").over(
        Window.partitionBy("user_id")
    )
    # Decimal sums are order-independent, which keeps tie-breaking deterministic across runs.
    return top_artists.select(
        "user_id", "artist_id", normalized_weight.cast("decimal(8,7)").alias("weight")
    )


def to_fixed_point(fraction: Column) -> Column:
    return (fraction.cast("decimal(8,7)") * UNITS).cast("long")


def unpack_share(entry: Column) -> Column:
    """Extract the share, scaled by `UNITS`, from a packed chart entry. A plain song index has share 0."""
    return F.shiftright(entry, _SONG_BITS)


def unpack_song(entry: Column) -> Column:
    return entry.bitwiseAND(2**_SONG_BITS - 1)


def with_fan_totals(favourites: DataFrame, artists: int) -> DataFrame:
    """Add each artist's smoothed total fan weight (`voters`) and the number of `slices` in their chart."""
    totals = favourites.groupBy("artist_id").agg(
        (F.sum("weight") + _HALF_TRUST / artists).alias("voters"),
        F.ceil(F.count("*") / _FANS_PER_SLICE).alias("slices"),
    )
    return lookup_join(favourites, totals, ["artist_id"])


def split_by_slice(song_lists: DataFrame) -> DataFrame:
    """Split each `songs` array into one row per chart `slice` that its songs map to."""
    num_slices = F.col("slices")
    is_single_slice = F.col("slices") == 1
    slice_ids = F.array_distinct(F.transform("songs", lambda song: song % num_slices))
    sliced = song_lists.withColumn(
        "slice",
        F.explode_outer(
            F.when(is_single_slice, F.array(num_slices - 1)).otherwise(slice_ids)
        ),
    )
    songs_in_slice = F.filter("songs", lambda song: song % num_slices == F.col("slice"))
    return sliced.withColumn(
        "songs", F.when(is_single_slice, F.col("songs")).otherwise(songs_in_slice)
    )


def build_fan_charts(
    history_lists: DataFrame, favourites: DataFrame, tasks: int
) -> DataFrame:
    """Build one packed `entry` per artist_id, `slice` and song, holding the weighted share of fans who play the song.

    `history_lists` holds each user_id's song indices in `songs`, in one or more rows. `favourites` is the output of
    `with_fan_totals`. The arrays are shuffled intact and only exploded in the task that aggregates them.
    """
    fan_songs = split_by_slice(history_lists.join(favourites, "user_id")).select(
        "artist_id", "slice", "voters", "weight", "songs"
    )
    exploded = fan_songs.repartition(tasks, "artist_id", "slice").withColumn(
        "song", F.explode_outer("songs")
    )
    song_shares = exploded.groupBy("artist_id", "slice", "song").agg(
        (F.sum("weight") / F.max("voters")).alias("share")
    )
    entry = F.shiftleft(to_fixed_point(F.col("share")), _SONG_BITS) + F.col("song")
    return song_shares.select("artist_id", "slice", entry.alias("entry"))
