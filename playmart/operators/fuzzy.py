"""An exact edit-distance join that avoids comparing all pairs.

Strings are compared only within buckets of bounded size, and oversized buckets are split without losing matches.
If a string is split into d + 1 segments, any d edits leave one segment intact near its original position, so only
strings sharing such a segment need to be compared (Li, Deng, Wang and Feng, "Pass-Join: a partition-based method for
similarity joins", 2011).

Segment boundaries lie within the part that varies in a bucket, so a common prefix or suffix, however long, never forms
its own segment. Many strings can still share a segment. Removing it from two matching strings keeps them within d
edits, so the same step is repeated on the remainders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.dates import trunc_div
from playmart.operators.frames import union_all
from playmart.operators.joins import lookup_join
from playmart.session import materialize, scratch_folder

# Buckets with more strings than this are split again, keeping the number of comparisons linear in the input size.
BUCKET_SPLIT_THRESHOLD = 64


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_col: str,
    right_col: str,
    max_distance: int,
    split_threshold: int = BUCKET_SPLIT_THRESHOLD,
) -> DataFrame:
    """Return distinct row pairs with equal join keys and strings within `max_distance`, along with their `distance`.

    The distance counts insertions, deletions and substitutions of single code points. `split_threshold` affects
    performance but not the result.
    """
    num_segments = max_distance + 1
    bucket_keys = [*keys, "_bucket"]
    with scratch_folder(left.sparkSession, "near-texts") as scratch:
        probes = materialize(
            left.withColumns({"_bucket": F.lit(0), "_rest": F.col(left_col)}), scratch
        )
        index = materialize(
            right.withColumns({"_bucket": F.lit(0), "_rest": F.col(right_col)}), scratch
        )
        candidates = []
        while True:
            oversized = materialize(
                _find_oversized_buckets(
                    index, bucket_keys, num_segments, split_threshold
                ),
                scratch,
            )
            candidates.append(
                lookup_join(
                    lookup_join(probes, oversized, bucket_keys, "anti"),
                    index.drop("_rest"),
                    bucket_keys,
                )
            )
            if oversized.isEmpty():
                break
            to_split = [
                lookup_join(side, oversized, bucket_keys).distinct()
                for side in (probes, index)
            ]
            probes, index = (materialize(side, scratch) for side in to_split)
            probes = _extract_segments(
                probes, _get_probe_positions(max_distance), num_segments
            )
            index = _extract_segments(
                index,
                [(0, segment, 0) for segment in range(num_segments)],
                num_segments,
            )

        # levenshtein exits early and returns -1 when the distance exceeds the threshold.
        scored = union_all(candidates).withColumn(
            "distance", F.levenshtein(left_col, right_col, max_distance)
        )
        return materialize(
            scored.filter("distance >= 0").drop("_bucket", "_rest").distinct()
        )


def _find_oversized_buckets(
    index: DataFrame, keys: Sequence[str], num_segments: int, threshold: int
) -> DataFrame:
    """Return the buckets to split, with the lengths of their common prefix (`_head`) and suffix (`_tail`)."""

    def common_prefix_length(text: Column) -> Column:
        # The common prefix of the lexicographic minimum and maximum is shared by all strings.
        matches = F.zip_with(
            F.split(F.min(text), ""),
            F.split(F.max(text), ""),
            lambda a, b: a.eqNullSafe(b),
        )
        return (F.array_position(F.array_append(matches, False), False) - 1).cast("int")

    # Strings differing in fewer than `num_segments` positions are already within the distance; splitting saves nothing.
    remainder = F.col("_rest")
    length = F.length("_rest")
    stats = index.filter(length >= num_segments).groupBy(*keys)
    stats = stats.agg(
        F.count("*").alias("texts"),
        F.max(length).alias("longest"),
        common_prefix_length(remainder).alias("_head"),
        F.least(
            common_prefix_length(F.reverse(remainder)),
            F.min(length) - common_prefix_length(remainder),
        ).alias("_tail"),
    )
    splittable = stats.filter(
        (F.col("texts") > threshold)
        & (F.expr("longest - _head - _tail") >= num_segments)
    )
    return splittable.select(*keys, "_head", "_tail")


def _get_probe_positions(max_distance: int) -> list[tuple[int, int, int]]:
    """Return every (length difference, segment, shift) to probe for an intact segment.

    There is always an intact segment n with at most n edits before it and at most `max_distance` - n after it.
    """
    offsets = range(-max_distance, max_distance + 1)
    return [
        (length_diff, segment, shift)
        for length_diff in offsets
        for segment in range(max_distance + 1)
        for shift in offsets
        if abs(shift) <= segment and abs(length_diff - shift) <= max_distance - segment
    ]


def _extract_segments(
    df: DataFrame, positions: Sequence[tuple[int, int, int]], num_segments: int
) -> DataFrame:
    """Return one row per string and position, with that segment removed from `_rest` and hashed into `_bucket`."""
    remainder, position, start, end = map(F.col, ("_rest", "_place", "_start", "_end"))
    length = F.col("_size") - position[0]
    segment = position[1]
    shift = position[2]

    def get_boundary(n: Column) -> Column:
        offset = F.col("_head") + trunc_div(
            (length - F.col("_head") - F.col("_tail")) * n, num_segments
        ).cast("int")
        offset = F.least(F.greatest(offset, F.col("_head")), length)
        return (
            F.when(n == 0, 0).when(n == num_segments, length).otherwise(offset) + shift
        )

    updated_cols = {
        "_bucket": F.xxhash64(
            "_bucket", length, segment, F.substr(remainder, start + 1, end - start)
        ),
        "_rest": F.concat(F.left(remainder, start), F.substr(remainder, end + 1)),
    }
    return (
        df.withColumn("_size", F.length(remainder))
        .withColumn("_place", F.explode(F.lit([list(pos) for pos in positions])))
        .withColumns(
            {"_start": get_boundary(segment), "_end": get_boundary(segment + 1)}
        )
        .filter("0 <= _start AND _start <= _end AND _end <= _size")
        .withColumns(updated_cols)
        .select(*df.columns)
        .drop("_head", "_tail")
    )
