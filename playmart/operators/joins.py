"""Equi-joins that broadcast the lookup table if it is small and otherwise salt the hot keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.sizing import estimate_size_bytes, fits_broadcast

_SALT = "_salt"

# Slices (salt buckets) are hash-partitioned, so they must be much smaller than a partition to distribute evenly.
_SLICES_PER_PARTITION = 16

# A broadcast is collected on the driver first. Loops pay that cost every iteration, so they broadcast only tiny tables.
_REPEATED_BROADCAST_BYTES = 2**18


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(df: DataFrame, key_hash: Column) -> DataFrame:
    """Return each `_key_hash` with too many rows for one salt bucket, and the number of buckets it needs as `_slices`.

    There are always fewer hot keys than buckets, so the result size is bounded by the number of shuffle
    partitions regardless of the data. It is safe to broadcast.
    """
    key_counts = df.groupBy(key_hash.alias("_key_hash")).count()
    row_fraction = F.col("count") / key_counts.agg(F.sum("count")).scalar()
    num_salts = F.ceil(
        row_fraction * _SLICES_PER_PARTITION * _get_shuffle_partitions(df)
    )
    return key_counts.select("_key_hash", num_salts.alias("_slices")).filter(
        "_slices > 1"
    )


class _KeySalter:
    """Splits each hot key across several salt buckets. All other keys get salt 0."""

    def __init__(
        self, df: DataFrame, keys: Sequence[str], profile: DataFrame | None = None
    ):
        # Equal keys of different types hash differently, so cast every side to the key types of `df` first.
        schema = df.schema.toNullable()
        self._key_hash = F.xxhash64(
            *(F.col(key).try_cast(schema[key].dataType) for key in keys)
        )
        self.hot = find_hot_keys(df if profile is None else profile, self._key_hash)

    def scatter(self, df: DataFrame) -> DataFrame:
        """Assign each row one of its key's salts.

        The salt is a hash of the row and its partition id, which spreads even exact duplicates. Unlike a random
        salt, it is deterministic across task retries.
        """
        return self._salted(
            df,
            F.pmod(F.xxhash64(F.spark_partition_id(), *df.columns), F.col("_slices")),
        )

    def repeat(self, lookup: DataFrame) -> DataFrame:
        """Replicate each row for every salt of its key."""
        return self._salted(
            lookup, F.explode(F.sequence(F.lit(0), F.col("_slices") - 1))
        )

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        joined = df.withColumn("_key_hash", self._key_hash).join(
            F.broadcast(self.hot), "_key_hash", "left"
        )
        return joined.fillna(1, ["_slices"]).select(*df.columns, salt.alias(_SALT))


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    profile: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Perform `df.join(lookup, keys, how)` as an inner, left, semi or anti join that tolerates skew in `df`.

    A small enough lookup is broadcast and `df` is not shuffled. Otherwise both sides are shuffled, with hot keys
    salted and only their lookup rows replicated per salt. Skew in the lookup is handled by adaptive query
    execution, since both sides reach the join directly from a shuffle. Filter `df` before the join: Spark
    cannot push later filters down past the salt.

    Detecting hot keys requires a scan of the key columns. If `df` is expensive to compute, pass a cheaper
    DataFrame with a similar key distribution as `profile`. `tasks` sets the partition count of a shuffle join; use
    it only if the lookup has no hot keys. Both options affect data distribution, never the result.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a {how} join would repeat the unmatched rows of the lookup")
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(keys), how)
    salter = _KeySalter(df, keys, profile)
    salted, replicated = salter.scatter(df), salter.repeat(lookup)
    if tasks:
        salted, replicated = (
            side.repartition(tasks, *keys, _SALT) for side in (salted, replicated)
        )
    return salted.join(replicated, [*keys, _SALT], how).drop(_SALT)


@contextmanager
def repeated_lookups(
    df: DataFrame, keys: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield an inner `lookup_join` function for joining the same materialized `df` to a new lookup each iteration.

    Unless a lookup is tiny, `df` is salted, shuffled and sorted once and then cached, so only the lookups
    are shuffled afterwards. If an executor is lost, its partitions are recomputed from storage.
    """
    salter = _KeySalter(df, keys)
    salter.hot.persist()
    partitioned = salter.scatter(df).repartition(
        _get_shuffle_partitions(df), *keys, _SALT
    )
    partitioned = partitioned.sortWithinPartitions(*keys, _SALT).persist()

    def join(lookup: DataFrame) -> DataFrame:
        if estimate_size_bytes(lookup) <= _REPEATED_BROADCAST_BYTES and fits_broadcast(
            lookup
        ):
            return df.join(F.broadcast(lookup), list(keys))
        return partitioned.join(
            salter.repeat(lookup).hint("merge"), [*keys, _SALT]
        ).drop(_SALT)

    try:
        yield join
    finally:
        partitioned.unpersist()
        salter.hot.unpersist()


def star_join(fact: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Inner-join a fact table to `dimensions`, keyed by join column. Duplicate dimension keys fan out rows."""
    joined = fact
    for key, dimension in dimensions.items():
        joined = lookup_join(joined, dimension, [key], profile=fact)
    return joined
