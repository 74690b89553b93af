"""Helpers for applying a batch of changes to a stored table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum Bloom filter rows, at 16 bytes each. Sized for about ten million keys; more keys only add false positives.
_BLOOM_FILTER_WORDS = 2**21

# Number of hash buckets used to compare two versions of a table.
_CHECKSUM_BUCKETS = 1024


def apply_bloom_filter(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep rows with a null-safe match on the columns of `keys`, plus a few false positives, without shuffling `df`.

    The Bloom filter stores one 64-bit word per row, and its size is bounded regardless of the number of keys. Apply it
    before an exact join of a large table to a batch, so that only the likely matches are shuffled.
    """
    key_hash = F.xxhash64(
        *(
            F.col(name).cast(data_type)
            for name, data_type in df.select(*keys.columns).dtypes
        )
    )
    word_index = F.pmod(key_hash, F.lit(_BLOOM_FILTER_WORDS))
    bitmask = F.lit(0).cast("long")
    for shift in (40, 46, 52, 58):
        bit_index = F.shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        bitmask = bitmask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        )
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_set")
    )
    probes = df.withColumns({"_probe": word_index, "_bits": bitmask})
    is_set = (F.col("_probe") == F.col("_word")) & (
        F.col("_set").bitwiseAND(F.col("_bits")) == F.col("_bits")
    )
    return probes.join(F.broadcast(bloom_filter), is_set, "semi").select(*df.columns)


def find_new_rows(df: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct rows of `df` that are not in `existing`, using null-safe equality on all columns of `df`.

    Only existing rows that may match are shuffled, and a single aggregation compares both sides.
    """
    candidates = apply_bloom_filter(existing.select(*df.columns), df)
    combined = df.withColumn("_stored", F.lit(False)).union(
        candidates.withColumn("_stored", F.lit(True))
    )
    return (
        combined.groupBy(*df.columns)
        .agg(F.max("_stored").alias("_stored"))
        .filter("NOT _stored")
        .drop("_stored")
    )


def count_differing_rows(before: DataFrame, after: DataFrame) -> int:
    """Count added and removed rows, including duplicates, using null-safe equality on all columns.

    Both versions are fully scanned and hashed into buckets. A bucket is considered unchanged if its row count and
    the exact sums of two 64-bit row hashes match. Only rows in changed buckets are shuffled and compared.
    """
    # xxhash64 skips nulls, so include a null indicator for each column.
    values = [*before.columns, *map(F.isnull, before.columns)]
    hashes = {f"_hash_{seed}": F.xxhash64(F.lit(seed), *values) for seed in range(2)}
    combined = (
        before.withColumn("_sign", F.lit(-1))
        .union(after.withColumn("_sign", F.lit(1)))
        .withColumns(hashes)
    )
    combined = combined.withColumn(
        "_bucket", F.pmod("_hash_0", F.lit(_CHECKSUM_BUCKETS))
    )
    hash_halves = [
        F.shiftright(name, shift).bitwiseAND(2**32 - 1) - 2**31
        for name in hashes
        for shift in (0, 32)
    ]
    sums = F.array(
        F.sum("_sign"), *(F.sum(half * F.col("_sign")) for half in hash_halves)
    )
    changed = (
        combined.groupBy("_bucket")
        .agg(sums.alias("_sums"))
        .filter(F.exists("_sums", lambda total: total != 0))
    )
    if not (buckets := [bucket for (bucket,) in changed.select("_bucket").collect()]):
        return 0
    deltas = (
        combined.filter(F.col("_bucket").isin(buckets))
        .groupBy(*before.columns)
        .agg(F.sum("_sign").alias("_gain"))
    )
    return deltas.agg(F.sum(F.abs("_gain"))).first()[0] or 0


def with_merge_action(
    after: DataFrame, before: DataFrame, key: str, compare_cols: Sequence[str]
) -> DataFrame:
    """Add each row's merge `action`: 'inserted', 'updated' (in any of `compare_cols`) or 'unchanged'.

    Both versions must have one row per key.
    """
    previous = before.select(key, F.struct(*compare_cols).alias("_before"))
    action = (
        F.when(F.isnull("_before"), "inserted")
        .when(F.col("_before") == F.struct(*compare_cols), "unchanged")
        .otherwise("updated")
    )
    return after.join(previous, key, "left").select(
        *after.columns, action.alias("action")
    )
