"""SimHash near-duplicate detection: find documents whose 64-bit fingerprints are within a small Hamming distance.

If the bits are split into `max_distance + 1` blocks, two fingerprints within that distance match on at least one block
(Manku et al., "Detecting near-duplicates for web crawling", 2007). Fingerprints are therefore bucketed by block, and
the Hamming distance is verified within each bucket. Oversized buckets are split recursively in the same way, using the
bits that still vary within them. This bounds the bucket size per task without missing any edge.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.arrays import select_id_and_bytes, chunk_ranges_by_size
from playmart.llm.expressions import let
from playmart.operators.frames import union_all
from playmart.operators.graphs import find_connected_components
from playmart.operators.joins import lookup_join
from playmart.operators.sizing import repartition_if_small
from playmart.session import materialize, scratch_folder
from playmart.tasks import Batches, map_batches

_SEED = 42
_BUCKET_COLUMNS = ["mask", "block"]
_EDGE_SCHEMA = "node long, root long"

# Per-task batch sizes for a text's shingles, bucket members, and edges to contract.
_SHINGLE_BATCH_SIZE = 2**15
_MEMBER_BATCH_SIZE = 2**16
_EDGE_BATCH_SIZE = 2**20


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    bucket_limit: int = 4096,
) -> DataFrame:
    """Return each input row's doc_id, `fingerprint` and `component_id`, the minimum doc_id in its connected component.

    Fingerprints are connected if they differ in at most `max_distance` bits. `bucket_limit` only affects performance.
    Text that is null or has no words gets fingerprint 0 and is matched as usual. Duplicate rows get the same result.
    A row with a null id is grouped but never supplies the component_id, which is null if all ids in the group are null.
    Other columns are ignored, and empty input gives empty output.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    with scratch_folder(docs.sparkSession, "simhash") as scratch_dir:
        deduped = materialize(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")),
            scratch_dir,
        )
        edges = materialize(
            _build_edges(
                deduped.select("fingerprint"), max_distance, bucket_limit, scratch_dir
            ),
            scratch_dir,
        )
        # Most edges are found in several blocks. Contracting them first shrinks the graph to iterate over.
        num_partitions = edges.count() // _EDGE_BATCH_SIZE + 1
        roots = find_connected_components(
            map_batches(edges.coalesce(num_partitions), _contract_edges, _EDGE_SCHEMA)
        )
        members = roots.union(roots.select("root", "root").distinct()).toDF(
            "fingerprint", "root"
        )
        labels = (
            members.join(deduped, "fingerprint")
            .groupBy("root")
            .agg(F.min("least_id").alias("named"))
        )
        labeled = lookup_join(members, materialize(labels, scratch_dir), ["root"]).drop(
            "root"
        )
        component_id = F.coalesce("named", "least_id").alias("component_id")
        groups = materialize(
            deduped.join(labeled, "fingerprint", "left").select(
                "fingerprint", component_id
            )
        )
    return lookup_join(fingerprints, groups, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the minimum doc_id in each near-duplicate group, preserving all columns.

    Documents are identified by id, so rows sharing an id are kept or dropped together. Rows with a null id are kept.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    duplicates = groups.groupBy("doc_id").agg(
        F.every(F.col("doc_id") != F.col("component_id")).alias("is_copy")
    )
    duplicates = materialize(duplicates.filter("is_copy").select("doc_id"))
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "anti")


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return each row's doc_id and the SimHash `fingerprint` of its full text as a signed long."""
    texts = repartition_if_small(select_id_and_bytes(docs))
    return map_batches(
        texts,
        _fingerprint_batches,
        "doc_id long, fingerprint long",
        shingle_words=shingle_words,
    )


def _fingerprint_batches(batches: Batches, shingle_words: int) -> Batches:
    for batch in batches:
        fingerprints = [
            _compute_simhash(text.as_py(), shingle_words) for text in batch["text"]
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "fingerprint": pa.array(fingerprints, pa.int64()),
            }
        )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the bits set in over half of the shingles' XXH64 hashes. Lowercasing and tokenization are ASCII-only."""
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def _build_edges(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int, scratch_dir: str
) -> DataFrame:
    """Build edges (node, root) with the same connectivity as all distinct fingerprint pairs within `max_distance`."""
    if not 0 <= max_distance < bucket_limit.bit_length():
        raise ValueError(
            "bucket_limit has to be at least 2 ** max_distance, or a split could leave a block empty"
        )
    edge_dfs = []
    to_split = fingerprints.withColumn(
        "masks",
        _block_masks(F.lit(0).cast("long"), F.lit(-1).cast("long"), max_distance),
    )
    while True:
        blocks = to_split.select("fingerprint", F.explode("masks").alias("mask"))
        blocks = blocks.withColumn(
            "block", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        if edge_dfs:
            # Deduplicate, since splitting different buckets can produce the same block.
            blocks = materialize(blocks.distinct(), scratch_dir)
        varying_mask = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        stats = blocks.groupBy(*_BUCKET_COLUMNS).agg(
            F.count("*").alias("size"), varying_mask.alias("varying")
        )
        split_masks = _block_masks(F.col("mask"), F.col("varying"), max_distance).alias(
            "masks"
        )
        oversized = materialize(
            stats.filter(F.col("size") > bucket_limit).select(
                *_BUCKET_COLUMNS, split_masks
            ),
            scratch_dir,
        )

        within_limit = lookup_join(blocks, oversized, _BUCKET_COLUMNS, "anti")
        buckets = within_limit.groupBy(*_BUCKET_COLUMNS).agg(
            F.collect_list("fingerprint").alias("members")
        )
        buckets = buckets.select("members").filter(F.size("members") > 1)
        edge_dfs.append(
            map_batches(
                buckets,
                _verify_candidate_pairs,
                _EDGE_SCHEMA,
                max_distance=max_distance,
            )
        )
        if oversized.isEmpty():
            return union_all(edge_dfs)
        to_split = lookup_join(blocks, oversized, _BUCKET_COLUMNS)


def _block_masks(base_mask: Column, varying_mask: Column, max_distance: int) -> Column:
    """Distribute the varying bits round-robin across `max_distance + 1` masks, each combined with `base_mask`."""
    num_blocks = max_distance + 1

    def distribute_bits(bits: Column) -> Column:
        def build_mask(block: Column) -> Column:
            return F.aggregate(
                F.filter(bits, lambda _, i: i % num_blocks == block),
                base_mask,
                lambda acc, x: acc + x,
            )

        return F.transform(F.sequence(F.lit(0), F.lit(num_blocks - 1)), build_mask)

    all_bits = F.expr(
        f"array({', '.join(f'shiftleft(1L, {bit})' for bit in range(64))})"
    )
    return let(
        F.filter(all_bits, lambda bit: varying_mask.bitwiseAND(bit) != 0),
        distribute_bits,
    )


def _verify_candidate_pairs(batches: Batches, max_distance: int) -> Batches:
    """Compute pairwise Hamming distances within each bucket and yield only a spanning forest of the matching pairs."""
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy()
        for start, stop in chunk_ranges_by_size(sizes, _MEMBER_BATCH_SIZE):
            members = batch["members"][start:stop].flatten().to_numpy()
            bucket_ends = np.repeat(np.cumsum(sizes[start:stop]), sizes[start:stop])
            union_find = _UnionFind(members)
            left = np.arange(len(members))
            for offset in range(1, sizes[start:stop].max()):
                left = left[left + offset < bucket_ends[left]]
                distances = np.bitwise_count(
                    (members[left] ^ members[left + offset]).view(np.uint64)
                )
                matches = left[distances <= max_distance]
                union_find.join(matches, matches + offset)
            yield union_find.links()


def _contract_edges(batches: Batches) -> Batches:
    def contract_batch(edges: pa.RecordBatch) -> pa.RecordBatch:
        union_find = _UnionFind(
            np.concatenate([edges["node"].to_numpy(), edges["root"].to_numpy()])
        )
        union_find.join(np.arange(len(edges)), np.arange(len(edges)) + len(edges))
        return union_find.links()

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _EDGE_BATCH_SIZE:
            yield contract_batch(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield contract_batch(pa.concat_batches(buffer))


class _UnionFind:
    """Vectorized union-find over the values of an array. Each set's root is its minimum value."""

    def __init__(self, values: np.ndarray):
        self._values, self._node_at = np.unique(values, return_inverse=True)
        self._roots = np.arange(len(self._values))

    def join(self, left_indices: np.ndarray, right_indices: np.ndarray) -> None:
        root_pairs = self._roots[self._node_at[np.stack([left_indices, right_indices])]]
        while (root_pairs := root_pairs[:, root_pairs[0] != root_pairs[1]]).size:
            np.minimum.at(self._roots, root_pairs.max(axis=0), root_pairs.min(axis=0))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents
            root_pairs = self._roots[root_pairs]

    def links(self) -> pa.RecordBatch:
        non_roots = np.flatnonzero(self._roots != np.arange(len(self._roots)))
        return pa.record_batch(
            {
                "node": self._values[non_roots],
                "root": self._values[self._roots[non_roots]],
            }
        )
