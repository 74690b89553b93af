"""Exact substring deduplication: remove text found in an earlier document using a depth-limited suffix radix sort.

1. Suffixes are grouped into fragments (see `fragments`) and sharded by anchor, so identical windows are co-located.
2. Each shard runs an MSD radix sort on its suffixes, limited to the window length. The groups still tied at that depth
   are exactly the duplicate windows. Hashes are only used for sharding; equality is determined by comparing bytes.
3. The duplicate spans are collected per document and removed.

Two measures limit shard skew. Fragments are deduplicated before the shuffle, so even a passage or document that makes
up a third of the corpus is sent only once per batch. Fragments with a hot anchor, where many distinct fragments share
a common phrase, are split again using longer n-grams, up to the full window.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm import fragments
from playmart.llm.arrays import (
    flatten_binary_array,
    select_id_and_bytes,
    chunk_ranges_by_size,
    slices,
    expand_ranges,
    total_text_bytes,
)
from playmart.operators.sizing import repartition_if_small
from playmart.session import configured, materialize
from playmart.tasks import Batches, map_batches

# N-gram lengths used to select anchors. Each is the fallback when the previous length produces a hot anchor.
_GRAM_LENGTHS = (16, 32)

# Size limits for each text chunk, the fragments buffered before deduplication, and each suffix sort.
_CHUNK_BYTES = 2**17
_BUFFER_BYTES = 20 * 2**20
_SUFFIXES_PER_SORT = 2**15
_SHARDS_PER_TASK = 4

# Caps the hot anchor list at 32 MB. The list only affects shard balance, never the results.
_MAX_HOT_ANCHORS = 2**22

_SPAN_DDL = "doc_id long, start long, end long"
_PAYLOAD_DDL = "shard long, header binary, body binary, settled binary"
_SPAN_SCHEMA = pa.schema([(name, pa.int64()) for name in ("doc_id", "start", "end")])
_PAYLOAD_SCHEMA = pa.schema(
    [
        ("shard", pa.int64()),
        *((name, pa.binary()) for name in ("header", "body", "settled")),
    ]
)

# Frees the disk space used by the fragment shuffle as soon as the spans are materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 50, shard_bytes: int = 2**21
) -> DataFrame:
    """Remove from each `text` every substring of `window` bytes that also occurs under a smaller `doc_id`.

    Returns one row per input row: doc_id, n_bytes, `spans` (the maximal removed ranges, as start and exclusive end)
    and `kept`, the remaining UTF-8 bytes. Removal may split a multibyte character. Repeats within a document are kept.

    Null text is treated as empty, and text shorter than the window is unchanged. Rows sharing an id are not
    deduplicated against each other, and the union of their spans is removed from each. Rows with a null id are
    unchanged and do not affect other rows. Other columns are ignored, and empty input gives empty output.
    """
    texts = select_id_and_bytes(docs)
    spans = find_duplicate_spans(docs, window, shard_bytes)
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.collect_set(F.shiftleft("start", 32) + F.col("end")).alias("found")
    )
    with configured(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        spans_by_doc = materialize(spans_by_doc)
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return map_batches(
        repartition_if_small(texts).join(spans_by_doc, "doc_id", "left"),
        _remove_spans,
        schema,
    )


def find_duplicate_spans(
    docs: DataFrame, window: int = 50, shard_bytes: int = 2**21
) -> DataFrame:
    """Return byte spans (doc_id, start, end) covering exactly the windows that also occur in an earlier document.

    Spans may overlap. Each shard sorts the suffixes of about `shard_bytes` of text and needs roughly 20 times that
    much memory.
    """
    if window < 2:
        raise ValueError("a window has at least two bytes")
    texts = select_id_and_bytes(docs).filter(F.col("doc_id").isNotNull())
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        math.ceil(total_text_bytes(texts) / shard_bytes / _SHARDS_PER_TASK), parallelism
    )
    shards = num_tasks * _SHARDS_PER_TASK
    hot_anchors = _find_hot_anchors(
        repartition_if_small(texts), window, shard_bytes // 2
    )
    # Sort for determinism, so a retried task sends identical payloads to each shard.
    sorted_texts = repartition_if_small(texts).sortWithinPartitions("doc_id", "text")
    payloads = map_batches(
        sorted_texts,
        _partition_fragments,
        _PAYLOAD_DDL,
        window=window,
        shards=shards,
        crowded=hot_anchors,
    )
    by_shard = payloads.repartitionById(
        num_tasks, F.col("shard").cast("int")
    ).sortWithinPartitions("shard")
    return map_batches(by_shard, _sort_shards, _SPAN_DDL, window=window)


def group_suffixes_by_prefix(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and zero-based group ids of suffixes that share a `depth`-byte prefix, sorted by that prefix.

    Each radix pass sorts the tied groups by their next digit and drops suffixes whose prefix is now unique. A digit
    is as many bytes as fit in one machine word alongside the group id and the suffix index.
    """
    words = fragments.uint64_prefixes(data)
    groups = np.zeros(len(starts), np.uint64)
    offset = 0
    while offset < depth and len(starts):
        index_bits = len(starts).bit_length()
        width = min(
            depth - offset, (64 - index_bits - int(groups[-1]).bit_length()) // 8
        )
        digits = words[starts + offset] >> (64 - 8 * width)
        keys = np.sort(
            (groups << 8 * width | digits) << index_bits
            | np.arange(len(starts), dtype=np.uint64)
        )
        prefixes = keys >> index_bits
        is_boundary = np.concatenate([[True], prefixes[1:] != prefixes[:-1], [True]])
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        starts = starts[(keys[tied] & (1 << index_bits) - 1).view(np.int64)]
        groups = np.cumsum(is_boundary[tied], dtype=np.uint64) - 1
        offset = offset + width
    return starts, groups.view(np.int64)


def _gram_lengths(window: int) -> list[int]:
    return [*(length for length in _GRAM_LENGTHS if length < window), window]


def _chunk_texts(batches: Batches, window: int) -> Batches:
    """Yield small batches of (doc_id, start, text) chunks, overlapping so that each window lies in exactly one."""
    for batch in slices(batches, _CHUNK_BYTES):
        chunks = [
            {
                "doc_id": doc_id,
                "start": start,
                "text": text[start : start + _CHUNK_BYTES + window - 1],
            }
            for doc_id, text in zip(
                batch["doc_id"].to_pylist(), batch["text"].to_pylist()
            )
            for start in range(0, len(text) - window + 1, _CHUNK_BYTES)
        ]
        if chunks:
            yield from slices([pa.RecordBatch.from_pylist(chunks)], _CHUNK_BYTES)


def _split_and_deduplicate(
    texts: Batches, window: int, gram_length: int
) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
    """Split texts into fragments and deduplicate one buffer at a time, yielding (unique fragments, duplicate spans)."""
    buffer, buffer_bytes = [], 0
    for batch in texts:
        buffer.append(fragments.split_into_fragments(batch, window, gram_length))
        buffer_bytes += buffer[-1].nbytes
        if buffer_bytes >= _BUFFER_BYTES:
            combined = pa.concat_batches(buffer)
            buffer = []
            buffer_bytes = 0
            yield fragments.deduplicate_fragments(combined)
    if buffer:
        yield fragments.deduplicate_fragments(pa.concat_batches(buffer))


def _find_hot_anchors(texts: DataFrame, window: int, max_windows: int) -> np.ndarray:
    counts = map_batches(
        texts, _count_anchor_windows, "anchor long, windows long", window=window
    )
    counts = counts.groupBy("anchor").agg(F.sum("windows").alias("windows"))
    hot_anchors = (
        counts.filter(F.col("windows") > max_windows)
        .orderBy(F.desc("windows"), "anchor")
        .limit(_MAX_HOT_ANCHORS)
    )
    return hot_anchors.toArrow()["anchor"].to_numpy()


def _count_anchor_windows(batches: Batches, window: int) -> Batches:
    """Count the windows each batch would shuffle per anchor, keeping only counts above that of a typical fragment."""

    def count_windows(
        texts: Batches, gram_length: int, *fallback_lengths: int
    ) -> Batches:
        for deduped, _ in (
            _split_and_deduplicate(texts, window, gram_length)
            if fallback_lengths
            else ()
        ):
            anchors, anchor_indices = np.unique(
                deduped["anchor"].to_numpy(), return_inverse=True
            )
            counts = np.bincount(
                anchor_indices,
                pc.binary_length(deduped["text"]).to_numpy() - window + 1,
            )
            is_frequent = counts > window
            yield pa.record_batch(
                {
                    "anchor": anchors[is_frequent],
                    "windows": counts[is_frequent].astype(np.int64),
                }
            )
            yield from count_windows(
                slices([deduped.filter(is_frequent[anchor_indices])], _CHUNK_BYTES),
                *fallback_lengths,
            )

    return count_windows(_chunk_texts(batches, window), *_gram_lengths(window))


def _partition_fragments(
    batches: Batches, window: int, shards: int, crowded: np.ndarray
) -> Batches:
    """Yield per-shard payloads of compressed fragments, plus known duplicate spans that only pass through."""

    def generate_payloads(
        texts: Batches, gram_length: int, *fallback_lengths: int
    ) -> Batches:
        for deduped, duplicate_spans in _split_and_deduplicate(
            texts, window, gram_length
        ):
            is_hot = np.isin(
                deduped["anchor"].to_numpy(), crowded if fallback_lengths else []
            )
            yield _build_payloads(
                deduped, np.flatnonzero(~is_hot), duplicate_spans, shards
            )
            if is_hot.any():
                yield from generate_payloads(
                    slices([deduped.filter(is_hot)], _CHUNK_BYTES), *fallback_lengths
                )

    return generate_payloads(_chunk_texts(batches, window), *_gram_lengths(window))


def _build_payloads(
    deduped: pa.RecordBatch,
    indices: np.ndarray,
    duplicate_spans: pa.RecordBatch,
    shards: int,
) -> pa.RecordBatch:
    shard_ids = deduped["anchor"].to_numpy()[indices] // 256 % shards
    order = np.argsort(shard_ids, kind="stable")
    target_shards, shard_starts = np.unique(shard_ids[order], return_index=True)
    rows = []
    for shard_id, fragment_indices in zip(
        target_shards.tolist(), np.split(indices[order], shard_starts[1:])
    ):
        header, body = fragments.compress_fragments(deduped.take(fragment_indices))
        rows.append({"shard": shard_id, "header": header, "body": body})
    if len(duplicate_spans):
        rows.append(
            {
                "shard": duplicate_spans["doc_id"][0].as_py() % shards,
                "settled": duplicate_spans.serialize().to_pybytes(),
            }
        )
    return pa.RecordBatch.from_pylist(rows, _PAYLOAD_SCHEMA)


def _sort_shards(batches: Batches, window: int) -> Batches:
    payloads = (payload for batch in batches for payload in batch.to_pylist())
    for _, shard_payloads in groupby(payloads, itemgetter("shard")):
        buffer = []
        buffer_bytes = 0
        buffer_limit = 2 * _BUFFER_BYTES
        for payload in shard_payloads:
            if payload["settled"]:
                yield pa.ipc.read_record_batch(payload["settled"], _SPAN_SCHEMA)
                continue
            buffer.append(
                fragments.decompress_fragments(payload["header"], payload["body"])
            )
            buffer_bytes += buffer[-1].nbytes
            if buffer_bytes > buffer_limit:
                # A very common passage arrives once from each map task. Only its earliest occurrence is needed.
                deduped, duplicate_spans = fragments.deduplicate_fragments(
                    pa.concat_batches(buffer)
                )
                buffer = [deduped]
                buffer_bytes = deduped.nbytes
                buffer_limit = max(buffer_limit, 2 * deduped.nbytes)
                yield duplicate_spans
        if buffer:
            deduped, duplicate_spans = fragments.deduplicate_fragments(
                pa.concat_batches(buffer)
            )
            yield pa.concat_batches(
                [
                    duplicate_spans,
                    *(
                        _find_duplicate_windows(chunk, window)
                        for chunk in _split_shard_by_anchor(deduped, window)
                    ),
                ]
            )


def _split_shard_by_anchor(shard: pa.RecordBatch, window: int) -> Batches:
    """Split a shard by anchor into batches small enough to sort within the CPU cache."""
    anchors = shard["anchor"].to_numpy().astype(np.uint8)
    order = np.argsort(anchors, kind="stable")
    bounds = np.searchsorted(anchors[order], np.arange(257))
    suffix_counts = np.bincount(
        anchors, pc.binary_length(shard["text"]).to_numpy() - window + 1
    ).astype(np.int64)
    for start, stop in chunk_ranges_by_size(suffix_counts, _SUFFIXES_PER_SORT):
        yield shard.take(order[bounds[start] : bounds[stop]])


def _find_duplicate_windows(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return the spans of windows that also occur in an earlier document."""
    data, offsets = flatten_binary_array(batch["text"])
    sizes = np.diff(offsets)
    starts, groups = group_suffixes_by_prefix(
        data, expand_ranges(offsets[:-1], sizes - window + 1), window
    )
    fragment_indices = np.repeat(np.arange(len(batch)), sizes)[starts]
    doc_ids = batch["doc_id"].to_numpy()[fragment_indices]
    is_duplicate = (
        doc_ids
        > np.minimum.reduceat(doc_ids, np.flatnonzero(np.diff(groups, prepend=-1)))[
            groups
        ]
    )
    doc_offsets = (
        starts - offsets[fragment_indices] + batch["start"].to_numpy()[fragment_indices]
    )[is_duplicate]
    return fragments.merge_spans(
        doc_ids[is_duplicate], doc_offsets, doc_offsets + window
    )


def _remove_spans(batches: Batches) -> Batches:
    for batch in slices(batches, 2**22):
        packed_spans = batch["found"].flatten().to_numpy()
        row_indices = np.repeat(
            np.arange(len(batch)),
            batch["found"].value_lengths().fill_null(0).to_numpy(),
        )
        merged_spans = fragments.merge_spans(
            row_indices, packed_spans >> 32, packed_spans % 2**32
        )
        row_offsets = np.searchsorted(
            merged_spans["doc_id"].to_numpy(), np.arange(len(batch) + 1)
        )
        starts, ends = (
            merged_spans["start"].to_pylist(),
            merged_spans["end"].to_pylist(),
        )
        deduped_texts = [
            b"".join(
                text[end:start]
                for end, start in zip([0, *ends[lo:hi]], [*starts[lo:hi], None])
            )
            for text, (lo, hi) in zip(batch["text"].to_pylist(), pairwise(row_offsets))
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                "spans": pa.ListArray.from_arrays(
                    row_offsets, merged_spans.select(["start", "end"]).to_struct_array()
                ),
                "kept": pa.array(deduped_texts, pa.binary()),
            }
        )
