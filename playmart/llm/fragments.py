"""Fragments: a compact representation for shuffling corpus suffixes to the tasks that sort them.

A window's anchor is its minimizer, the minimum hash of its n-grams. Equal windows always share an anchor, and adjacent
windows usually do (Roberts et al., "Reducing storage requirements for biological sequence comparison", 2004).
A fragment is the text covered by consecutive windows with the same anchor, and represents them at a fraction of their
total size. Fragment batches have the columns `doc_id`, `start`, `text` and `anchor`.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from playmart.llm.arrays import (
    build_binary_array,
    flatten_binary_array,
    sizes_to_offsets,
    expand_ranges,
)

# 2^64 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def uint64_prefixes(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a big-endian integer, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)


def _compute_anchors(data: np.ndarray, window_size: int, ngram_size: int) -> np.ndarray:
    words = uint64_prefixes(data) >> np.uint64(8 * max(8 - ngram_size, 0))
    hashes = np.zeros(len(data) - ngram_size + 1, np.uint64)
    for offset in [*range(0, ngram_size - 8, 8), max(ngram_size - 8, 0)]:
        hashes ^= words[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    covered = 1
    ngrams_per_window = window_size - ngram_size + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def split_into_fragments(
    texts: pa.RecordBatch, window_size: int, ngram_size: int
) -> pa.RecordBatch:
    """Split texts (doc_id, start, text) so each window is in one fragment. Texts must be at least one window long."""
    data, offsets = flatten_binary_array(texts["text"])
    anchors = _compute_anchors(data, window_size, ngram_size)
    stops = offsets[1:] - window_size + 1
    is_boundary = np.concatenate([[True], anchors[1:] != anchors[:-1], [True]])
    is_boundary[offsets[:-1]] = is_boundary[stops] = True
    boundaries = np.flatnonzero(is_boundary)
    text_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < stops[text_indices]
    starts = boundaries[:-1][in_bounds]
    sizes = np.diff(boundaries)[in_bounds] + window_size - 1
    text_indices = text_indices[in_bounds]
    return pa.record_batch(
        {
            "doc_id": texts["doc_id"].take(text_indices),
            "start": texts["start"].to_numpy()[text_indices]
            + starts
            - offsets[text_indices],
            "text": build_binary_array(
                data[expand_ranges(starts, sizes)], sizes_to_offsets(sizes)
            ),
            # Minimum hashes are skewed toward small values, so rehash them for a uniform distribution.
            "anchor": (anchors[starts] * _HASH_MULTIPLIER >> np.uint64(8)).astype(
                np.int64
            ),
        }
    )


def deduplicate_fragments(
    fragments: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Drop fragments that also occur under a lower doc_id in the batch. Return the rest and the dropped spans."""
    text_codes = fragments["text"].dictionary_encode().indices.to_numpy()
    doc_ids = fragments["doc_id"].to_numpy()
    min_doc_ids = np.full(len(text_codes), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, text_codes, doc_ids)
    is_duplicate = doc_ids > min_doc_ids[text_codes]
    starts = fragments["start"].to_numpy()[is_duplicate]
    sizes = pc.binary_length(fragments["text"]).to_numpy()[is_duplicate]
    return fragments.filter(~is_duplicate), merge_spans(
        doc_ids[is_duplicate], starts, starts + sizes
    )


def merge_spans(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    """Merge overlapping or adjacent spans into sorted (doc_id, start, end) intervals."""
    unique_doc_ids, doc_indices = np.unique(doc_ids, return_inverse=True)
    # Place documents 2^32 apart on one axis. An interval ends wherever as many spans have ended as have started.
    starts = np.sort(doc_indices << 32 | starts)
    ends = np.sort(doc_indices << 32 | ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    starts = np.concatenate([starts[:1], starts[gaps + 1]])
    ends = np.concatenate([ends[gaps], ends[-1:]])
    return pa.record_batch(
        {
            "doc_id": unique_doc_ids[starts >> 32],
            "start": starts % 2**32,
            "end": ends % 2**32,
        }
    )


def compress_fragments(fragments: pa.RecordBatch) -> tuple[bytes, bytes]:
    """Compress fragments into a header and a body, keeping only the lowest byte of each anchor."""
    data, offsets = flatten_binary_array(fragments["text"])
    id_deltas = np.diff(fragments["doc_id"].to_numpy(), prepend=0)
    fields = [
        id_deltas,
        fragments["start"].to_numpy(),
        np.diff(offsets),
        fragments["anchor"].to_numpy() % 256,
    ]
    # Transpose into byte planes so the many zero bytes in these small integers compress well.
    byte_planes = np.stack(fields, axis=1).view(np.uint8).T
    return zstandard.compress(byte_planes.tobytes(), 1), zstandard.compress(data, 3)


def decompress_fragments(header: bytes, body: bytes) -> pa.RecordBatch:
    byte_planes = np.frombuffer(zstandard.decompress(header), np.uint8).reshape(
        4 * 8, -1
    )
    id_deltas, starts, sizes, anchors = byte_planes.T.copy().view(np.int64).T
    text = build_binary_array(zstandard.decompress(body), sizes_to_offsets(sizes))
    return pa.record_batch(
        {
            "doc_id": np.cumsum(id_deltas),
            "start": starts,
            "text": text,
            "anchor": anchors,
        }
    )
