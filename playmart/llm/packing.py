"""Order-preserving packing of documents into training sequences using dynamic programming.

Documents are concatenated in doc_id order, and the token stream is split into sequences so as to minimize the sum of
padding and truncation penalties. The stream is processed in parallel shards of a few million tokens each, at the cost
of one partially filled sequence per shard.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.arrays import (
    build_binary_array,
    flatten_binary_array,
    expand_ranges,
    total_text_bytes,
)
from playmart.llm.expressions import large_literal
from playmart.llm.word_tokens import ID_TYPE, tokenize
from playmart.tasks import Batches, map_batches

# Caps the list of shard boundaries at 1 MB. Larger shards are packed in chunks.
_MAX_SHARDS = 2**17

# Number of doc_ids sampled per shard to balance shard sizes.
_DRAWS = 16

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, padding long, ids binary"


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length and the penalties for cutting inside a document, measured in padding tokens.

    Cuts between documents have no penalty. A sentence longer than `stride` may also be cut every `stride` tokens.
    `stretch` is the approximate maximum number of tokens per dynamic programming run, which bounds task memory.
    """

    length: int = 4096
    sentence_penalty: int = 16
    mid_sentence_penalty: int = 64
    stride: int = 64
    stretch: int = 2**22


def pack_documents(
    docs_df: DataFrame,
    tokenizer_file: str,
    end_id: int,
    windows: PackingConfig = PackingConfig(),
    shard_bytes: int = 2**23,
) -> DataFrame:
    """Tokenize each full `text` (see `tokenize`) and pack it (see `pack`) in shards of about `shard_bytes` of text.

    The result depends only on the input rows, not on partitioning or task retries.
    """
    num_shards = min(total_text_bytes(docs_df) // shard_bytes, _MAX_SHARDS)
    # Taking the ids with the lowest hashes gives a uniform, deterministic sample.
    doc_ids_df = docs_df.select(F.col("doc_id").cast("long")).dropna()
    sampled_ids = (
        doc_ids_df.orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(num_shards * _DRAWS)
        .toArrow()["doc_id"]
        .to_numpy()
    )
    return pack(
        tokenize(docs_df, tokenizer_file, end_id),
        np.unique(sampled_ids)[_DRAWS::_DRAWS].tolist(),
        windows,
    )


def pack(
    tokenized_df: DataFrame,
    shard_boundaries: Sequence[int],
    windows: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Pack rows (doc_id, ids, sentence_ends) into sequences. Each id in the sorted `shard_boundaries` starts a shard.

    Returns one row per piece: doc_id; `start`, its token offset in the document; length; doc_tokens; sequence_id, which
    increases with doc_id but has gaps; `offset` in the sequence; `padding` for the whole sequence; and its token ids.
    A sequence whose length is a power of two needs no padding.

    Every token belongs to exactly one piece, regardless of document length. Duplicate rows are each packed once,
    ordered by `ids`, and rows with a null doc_id come first. Other columns are ignored. Empty input returns no rows.
    """
    sharded_df = tokenized_df.select(
        "doc_id",
        "ids",
        "sentence_ends",
        _shard_index(F.col("doc_id"), shard_boundaries).alias("shard"),
    )
    sorted_df = sharded_df.repartitionById(
        len(shard_boundaries) + 1, "shard"
    ).sortWithinPartitions(*sharded_df.columns)
    return map_batches(sorted_df, _pack_shard, _PIECES_SCHEMA, windows=windows)


def _shard_index(doc_id: Column, shard_boundaries: Sequence[int]) -> Column:
    """Count the shard boundaries less than or equal to `doc_id` using binary search."""
    boundary_array = large_literal(list(shard_boundaries), "array<long>")
    steps = F.lit([2**bit for bit in range(len(shard_boundaries).bit_length(), -1, -1)])

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundary_array, index + step - 1) <= doc_id, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)


def find_optimal_cuts(
    positions: list[int], penalties: list[int], max_length: int
) -> list[int]:
    """Select minimum-cost cuts from ascending `positions`, including both ends, with no gap over `max_length`.

    Cutting at j after a cut at i costs cost[i] + max_length - (positions[j] - positions[i]) + penalties[j].
    The best predecessor is therefore the i within range that minimizes cost[i] + positions[i]. A monotonic queue
    keeps this sliding-window minimum at its front. Each position is pushed and popped at most once.
    """
    predecessors = [0] * len(positions)
    queue = deque([(positions[0], 0)])
    for current in range(1, len(positions)):
        while positions[queue[0][1]] < positions[current] - max_length:
            queue.popleft()
        min_total, predecessors[current] = queue[0]
        total = min_total + max_length + penalties[current]
        while queue and queue[-1][0] >= total:
            queue.pop()
        queue.append((total, current))
    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return [positions[index] for index in reversed(cut_indices)]


def _pack_shard(batches: Batches, windows: PackingConfig) -> Batches:
    next_sequence_id = 0
    for chunk in _rebatch_by_size(batches, windows.stretch * ID_TYPE.itemsize):
        pieces = _pieces(
            chunk, windows, max(next_sequence_id, chunk["shard"][0].as_py() << 32)
        )
        if len(pieces):
            next_sequence_id = pieces["sequence_id"][-1].as_py() + 1
            yield pieces


def _rebatch_by_size(batches: Batches, target_bytes: int) -> Batches:
    """Rebatch a shard. Each chunk ends with the document that reaches `target_bytes`, regardless of input batching."""
    buffered, remaining_bytes = [], target_bytes
    for batch in batches:
        while (offsets := flatten_binary_array(batch["ids"])[1])[-1] >= remaining_bytes:
            split_index = np.searchsorted(offsets, remaining_bytes)
            yield pa.concat_batches([*buffered, batch.slice(0, split_index)])
            buffered = []
            remaining_bytes = target_bytes
            batch = batch.slice(split_index)
        buffered.append(batch)
        remaining_bytes -= offsets[-1]
    if buffered:
        yield pa.concat_batches(buffered)


def _candidate_cuts(
    doc_starts: np.ndarray, sentence_ends: pa.Array, windows: PackingConfig
) -> tuple[list[int], list[int]]:
    """Return all positions where a sequence may end, and the penalty for each."""
    ends = sentence_ends.flatten().to_numpy() + np.repeat(
        doc_starts[:-1], sentence_ends.value_lengths().to_numpy()
    )
    boundaries = np.sort(np.append(doc_starts, ends))
    stride = min(windows.stride, windows.length)
    # Each boundary is a candidate, as is every stride step before the next boundary.
    counts = np.append(-(-np.diff(boundaries) // stride), 1)
    steps = expand_ranges(np.zeros_like(counts), counts)
    positions = np.repeat(boundaries, counts) + steps * stride
    penalties = np.where(
        steps > 0, windows.mid_sentence_penalty, windows.sentence_penalty
    )
    penalties[np.searchsorted(positions, doc_starts)] = 0
    return positions.tolist(), penalties.tolist()


def _pieces(
    chunk: pa.RecordBatch, windows: PackingConfig, first_sequence_id: int
) -> pa.RecordBatch:
    data, offsets = flatten_binary_array(chunk["ids"])
    doc_starts = offsets // ID_TYPE.itemsize
    cuts = np.array(
        find_optimal_cuts(
            *_candidate_cuts(doc_starts, chunk["sentence_ends"], windows),
            windows.length,
        )
    )
    boundaries = np.union1d(doc_starts, cuts)
    sequence_lengths = np.diff(cuts)
    doc_indices, sequence_indices = (
        np.searchsorted(starts, boundaries[:-1], "right") - 1
        for starts in (doc_starts, cuts)
    )
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"].take(doc_indices),
            "start": boundaries[:-1] - doc_starts[doc_indices],
            "length": np.diff(boundaries),
            "doc_tokens": np.diff(doc_starts)[doc_indices],
            "sequence_id": first_sequence_id + sequence_indices,
            "offset": boundaries[:-1] - cuts[sequence_indices],
            "padding": np.where(
                sequence_lengths & (sequence_lengths - 1),
                windows.length - sequence_lengths,
                0,
            )[sequence_indices],
            "ids": build_binary_array(data, boundaries * ID_TYPE.itemsize),
        }
    )
