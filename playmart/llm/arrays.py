"""Arrow batch and flat array helpers for text operators that run in Python workers."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.expressions import bytes_or_empty
from playmart.tasks import Batches


def select_id_and_bytes(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and the UTF-8 bytes of `text`, treating null text as empty."""
    return docs.select(F.col("doc_id").cast("long"), bytes_or_empty().alias("text"))


def total_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def chunk_ranges_by_size(
    sizes: np.ndarray, target_size: int
) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges whose sizes sum to about `target_size`, exceeding it by at most one item."""
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // target_size
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    )


def slices(batches: Batches, target_bytes: int) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `target_bytes` of `text` each, to bound memory usage."""
    for batch in batches:
        for start, stop in chunk_ranges_by_size(
            pc.binary_length(batch["text"]).to_numpy(), target_bytes
        ):
            yield batch.slice(start, stop - start)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges [start, start + size)."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a binary array's bytes and its value offsets. The array must not contain nulls."""
    values = values.cast(pa.binary())
    offsets = np.frombuffer(values.buffers()[1], np.int32)[
        values.offset : values.offset + len(values) + 1
    ]
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, (offsets - offsets[0]).astype(np.int64)


def build_binary_array(data: np.ndarray | pa.Buffer, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. This is the inverse of `flatten_binary_array`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
