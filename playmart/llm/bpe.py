"""Byte-level BPE tokenization, with merges applied by Spark higher-order functions over a literal rank map.

The corpus is pre-tokenized into words and word frequencies are counted. A bounded number of frequent words are encoded
once and broadcast as a lexicon. The remaining rare words are encoded inline by the same expression, which is cheaper
than a join for words that seldom repeat. Documents and tokens are never shuffled.
"""

from __future__ import annotations

import base64
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.arrays import build_binary_array, flatten_binary_array, slices
from playmart.llm.expressions import large_literal, let, text_or_empty
from playmart.operators.sizing import repartition_if_small
from playmart.session import materialize, scratch_folder
from playmart.tasks import Batches, map_batches

# Matches contractions, runs of letters, digits or symbols with an optional leading space, and runs of whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Longer words are excluded from the lexicon, which caps an entry at 170 bytes (about 30 is typical).
_LEXICON_WORD_BYTES = 32
_LEXICON_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.list_(pa.int32())})

_SLICE_BYTES = 9 * 2**20

# During merging, each piece is packed into one long: its token id in the low bits, and the rank of merging it with
# the next piece in the high bits. The minimum value in a word therefore identifies the next pair to merge.
_ID_BITS = 24
_BOUNDARY_ID = 2**_ID_BITS - 1
_UNRANKED = _BOUNDARY_ID << _ID_BITS

# Words with more pieces than this have all their lowest-rank pairs merged in a single step.
_LONG_WORD_THRESHOLD = 64

# Hash multiplier that avoids collisions between pairs of single bytes, which are the most frequent lookups.
_BUCKET_STRIDE = 257


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from byte strings to ranks, which are also their token ids, and a pre-tokenization pattern.

    Ranks must list the single bytes first and then follow merge order, as produced by BPE training.
    The pattern must start a new word at any space adjacent to a visible character, as all common patterns do.
    """

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary has a rank for each of the 256 bytes"
            )

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Load a `.tiktoken` file, where each line holds a base64-encoded piece and its rank."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(piece): int(rank) for piece, rank in filter(None, lines)},
            pattern,
        )

    @property
    def buckets(self) -> int:
        return 1 << max(self.ranks.values()).bit_length()

    def rank_map(self) -> Column:
        """Build a hash table from token id pairs to merge ranks, since Spark map lookups are linear scans.

        Each bucket starts with the default for a miss, followed by alternating left ids and values. The bucket and
        the left id uniquely determine the right id.
        """
        table = [[_UNRANKED] for _ in range(self.buckets)]
        for piece, rank in self.ranks.items():
            for split_pos in range(1, len(piece)):
                left = self.ranks.get(piece[:split_pos])
                right = self.ranks.get(piece[split_pos:])
                if left is not None and right is not None:
                    table[(left * _BUCKET_STRIDE + right) % len(table)] += [
                        left,
                        rank << _ID_BITS,
                    ]
        return large_literal(table, "array<array<long>>")

    def byte_ids(self) -> Column:
        return large_literal(
            [self.ranks[bytes([byte])] for byte in range(256)], "array<long>"
        )

    def pieces(self) -> Column:
        """Return an array of byte strings indexed by token id, with null for unused ids."""
        by_rank = {
            rank: base64.b64encode(piece).decode() for piece, rank in self.ranks.items()
        }
        return large_literal(
            [by_rank.get(rank) for rank in range(max(by_rank) + 1)], "array<binary>"
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, max_lexicon_words: int = 1_000_000
) -> DataFrame:
    """Tokenize `text` into one (doc_id, ids) row per input row, without truncation or special tokens.

    At most `max_lexicon_words` words are broadcast, which affects performance but not the ids. Null or empty text
    yields an empty array. Null and duplicate doc_ids are preserved, and other columns are ignored. Empty input yields
    empty output.
    """
    texts = repartition_if_small(
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    )
    lexicon = docs.sparkSession.sparkContext.broadcast(
        _build_lexicon(texts, vocabulary, max_lexicon_words)
    )
    schema = "doc_id long, known array<array<int>>, rare array<string>"
    partially_encoded = map_batches(
        texts, _look_up_words, schema, pattern=vocabulary.pattern, lexicon=lexicon
    )

    def append_rare_word(known_ids: Column, word: Column) -> Column:
        return F.when(word.isNull(), known_ids).otherwise(
            F.concat(known_ids, encode_word(word, vocabulary))
        )

    return partially_encoded.select(
        "doc_id", F.flatten(F.zip_with("known", "rare", append_rare_word)).alias("ids")
    )


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes. Null or unknown ids are skipped, and a null array returns null."""
    # String concatenation copies bytes unchanged, even if a piece is not valid UTF-8 on its own.
    pieces = vocabulary.pieces().cast("array<string>")
    return F.array_join(
        F.transform(ids, lambda token_id: F.get(pieces, token_id)), ""
    ).cast("binary")


def encode_word(word: Column, vocabulary: Vocabulary) -> Column:
    """Encode a word as token ids: starting from its bytes, merge the lowest-rank adjacent pair until none is left."""
    byte_ids = vocabulary.byte_ids()
    boundary = F.array(_long_literal(_BOUNDARY_ID))
    byte_chars = F.split(F.decode(word.cast("binary"), "ISO-8859-1"), "")
    padded_ids = F.concat(
        boundary,
        F.transform(byte_chars, lambda byte: byte_ids[F.ascii(byte)]),
        boundary,
    )
    return let(
        vocabulary.rank_map(),
        lambda rank_map: let(
            padded_ids, _BpeMerger(rank_map, vocabulary.buckets).merged
        ),
    )


def _long_literal(value: int) -> Column:
    return F.lit(value).cast("long")


def _unpack_token_id(piece: Column) -> Column:
    return piece.bitwiseAND(_long_literal(_BOUNDARY_ID))


class _BpeMerger:
    """Applies BPE merges to an array of token ids that has a boundary sentinel at each end."""

    def __init__(self, rank_map: Column, buckets: int):
        self._rank_map = rank_map
        self._mask = _long_literal(buckets - 1)

    def merged(self, ids: Column) -> Column:
        pieces = let(self._pieces(ids), self._shortened)
        merged_pieces = let(
            pieces,
            lambda shortened: F.aggregate(
                F.slice(shortened, 4, _LONG_WORD_THRESHOLD), shortened, self._join_first
            ),
        )
        unpadded = F.filter(
            merged_pieces,
            lambda piece: piece != _long_literal(_UNRANKED + _BOUNDARY_ID),
        )
        return F.transform(unpadded, lambda piece: _unpack_token_id(piece).cast("int"))

    def _piece(self, token_id: Column, next_id: Column) -> Column:
        bucket = self._rank_map[
            (token_id * _long_literal(_BUCKET_STRIDE) + next_id).bitwiseAND(self._mask)
        ]
        return let(
            bucket,
            lambda entries: entries[F.array_position(entries, token_id)].bitwiseOR(
                token_id
            ),
        )

    def _pieces(self, ids: Column) -> Column:
        return F.transform(
            ids,
            lambda token_id, index: self._piece(
                token_id, F.coalesce(F.get(ids, index + 1), token_id)
            ),
        )

    def _join_first(self, pieces: Column, _: Column) -> Column:
        """Merge the leftmost lowest-rank pair. Only the two adjacent pairs need a new rank lookup."""

        def merge_at(position: Column) -> Column:
            merged_id = F.shiftright(pieces[position - 1], _ID_BITS)
            prev_id = _unpack_token_id(pieces[position - 2])
            next_id = _unpack_token_id(pieces[position + 1])
            replacement = F.array(
                self._piece(prev_id, merged_id), self._piece(merged_id, next_id)
            )
            return F.concat(
                F.slice(pieces, 1, position - 2),
                replacement,
                F.slice(pieces, position + 2, _LONG_WORD_THRESHOLD),
            )

        def merge(min_piece: Column) -> Column:
            position = F.array_position(pieces, min_piece).cast("int")
            return F.when(
                min_piece < _long_literal(_UNRANKED), let(position, merge_at)
            ).otherwise(pieces)

        return let(F.array_min(pieces), merge)

    def _join_all(self, pieces: Column, _: Column) -> Column:
        """Merge all lowest-rank pairs, preferring the left pair when two overlap."""

        def merge(min_piece: Column) -> Column:
            # One flag per piece: `<` is the left half of a merge, `>` is the right half, and `.` is unchanged.
            merge_flags = F.array_join(
                F.transform(pieces, lambda piece: F.when(piece == min_piece, "<")),
                "",
                ".",
            )
            actions = F.split(
                F.replace(
                    F.replace(merge_flags, F.lit("<<"), F.lit("<>")),
                    F.lit("<."),
                    F.lit("<>"),
                ),
                "",
            )

            def apply_action(action: Column, piece: Column) -> Column:
                return F.when(action == ".", _unpack_token_id(piece)).when(
                    action == "<", F.shiftright(piece, _ID_BITS)
                )

            ids = F.filter(
                F.zip_with(actions, pieces, apply_action),
                lambda token_id: token_id.isNotNull(),
            )
            return F.when(
                min_piece < _long_literal(_UNRANKED), let(ids, self._pieces)
            ).otherwise(pieces)

        return let(F.array_min(pieces), merge)

    def _shortened(self, pieces: Column) -> Column:
        """Merge a long word until it fits the threshold or is fully merged. Repeated characters take few steps."""

        def run_merge_round(state: Column, exponent: Column) -> Column:
            # `aggregate` cannot exit early and copies its state at each step. Doubling round sizes limits no-op steps.
            next_state = F.aggregate(
                F.array_repeat(exponent, F.pow(2, exponent).cast("int")),
                state,
                self._join_all,
            )
            return F.when(
                (F.size(state) > _LONG_WORD_THRESHOLD)
                & (F.array_min(state) < _UNRANKED),
                next_state,
            ).otherwise(state)

        merged_pieces = F.aggregate(
            F.sequence(F.lit(1), F.lit(_ID_BITS)), pieces, run_merge_round
        )
        return F.when(F.size(pieces) > _LONG_WORD_THRESHOLD, merged_pieces).otherwise(
            pieces
        )


def _build_lexicon(
    texts: DataFrame, vocabulary: Vocabulary, max_words: int
) -> list[bytes]:
    """Return compressed (word, ids) batches for frequent words, with a frequency cutoff chosen to fit `max_words`."""
    spark = texts.sparkSession
    partial_counts = map_batches(
        texts, _count_words, "word string, uses long", pattern=vocabulary.pattern
    )
    short_words = partial_counts.filter(F.octet_length("word") <= _LEXICON_WORD_BYTES)
    # There are four frequency tiers per power of two, so at most 256 in total.
    tiers = short_words.groupBy("word").agg(
        F.floor(F.log2(F.sum("uses")) * 4).alias("tier")
    )
    with scratch_folder(spark, "words") as scratch:
        tiers = materialize(tiers, scratch)
        selected_tiers, remaining_capacity = [], max_words
        for tier, word_count in sorted(
            tiers.groupBy("tier").count().collect(), reverse=True
        ):
            remaining_capacity -= word_count
            if remaining_capacity >= 0:
                selected_tiers.append(tier)
        frequent_words = tiers.filter(F.col("tier").isin(selected_tiers)).repartition(
            spark.sparkContext.defaultParallelism
        )
        encoded = frequent_words.select(
            "word", encode_word(F.col("word"), vocabulary).alias("ids")
        )
        return [
            bytes(row.part)
            for row in map_batches(encoded, _compress, "part binary").collect()
        ]


def _compress(batches: Batches) -> Batches:
    for batch in batches:
        yield pa.record_batch(
            {"part": [zstandard.compress(batch.cast(_LEXICON_SCHEMA).serialize())]}
        )


def _split(texts: pa.Array, pattern: str) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Pre-tokenize texts into (distinct words, dictionary index of each occurrence, word offsets of each text).

    Texts are first split at spaces guaranteed to start a word, so the regex only runs on distinct chunks.
    """
    data, offsets = flatten_binary_array(texts)
    is_visible = (data > ord(" ")) & (data <= ord("~"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (data[1:-1] == ord(" ")) & (is_visible[:-2] | is_visible[2:])
    is_boundary[offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    chunks = (
        build_binary_array(data, chunk_offsets).view(pa.string()).dictionary_encode()
    )

    find_words = regex.compile(pattern).findall
    matches, match_offsets = [], [0]
    for chunk in chunks.dictionary.to_numpy(False):
        matches += find_words(chunk, concurrent=False)
        match_offsets.append(len(matches))
    words = pa.array(matches, pa.string()).dictionary_encode()
    word_indices = pa.ListArray.from_arrays(match_offsets, words.indices).take(
        chunks.indices
    )
    return (
        words.dictionary,
        word_indices.values.to_numpy(),
        word_indices.offsets.to_numpy()[np.searchsorted(chunk_offsets, offsets)],
    )


def _count_words(batches: Batches, pattern: str) -> Batches:
    for batch in slices(batches, _SLICE_BYTES):
        distinct_words, word_indices, _ = _split(batch["text"], pattern)
        yield pa.record_batch(
            {"word": distinct_words, "uses": np.bincount(word_indices)}
        )


def _look_up_words(batches: Batches, pattern: str, lexicon: Broadcast) -> Batches:
    """Yield each text's words missing from the lexicon (`rare`) and the runs of token ids around them (`known`)."""
    lexicon_batches = (
        pa.ipc.read_record_batch(zstandard.decompress(part), _LEXICON_SCHEMA)
        for part in lexicon.value
    )
    lexicon_words, lexicon_ids = (
        column.combine_chunks()
        for column in pa.Table.from_batches(lexicon_batches, _LEXICON_SCHEMA).columns
    )
    for batch in slices(batches, _SLICE_BYTES):
        distinct_words, word_indices, text_offsets = _split(batch["text"], pattern)
        # Hashing the batch's few distinct words and probing with the lexicon is cheaper than the reverse.
        positions = pc.index_in(lexicon_words, distinct_words).fill_null(-1).to_numpy()
        lexicon_indices = np.full(len(distinct_words), -1, np.int32)
        lexicon_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        lexicon_indices = lexicon_indices[word_indices]

        ids = lexicon_ids.take(pa.array(lexicon_indices, mask=lexicon_indices < 0))
        rare_positions = np.flatnonzero(lexicon_indices < 0)
        known_runs = pa.ListArray.from_arrays(
            ids.offsets.take(np.sort(np.append(text_offsets, rare_positions))),
            ids.values,
        )
        rare_offsets = np.searchsorted(rare_positions, text_offsets)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "known": pa.ListArray.from_arrays(
                    rare_offsets + np.arange(len(text_offsets)), known_runs
                ),
                "rare": pa.ListArray.from_arrays(
                    rare_offsets, distinct_words.take(word_indices[rare_positions])
                ),
            }
        )
