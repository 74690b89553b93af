"""Compute token ids and sentence boundaries from a `tokenizers` file whose tokens never span whitespace.

With such a tokenizer, a text's ids are the concatenated ids of its words. Each distinct word is therefore tokenized
once and cached, which is many times faster than tokenizing every text in full.
"""

from __future__ import annotations

import re
import struct
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playmart.llm.arrays import (
    build_binary_array,
    flatten_binary_array,
    sizes_to_offsets,
    slices,
)
from playmart.llm.expressions import text_or_empty
from playmart.operators.sizing import repartition_if_small
from playmart.tasks import Batches, map_batches

ID_TYPE = np.dtype("<u4")

_SENTENCE_END = r"""[.!?…。！？]["'”’»)\]]*$"""

# Most words consist of Latin, Greek or Cyrillic letters with optional trailing punctuation.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))
_TRAILING_PUNCTUATION = ".,!?;:"

_SLICE_BYTES = 2**22
_MAX_CACHED_WORDS = 1_000_000
_MAX_CACHED_WORD_LENGTH = 40


def tokenize(docs: DataFrame, tokenizer_file: str | Path, end_id: int) -> DataFrame:
    """Tokenize each document, returning one row of `doc_id`, `ids` and `sentence_ends` per input row.

    `ids` holds the token ids of the full `text`, with no special tokens added, followed by `end_id`, packed as
    little-endian uint32. Sentence ends are exclusive token offsets. Null or empty text yields only `end_id`.
    Null and duplicate doc_ids are preserved, other columns are ignored, and empty input yields empty output.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    sample = "Two  words,\nand one more."
    encoder = _get_encoder(definition)
    if encoder.ids_of([sample]) != [b"".join(encoder.ids_of(sample.split()))]:
        raise ValueError(
            f"{tokenizer_file} encodes white space, so its words cannot be tokenized apart"
        )
    texts = repartition_if_small(
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    )
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(definition)
    schema = "doc_id long, ids binary, sentence_ends array<int>"
    return map_batches(
        texts, _tokenize, schema, definition=broadcast_definition, end_id=end_id
    )


class _WordEncoder:
    """A tokenizer with a bounded word cache. When full, it evicts the newer half, since common words appear early.

    Normalization and pre-tokenization dominate tokenizer time, so the normalized form of each common letter is
    precomputed. Words made only of those letters go directly to the model; all others use the full pipeline.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._spelling = {
            ord(letter): normalized
            for letter in _LETTERS
            if (normalized := self._spelled(letter))
        }
        self._closing = "".join(
            char
            for char in _TRAILING_PUNCTUATION
            if self._prepared(f"a{char}") == ["a", char]
        )
        self._is_plain = re.compile(
            f"[{''.join(map(chr, self._spelling))}]+" if self._spelling else "(?!)"
        ).fullmatch
        self._known: dict[str, bytes] = {}

    def _prepared(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            [part for part, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer
            else [text]
        )

    def _spelled(self, letter: str) -> str | None:
        """Return a letter's normalized form, or None if it varies by position or the letter starts an added token."""
        normalized = "".join(self._prepared(letter))
        initials = {
            token.content[0].lower()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        }
        is_stable = all(
            self._prepared(fmt.format(letter)) == [fmt.format(normalized)]
            for fmt in ("a{}", "{}a", "a{}a")
        )
        return normalized if is_stable and letter.lower() not in initials else None

    def ids_of(self, words: list[str]) -> list[bytes]:
        if len(self._known) > _MAX_CACHED_WORDS:
            while len(self._known) > _MAX_CACHED_WORDS // 2:
                self._known.popitem()
        return [self._known.get(word) or self._learn(word) for word in words]

    def _learn(self, word: str) -> bytes:
        stem = word.rstrip(self._closing)
        if not self._is_plain(stem):
            ids = self._tokenizer.encode(word, add_special_tokens=False).ids
            suffix = ""
        else:
            ids = [
                token.id
                for token in self._model.tokenize(stem.translate(self._spelling))
            ]
            suffix = word[len(stem) :]
        packed = struct.pack(f"<{len(ids)}I", *ids) + (
            self._known.get(suffix) or self._learn(suffix) if suffix else b""
        )
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self._known[word] = packed
        return packed


_get_encoder = lru_cache(maxsize=1)(_WordEncoder)


def _tokenize(batches: Batches, definition: Broadcast, end_id: int) -> Batches:
    encoder = _get_encoder(definition.value)
    end_token = np.array(end_id, ID_TYPE).tobytes()
    for batch in slices(batches, _SLICE_BYTES):
        word_lists = pc.ascii_split_whitespace(batch["text"])
        words = word_lists.flatten().dictionary_encode()
        encodings = pa.array(
            [*encoder.ids_of(words.dictionary.to_numpy(False).tolist()), end_token],
            pa.binary(),
        )
        is_sentence_end = np.append(
            pc.match_substring_regex(words.dictionary, _SENTENCE_END).to_numpy(False),
            False,
        )

        # Treat the end token as an extra word in each text.
        word_counts = word_lists.value_lengths().to_numpy()
        word_indices = np.insert(
            words.indices.to_numpy(), np.cumsum(word_counts), len(encodings) - 1
        )
        data, word_offsets = flatten_binary_array(encodings.take(word_indices))
        text_starts = sizes_to_offsets(word_counts + 1)
        end_words = np.flatnonzero(is_sentence_end[word_indices])
        text_offsets = word_offsets[text_starts]
        list_offsets = np.searchsorted(end_words, text_starts)
        ends = (
            word_offsets[end_words + 1]
            - np.repeat(text_offsets[:-1], np.diff(list_offsets))
        ) // ID_TYPE.itemsize
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "ids": build_binary_array(data, text_offsets),
                "sentence_ends": pa.ListArray.from_arrays(
                    list_offsets, ends.astype(np.int32)
                ),
            }
        )
