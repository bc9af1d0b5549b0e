"""Exact token counting with a Hugging Face ``tokenizers`` file (``.json``) or a SentencePiece model (``.model``).

Texts are sent to Python in Arrow batches and only the counts are returned. Batches are re-split by byte size so that
a few long texts cannot inflate a task's memory usage. A byte-level tokenizer never merges a non-whitespace character
with the whitespace after it, or a letter or digit with the punctuation after it. For these tokenizers, texts are split
into segments at those boundaries, which also occur in minified code and Chinese text, and segment counts are cached so
that repeated segments are encoded only once. Other tokenizers guarantee no such boundaries and receive whole texts.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringwatch.llm.arrays import (
    SPACE,
    slice_by_size,
    lengths_to_offsets,
    batch_by_bytes,
    pack_bytes,
    unpack_bytes,
)

_SPLIT_BATCH_BYTES = 4 * 1024 * 1024
_ENCODE_BATCH_BYTES = 64 * 1024
_MAX_CACHE_BYTES = 16 * 1024 * 1024
_PUNCTUATION = string.punctuation + "、。，"
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add an ``n_tokens`` column, replacing any existing column of that name. Does not shuffle.

    Counts match tokenizing the full text without added special tokens, truncation or padding. Null and empty texts
    have a count of 0, and all rows are preserved. The tokenizer file is read on the driver and shipped to the
    executors in the UDF closure.
    """
    tokenizer_bytes = Path(tokenizer_path).read_bytes()
    extension = Path(tokenizer_path).suffix
    if extension not in (".json", ".model"):
        raise ValueError(f"{tokenizer_path} is neither a .json nor a .model file.")

    @F.arrow_udf("long")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _CachingTokenCounter(
            _HuggingFaceTokenizer(tokenizer_bytes)
            if extension == ".json"
            else _SentencePieceTokenizer(tokenizer_bytes)
        )
        for batch in batches:
            yield from map(counter.count, batch_by_bytes(batch, _SPLIT_BATCH_BYTES))

    return docs.withColumn("n_tokens", token_count("text"))


def find_space_boundaries(content: np.ndarray) -> np.ndarray:
    """Return the UTF-8 byte offsets of spaces and line feeds that follow a known non-whitespace character."""
    positions = np.flatnonzero((content == SPACE) | (content == ord("\n")))
    last, second_last, third_last = (
        content.take(positions - lag, mode="clip") for lag in (1, 2, 3)
    )
    # The ranges U+0021 to U+007E, U+00C0 to U+07FF and U+4000 to U+FFFF contain no whitespace.
    follows_non_space = (0x21 <= last) & (last <= 0x7E)
    follows_non_space |= (0xC3 <= second_last) & (second_last <= 0xDF)
    follows_non_space |= (0xE4 <= third_last) & (third_last <= 0xEF)
    return positions[follows_non_space]


def find_punctuation_boundaries(content: np.ndarray, punctuation: str) -> np.ndarray:
    """Return the UTF-8 byte offsets of ``punctuation`` characters that follow a known letter or digit."""
    encoded_marks = [mark.encode() for mark in punctuation]
    is_lead_byte = np.zeros(256, bool)
    is_lead_byte[[mark[0] for mark in encoded_marks]] = True
    starts = np.flatnonzero(is_lead_byte[content])
    last, third_last = (content.take(starts - lag, mode="clip") for lag in (1, 3))
    # All code points from U+5000 to U+8FFF are CJK ideographs.
    starts = starts[
        _IS_ALPHANUMERIC[last] | (0xE5 <= third_last) & (third_last <= 0xE8)
    ]
    first, second, third = (
        content.take(starts + offset, mode="clip").astype(np.int32)
        for offset in (0, 1, 2)
    )
    return starts[
        (first < 0x80)
        | np.isin(
            first << 16 | second << 8 | third, list(map(int.from_bytes, encoded_marks))
        )
    ]


class _HuggingFaceTokenizer:
    def __init__(self, tokenizer_bytes: bytes) -> None:
        # Disable tokenizer parallelism because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = tokenizers.Tokenizer.from_buffer(tokenizer_bytes)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._marks = "".join(
            mark
            for mark in _PUNCTUATION
            if not any(mark in token.content for token in added_tokens)
        )
        self._is_splittable = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                token.rstrip or token.single_word or {" ", "\n"} & set(token.content)
                for token in added_tokens
            )
        )

    def safe_boundaries(self, content: np.ndarray) -> list[np.ndarray]:
        return (
            [
                find_space_boundaries(content),
                find_punctuation_boundaries(content, self._marks),
            ]
            if self._is_splittable
            else []
        )

    def lengths(self, texts: list[str]) -> list[int]:
        return [
            len(encoding)
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


class _SentencePieceTokenizer:
    def __init__(self, tokenizer_bytes: bytes) -> None:
        self._processor = sentencepiece.SentencePieceProcessor(
            model_proto=tokenizer_bytes
        )

    def safe_boundaries(self, content: np.ndarray) -> list[np.ndarray]:
        return []

    def lengths(self, texts: list[str]) -> list[int]:
        return [len(ids) for ids in self._processor.encode(texts, num_threads=1)]


class _CachingTokenCounter:
    """Counts tokens per text segment, caching the counts in a size-bounded cache for the lifetime of the task."""

    def __init__(
        self, encoder: _HuggingFaceTokenizer | _SentencePieceTokenizer
    ) -> None:
        self._encoder = encoder
        self._known = pa.array([], pa.large_binary())
        self._known_lengths = np.empty(0, np.int64)

    def count(self, texts: pa.Array) -> pa.Array:
        content, text_offsets = pack_bytes(texts)
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[text_offsets] = True
        for boundaries in self._encoder.safe_boundaries(content):
            is_boundary[boundaries] = True
        segment_offsets = np.flatnonzero(is_boundary)
        token_offsets = lengths_to_offsets(
            self._lengths(unpack_bytes(content, segment_offsets))
        )
        return pa.array(
            np.diff(token_offsets[np.searchsorted(segment_offsets, text_offsets)])
        )

    def _lengths(self, segments: pa.Array) -> np.ndarray:
        # Dictionary indices are assigned in order of first appearance, so cached segments keep their indices.
        cached_count = len(self._known)
        dict_array = pa.concat_arrays([self._known, segments]).dictionary_encode()
        uncached_segments = dict_array.dictionary[cached_count:].cast(pa.large_string())
        batches = slice_by_size(
            pc.binary_length(uncached_segments).to_numpy(), _ENCODE_BATCH_BYTES
        )
        new_lengths = [
            self._encoder.lengths(uncached_segments[batch].to_pylist())
            for batch in batches
        ]
        lengths = np.concatenate([self._known_lengths, *new_lengths])
        if dict_array.dictionary.nbytes <= _MAX_CACHE_BYTES:
            self._known, self._known_lengths = dict_array.dictionary, lengths
        return lengths[dict_array.indices.to_numpy()[cached_count:]]
