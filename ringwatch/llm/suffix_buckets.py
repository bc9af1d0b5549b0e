"""Per-batch q-gram bucketing and suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ringwatch.llm.arrays import (
    slice_by_size,
    lengths_to_offsets,
    encode_eight_grams,
    splitmix64,
    pack_bytes,
    concat_ranges,
    mark_run_starts,
    unpack_bytes,
)

INITIAL_DEPTH = 8

_BLOCK_BYTES = 128 * 1024
_POSITION_MASK = np.uint64(0xFFFFFFFF)


class SuffixRuns(NamedTuple):
    """Runs of consecutive suffixes with the same anchor, stored as parallel arrays.

    Attributes:
        row: Row index of the source text in the batch.
        number: Index of the run within its text.
        start: Byte offset of the run within its text.
        count: Number of suffixes in the run.
        anchor: Hash of the anchor q-gram.
        lead: Distance in bytes from the start of the run to the anchor.
        place: Byte offset of the run within ``content``.
        content: Concatenated bytes of the batch, shared by all runs.
    """

    row: np.ndarray
    number: np.ndarray
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    lead: np.ndarray
    place: np.ndarray
    content: np.ndarray


def get_anchor_length(depth: int) -> int:
    """Return the anchor length: a power of two near ``depth / 3``, which keeps anchors selective and runs long."""
    return max(INITIAL_DEPTH, 1 << (depth // 3).bit_length() - 1)


def group_suffixes_by_anchor(texts: pa.Array, depth: int) -> Iterator[SuffixRuns]:
    """Group all suffixes of at least ``depth`` bytes by anchor, the minimizer q-gram of their first ``depth`` bytes.

    Suffixes with the same ``depth``-byte prefix have the same anchor at the same offset (Schleimer, Wilkerson and
    Aiken, 2003). Long texts are processed in blocks. A text's runs do not depend on the other texts in the batch.
    """
    content, offsets = pack_bytes(texts)
    suffix_ends = offsets[1:] - depth + 1
    for row_slice in slice_by_size(np.diff(offsets), _BLOCK_BYTES):
        runs_emitted, end = 0, offsets[row_slice.stop]
        for block_start in range(
            offsets[row_slice.start], end - depth + 1, _BLOCK_BYTES
        ):
            minimizers, hashes = _find_minimizers(
                content[block_start : min(block_start + _BLOCK_BYTES + depth - 1, end)],
                depth,
            )
            is_run_start = mark_run_starts(minimizers)
            text_starts = offsets[row_slice] - block_start
            is_run_start[
                text_starts[(0 <= text_starts) & (text_starts < len(minimizers))]
            ] = True
            run_starts = np.flatnonzero(is_run_start)
            row = np.searchsorted(offsets, block_start + run_starts, "right") - 1
            count = (
                np.minimum(
                    np.append(run_starts[1:], len(minimizers)),
                    suffix_ends[row] - block_start,
                )
                - run_starts
            )
            run_starts = run_starts[count > 0]
            row = row[count > 0]
            count = count[count > 0]
            run_numbers = runs_emitted + np.arange(len(row)) - np.searchsorted(row, row)
            anchor_positions = minimizers[run_starts]
            yield SuffixRuns(
                row,
                run_numbers,
                block_start + run_starts - offsets[row],
                count,
                hashes[anchor_positions],
                anchor_positions - run_starts,
                block_start + run_starts,
                content,
            )
            runs_emitted += len(row)


def extract_run_bytes(runs: SuffixRuns, indices: np.ndarray, depth: int) -> pa.Array:
    """Return, for each run in ``indices``, the bytes spanned by the ``depth``-byte prefixes of its suffixes."""
    lengths = runs.count[indices] + depth - 1
    return unpack_bytes(
        runs.content[concat_ranges(runs.place[indices], lengths)],
        lengths_to_offsets(lengths),
    )


def compute_bucket_pointers(
    content: np.ndarray, offsets: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's bucket pointer after sorting by the first ``depth`` bytes. ``offsets`` delimits the strings.

    A pointer is the suffix array index of the bucket's first suffix. Suffixes are initially bucketed by 8-gram. Each
    pass doubles the sorted depth by ordering every bucket on the pointer of a later suffix from the previous pass.
    Singleton buckets are skipped in later passes. For suffixes with at least ``depth`` bytes left in their string,
    pointers are equal if and only if those bytes are equal, and pointer order matches lexicographic order.
    """
    suffix_lengths = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(content))
    pointers = np.zeros(len(content), np.int64)
    suffixes = np.flatnonzero(suffix_lengths >= INITIAL_DEPTH)
    keys = encode_eight_grams(content)[suffixes].byteswap()
    current_depth = INITIAL_DEPTH
    while True:
        order = np.argsort(keys)
        suffixes = suffixes[order]
        is_bucket_start = mark_run_starts(keys[order])
        old_pointers = pointers[suffixes]
        positions = np.arange(len(suffixes))
        pointer_deltas = np.maximum.accumulate(
            positions * is_bucket_start
        ) - np.maximum.accumulate(positions * mark_run_starts(old_pointers))
        pointers[suffixes] = old_pointers + pointer_deltas
        if current_depth == depth:
            return pointers
        step = min(current_depth, depth - current_depth)
        current_depth += step
        is_singleton = is_bucket_start & np.roll(is_bucket_start, -1)
        suffixes = suffixes[~is_singleton & (suffix_lengths[suffixes] >= current_depth)]
        keys = pointers[suffixes] << 32 | pointers[suffixes + step]


def _find_minimizers(block: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimizer position for each suffix in the block (leftmost on ties) and the hash of every q-gram."""
    hashes = splitmix64(encode_eight_grams(block)[: 1 - INITIAL_DEPTH])
    gram_length = INITIAL_DEPTH
    while gram_length < get_anchor_length(depth):
        hashes = (
            hashes[:-gram_length] * np.uint64(0x9E3779B97F4A7C15 + 2 * gram_length)
            + hashes[gram_length:]
        )
        gram_length *= 2
    window_mins = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    window_size = 1
    while step := min(window_size, depth - gram_length + 1 - window_size):
        window_mins = np.minimum(window_mins[:-step], window_mins[step:])
        window_size += step
    return (window_mins & _POSITION_MASK).view(np.int64), hashes.view(np.int64)
