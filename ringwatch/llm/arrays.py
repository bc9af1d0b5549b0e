"""Vectorised helpers for the Arrow batches that Spark passes to a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")

_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7f\pL\pM\pN]+"
_ASCII_SEPARATOR_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else SPACE for byte in range(256)
)


def pack_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their ``len(texts) + 1`` offsets. Nulls are treated as empty."""
    binary_texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = binary_texts.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary_texts) + 1, 8 * binary_texts.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``pack_bytes``, but normalise each text to lowercase alphanumeric tokens with one space around each."""
    lowercased = pc.utf8_lower(
        pc.replace_substring_regex(
            texts.cast(pa.string()).fill_null(""), _NON_ASCII_SEPARATOR_PATTERN, " "
        )
    )
    data, offsets = pack_bytes(pc.binary_join_element_wise("", lowercased, "", " "))
    data = np.frombuffer(data.tobytes().translate(_ASCII_SEPARATOR_TO_SPACE), np.uint8)
    is_repeated_space = data == SPACE
    is_repeated_space[1:] &= data[:-1] == SPACE
    is_repeated_space[offsets[:-1]] = False
    return data[~is_repeated_space], offsets - np.searchsorted(
        np.flatnonzero(is_repeated_space), offsets
    )


def unpack_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy array of the byte strings between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size is at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def batch_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Yield the texts in order, in batches of at most ``max_bytes``. An oversized text gets its own batch."""
    for row_slice in slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, max_bytes
    ):
        yield texts[row_slice]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch],
    keys: Sequence[str],
    payload_col: str,
    target_bytes: int,
) -> Iterator[pa.Table]:
    """Rebatch rows sorted by ``keys`` into tables with about ``target_bytes`` of payload, never splitting a group."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch[payload_col]).to_numpy(), target_bytes
        ):
            chunk = batch[row_slice]
            last_group_start = int(
                np.flatnonzero(
                    mark_run_starts(*[chunk[key].to_numpy() for key in keys])
                )[-1]
            )
            if last_group_start or (
                pending and any(pending[-1][key][-1] != chunk[key][0] for key in keys)
            ):
                yield pa.Table.from_batches(
                    [*pending, chunk[:last_group_start]]
                ).combine_chunks()
                pending = []
            pending.append(chunk[last_group_start:])
    if pending:
        yield pa.Table.from_batches(pending).combine_chunks()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments with the given lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def encode_eight_grams(data: np.ndarray) -> np.ndarray:
    """Encode the eight bytes starting at each position as a little-endian uint64, zero-padded past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
