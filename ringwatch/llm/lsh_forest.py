"""Per-batch word shingling, MinHash signatures and LSH forest search (Bawa, Condie and Ganesan, 2005).

Each tree assigns a text its own MinHash signature. Sorted by signature, the texts of a tree form a prefix trie whose
nodes are contiguous ranges. Two texts with similarity ``s`` share a node at depth ``d`` with probability ``s ** d``,
so a bottom-up search knows its expected recall at each depth.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ringwatch.llm.arrays import (
    SPACE,
    lengths_to_offsets,
    encode_eight_grams,
    splitmix64,
    pack_bytes,
    pack_words,
    concat_ranges,
    mark_run_starts,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FLOAT_TOLERANCE = 1e-9
_CODE_MASK = 0xFFFFFFFF


@dataclass(frozen=True)
class LSHForestConfig:
    """Similarity settings and dimensions of the LSH forest.

    ``recall`` is the minimum probability of finding a pair exactly at ``threshold``. More similar pairs are missed far
    less often.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.9999
    trees: int = 32
    depth: int = 10

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or not 1 <= self.trees <= 63
            or min(self.depth, self.shingle_words) < 1
        ):
            raise ValueError(
                "A forest needs a threshold in (0, 1], 1 to 63 trees, a depth and a shingle length."
            )
        if self.recall_at(1, self.threshold) < self.recall:
            raise ValueError(
                f"{self.trees} trees cannot reach a recall of {self.recall} at this threshold."
            )

    def recall_at(
        self, depth: int, similarity: np.ndarray | float
    ) -> np.ndarray | float:
        """Return the probability that two texts share a node at ``depth`` in at least one tree."""
        return 1 - (1 - similarity**depth) ** self.trees

    @property
    def shortest_prefix(self) -> int:
        """The shortest prefix length any search needs. Subtrees rooted at this depth can be searched independently."""
        return max(
            depth
            for depth in range(1, self.depth + 1)
            if self.recall_at(depth, self.threshold) >= self.recall
        )


def hash_shingles(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated 64-bit shingle hashes of non-empty texts, including duplicates, and per-text offsets."""
    buffer, offsets = pack_words(texts)
    space_positions = np.flatnonzero(buffer == SPACE)
    lengths = np.diff(space_positions) - 1
    starts = space_positions[:-1][lengths > 0] + 1
    lengths = lengths[lengths > 0]
    word_offsets = np.searchsorted(starts, offsets)
    word_counts = np.diff(word_offsets)

    # Zero-pad each text so that one shorter than a shingle still yields a single shingle.
    word_hashes = np.insert(
        _hash_strings(buffer, starts, lengths),
        np.repeat(word_offsets[1:], shingle_words),
        0,
    )
    word_offsets = word_offsets[:-1] + shingle_words * np.arange(len(texts))
    if len(wordless_indices := np.flatnonzero(word_counts == 0)):
        raw_buffer, raw_offsets = pack_bytes(texts.take(wordless_indices))
        word_hashes[word_offsets[wordless_indices]] = _hash_strings(
            raw_buffer, raw_offsets[:-1], np.diff(raw_offsets)
        )
    rolling_hashes = np.zeros(len(word_hashes) - shingle_words + 1, np.uint64)
    for i in range(shingle_words):
        rolling_hashes = (
            rolling_hashes * _HASH_MULTIPLIER + word_hashes[i : i + len(rolling_hashes)]
        )
    shingle_counts = np.maximum(word_counts - shingle_words + 1, 1)
    return splitmix64(
        rolling_hashes[concat_ranges(word_offsets, shingle_counts)]
    ), lengths_to_offsets(shingle_counts)


def compute_minhash_signatures(
    hashes: np.ndarray, offsets: np.ndarray, trees: int, depth: int
) -> np.ndarray:
    """Return MinHash values indexed as ``[level, tree, text]``. A smaller depth yields the same leading levels."""
    values = (hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    multipliers = splitmix64(np.arange(1, depth * trees + 1, dtype=np.uint64)).astype(
        np.uint32
    ) | np.uint32(1)
    min_hashes = [
        np.minimum.reduceat(values * multiplier, offsets[:-1])
        for multiplier in multipliers
    ]
    return np.reshape(min_hashes, (depth, trees, -1))


def compute_prefix_hashes(signatures: np.ndarray) -> np.ndarray:
    """Return a hash identifying each text's node in each tree, indexed as ``[text, tree]``."""
    node_hashes = splitmix64(np.arange(1, signatures.shape[1] + 1, dtype=np.uint64))[
        :, None
    ]
    for level in signatures:
        node_hashes = splitmix64(node_hashes + level)
    return node_hashes.T.astype(np.int64, order="C")


class LSHForestIndex:
    """Prefix tries over a batch of texts. Texts must be sorted by ``group_ids`` and only match within their group."""

    def __init__(
        self, forest: LSHForestConfig, texts: pa.Array, group_ids: np.ndarray
    ) -> None:
        self._forest = forest
        hashes, offsets = hash_shingles(texts, forest.shingle_words)
        group_ids = np.cumsum(mark_run_starts(group_ids)) - 1
        text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
        unique_hashes, codes = np.unique(
            hashes + group_ids[text_indices].astype(np.uint64), return_inverse=True
        )
        text_shingles = np.sort(text_indices << 32 | codes)
        text_shingles = text_shingles[mark_run_starts(text_shingles)]
        self._sizes = np.bincount(text_shingles >> 32)
        edits = _edits(text_shingles, group_ids)
        self._edits = edits & _CODE_MASK
        self._edit_counts = np.bincount(edits >> 32, minlength=len(texts))
        self._bounds = lengths_to_offsets(self._edit_counts)
        self._marked = np.zeros(len(unique_hashes), bool)

        signatures = compute_minhash_signatures(
            hashes, offsets, forest.trees, forest.depth
        )
        sort_order = np.lexsort(
            [*signatures[::-1], np.broadcast_to(group_ids, signatures.shape[1:])]
        )
        signatures = np.take_along_axis(signatures, sort_order[None], axis=2)
        matches_previous = (signatures[:, :, 1:] == signatures[:, :, :-1]) & (
            group_ids[1:] == group_ids[:-1]
        )
        common_prefix_lengths = np.pad(
            np.logical_and.accumulate(matches_previous).sum(axis=0), [(0, 0), (1, 0)]
        )
        self._leaves = (
            np.argsort(sort_order, axis=1).T + len(texts) * np.arange(forest.trees)
        ).astype(np.uint32, order="C")
        self._node_starts, self._node_sizes = self._climb(common_prefix_lengths.ravel())

    def candidates(
        self, query: int, text_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``text_indices`` under any of the query's search nodes, and the first matching tree for each."""
        # For a leaf before the node's start, the unsigned subtraction wraps around and fails the range check.
        is_in_node = (
            self._leaves[text_indices] - self._node_starts[query]
            < self._node_sizes[query]
        )
        first_tree = is_in_node.argmax(axis=1)
        is_candidate = is_in_node[:, 0] | (first_tree > 0)
        return text_indices[is_candidate], first_tree[is_candidate]

    def verify(
        self, query: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates whose exact Jaccard similarity to the query meets the threshold, and their scores.

        Within a group, two shingle sets have the same symmetric difference as their edits (see ``_edits``). Comparing
        edits is cheaper because near duplicates have few of them.
        """
        query_size = self._sizes[query]
        candidate_sizes = self._sizes[candidates]
        threshold = self._forest.threshold - _FLOAT_TOLERANCE
        candidates = candidates[
            np.minimum(query_size, candidate_sizes)
            >= threshold * np.maximum(query_size, candidate_sizes)
        ]
        query_edits = self._edits[self._bounds[query] : self._bounds[query + 1]]
        edit_counts = self._edit_counts[candidates]
        self._marked[query_edits] = True
        cumulative_overlap = lengths_to_offsets(
            self._marked[
                self._edits[concat_ranges(self._bounds[candidates], edit_counts)]
            ]
        )
        self._marked[query_edits] = False
        diff_sizes = (
            len(query_edits)
            + edit_counts
            - 2 * np.diff(cumulative_overlap[lengths_to_offsets(edit_counts)])
        )
        total_sizes = query_size + self._sizes[candidates]
        similarity = (total_sizes - diff_sizes) / (total_sizes + diff_sizes)
        return candidates[similarity >= threshold], similarity[similarity >= threshold]

    def _climb(
        self, common_prefix_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Shorten each text's prefix in all trees until its least similar possible match reaches the target recall.

        Returns the first leaf and the leaf count of the resulting search nodes, indexed as ``[text, tree]``.
        """
        starts = np.zeros_like(self._leaves)
        sizes = np.zeros_like(self._leaves)
        min_similarities = self._weakest_similarities()
        is_active = np.ones(len(self._leaves), bool)
        for depth in range(self._forest.depth, self._forest.shortest_prefix - 1, -1):
            is_node_start = common_prefix_lengths < depth
            node_offsets = np.append(np.flatnonzero(is_node_start), len(is_node_start))
            node_ids = (np.cumsum(is_node_start) - 1)[self._leaves[is_active]]
            starts[is_active], sizes[is_active] = (
                node_offsets[node_ids],
                np.diff(node_offsets)[node_ids],
            )
            is_active &= (
                self._forest.recall_at(depth, min_similarities) < self._forest.recall
            )
        return starts, sizes

    def _weakest_similarities(self) -> np.ndarray:
        """Return the lowest similarity at or above the threshold that is attainable for each text's shingle count."""
        threshold = self._forest.threshold - _FLOAT_TOLERANCE
        sizes, size_indices = np.unique(self._sizes, return_inverse=True)
        min_overlaps = np.ceil(threshold * sizes).astype(int)
        overlaps = concat_ranges(min_overlaps, sizes - min_overlaps + 1)
        return np.minimum.reduceat(
            overlaps / np.floor(overlaps / threshold),
            lengths_to_offsets(sizes - min_overlaps + 1)[:-1],
        )[size_indices]


def _edits(text_shingles: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return each text's edits: the symmetric difference between its shingles and its group's majority shingles.

    Both ``text_shingles`` and the result are packed as ``text << 32 | code``. Each code belongs to a single group.
    The total number of edits never exceeds the number of shingles.
    """
    doc_frequencies = np.bincount(text_shingles & _CODE_MASK)
    group_by_code = np.empty_like(doc_frequencies)
    group_by_code[text_shingles & _CODE_MASK] = group_ids[text_shingles >> 32]
    majority_codes = np.flatnonzero(
        2 * doc_frequencies > np.bincount(group_ids)[group_by_code]
    )
    majority_codes, counts = majority_codes[
        np.argsort(group_by_code[majority_codes])
    ], np.bincount(group_by_code[majority_codes], minlength=group_ids[-1] + 1)
    text_indices = np.repeat(np.arange(len(group_ids)), counts[group_ids])
    return np.setxor1d(
        text_shingles,
        text_indices << 32
        | majority_codes[
            concat_ranges(lengths_to_offsets(counts)[group_ids], counts[group_ids])
        ],
        assume_unique=True,
    )


def _hash_strings(
    buffer: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each non-empty byte range, reading eight bytes at a time."""
    chunk_counts = (lengths + 7) // 8
    offsets = 8 * concat_ranges(0, chunk_counts)
    remaining_bytes = (np.repeat(lengths, chunk_counts) - offsets).astype(np.uint64)
    chunks = encode_eight_grams(buffer)[np.repeat(starts, chunk_counts) + offsets]
    chunks <<= np.uint64(64) - np.uint64(8) * np.minimum(remaining_bytes, np.uint64(8))
    return np.add.reduceat(
        splitmix64(chunks + remaining_bytes * _HASH_MULTIPLIER),
        lengths_to_offsets(chunk_counts)[:-1],
    )
