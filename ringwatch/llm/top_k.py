"""Exact top-k inner-product search on a bit-sliced index (Rinfret, O'Neil and O'Neil, 2001).

The index partitions rows into blocks. Within a block, each bit of each quantised component is stored as one bitmap
over the rows. A query multiplies and adds those bitmaps with AND, OR and XOR, 64 rows at a time, producing bit-sliced
scores. Scanning the slices from the most significant bit separates confirmed top-k rows from boundary candidates.
The remaining candidates have exactly equal scores, and the tie is broken by id.

Each (index block, query block) pair is processed in its own task, so neither side is broadcast.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringwatch.llm.arrays import concat_ranges
from ringwatch.operators.skew import repartition_by_keys

_QUERY_BATCH_SIZE = 4
_INDEX_SCHEMA = "block int, ids array<long>, lows array<long>, width int, slices binary"
_MATCH_SCHEMA = "query_id long, vec_id long, score long"


@dataclass(frozen=True)
class BitSlicedIndex:
    """One row per block, with sorted ``ids`` and ``width`` bitmaps per component, offset by its block minimum."""

    blocks: DataFrame
    block_count: int
    scale: int


def build_index(
    vectors: DataFrame, scale: int = 1024, block_rows: int = 8192
) -> BitSlicedIndex:
    """Index ``(vec_id, embedding)``, with each component ``x`` quantised to ``floor(scale * x)``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter vectors are
    zero-padded. Duplicate ids keep the lexicographically greatest vector. Other columns are ignored.
    """
    quantized_df, block_count = _quantize_into_blocks(vectors, scale, block_rows)
    return BitSlicedIndex(
        quantized_df.groupBy("block").applyInArrow(_build_index_block, _INDEX_SCHEMA),
        block_count,
        scale,
    )


def search_top_k(
    index: BitSlicedIndex, queries: DataFrame, k: int = 10, block_rows: int = 2048
) -> DataFrame:
    """Return each query's ``k`` highest integer inner products (all if fewer) as ``(query_id, rank, vec_id, score)``.

    ``queries`` are preprocessed like the indexed vectors. A query never matches the row with its own id, and ties go
    to the smaller id. If either side is empty, so is the result. Scores that could exceed 62 bits raise an error.
    """
    query_df, query_block_count = _quantize_into_blocks(
        queries, index.scale, block_rows
    )
    query_df = query_df.withColumnRenamed("block", "query_block").withColumn(
        "block", _explode_range(index.block_count)
    )
    index_df = index.blocks.withColumn("query_block", _explode_range(query_block_count))
    tile_keys = ("block", "query_block")
    tiles = (
        repartition_by_keys(index_df, *tile_keys)
        .groupBy(*tile_keys)
        .cogroup(repartition_by_keys(query_df, *tile_keys).groupBy(*tile_keys))
    )
    tile_top_k_df = tiles.applyInArrow(
        lambda block, batch: _search_block(block, batch, k), _MATCH_SCHEMA
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return tile_top_k_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _quantize_into_blocks(
    vectors: DataFrame, scale: int, block_rows: int
) -> tuple[DataFrame, int]:
    block_count = max(1, math.ceil(vectors.count() / block_rows))
    components = F.col("embedding").cast("array<double>")
    is_finite = F.forall(components, lambda x: F.abs(x) < math.inf)
    quantized_df = vectors.filter(F.col("vec_id").isNotNull() & is_finite).select(
        F.pmod(F.xxhash64("vec_id"), F.lit(block_count)).cast("int").alias("block"),
        F.col("vec_id").cast("long"),
        F.transform(components, lambda x: F.floor(x * scale)).alias("vector"),
    )
    return (
        quantized_df.groupBy("block", "vec_id").agg(F.max("vector").alias("vector")),
        block_count,
    )


def _to_matrix(vectors: pa.ChunkedArray, min_columns: int = 1) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_columns)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack each row of a boolean matrix into 64-bit words."""
    padded = np.pad(flags, [(0, 0), (0, -flags.shape[1] % 64)])
    return np.ascontiguousarray(np.packbits(padded, axis=1, bitorder="little")).view(
        np.uint64
    )


def _find_set_bits(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bitmap index and row index of every set bit, in order."""
    return np.nonzero(np.unpackbits(bitmaps.view(np.uint8), axis=1, bitorder="little"))


def _build_index_block(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("vec_id")
    values = _to_matrix(rows["vector"])
    min_values = values.min(axis=0)
    offset_values = np.ascontiguousarray((values - min_values).T).view(np.uint64)
    bit_width = max(1, int(offset_values.max()).bit_length())
    slices = np.stack(
        [
            _pack_bitmaps((offset_values >> np.uint64(bit)) % 2 == 1)
            for bit in range(bit_width)
        ],
        axis=1,
    )
    return pa.table(
        {
            "block": rows["block"][:1],
            "ids": [rows["vec_id"].to_numpy()],
            "lows": [min_values],
            "width": pa.array([bit_width], pa.int32()),
            "slices": [slices.tobytes()],
        }
    )


def _search_block(block: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    matches = [np.empty((3, 0), np.int64)]
    if block.num_rows and queries.num_rows:
        ids, min_values = (block[name][0].values.to_numpy() for name in ("ids", "lows"))
        bit_width = block["width"][0].as_py()
        slices = np.frombuffer(block["slices"][0].as_buffer(), np.uint64).reshape(
            len(min_values) * bit_width, -1
        )
        addends = np.concatenate([slices, ~slices, np.zeros_like(slices[:1])])
        all_ids = queries["vec_id"].to_numpy()
        all_weights = _to_matrix(queries["vector"], len(min_values))[
            :, : len(min_values)
        ]
        if (
            np.abs(all_weights.astype(float))
            @ (np.abs(min_values.astype(float)) + 2.0 ** (bit_width + 1))
        ).max() >= 2.0**62:
            raise OverflowError("The scores may not fit 62 bits; use a smaller scale.")
        for start in range(0, len(all_ids), _QUERY_BATCH_SIZE):
            query_ids, weights = (
                values[start : start + _QUERY_BATCH_SIZE]
                for values in (all_ids, all_weights)
            )
            sums, bias = _compute_weighted_sums(addends, bit_width, weights)
            query_idx, row_idx = _select_top_k_rows(
                sums, _pack_bitmaps(ids != query_ids[:, None]), k
            )
            bits = (
                sums[:, query_idx, row_idx // 64].view(np.int64) >> (row_idx % 64)
            ) & 1
            scores = (1 << np.arange(len(sums))) @ bits + (weights @ min_values - bias)[
                query_idx
            ]
            matches.append(np.stack([query_ids[query_idx], ids[row_idx], scores]))
    return pa.table(
        list(np.concatenate(matches, axis=1)), ["query_id", "vec_id", "score"]
    )


def _compute_weighted_sums(
    addends: np.ndarray, bit_width: int, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's bit-sliced weighted sum, indexed as ``[bit, query, word]``, and the bias to subtract from it.

    Weights are encoded in non-adjacent form, which uses the fewest signed powers of two. A positive digit adds the
    component's shifted slices. A negative digit adds their complements, which subtracts the component and adds a
    constant bias.
    """
    positive_digits = (3 * weights & ~weights) >> 1
    negative_digits = (~(3 * weights) & weights) >> 1
    digits = np.concatenate([positive_digits, negative_digits], axis=1)
    shifts = np.arange(max(1, int(digits.max()).bit_length()))
    is_set = (digits[:, :, None] >> shifts) & 1 == 1
    slice_offsets = bit_width * np.arange(digits.shape[1])[:, None]
    zero_slice_idx = len(addends) - 1
    max_value = 2**bit_width - 1
    sums, carries = [], []
    for bit in range(max(1, (int(digits.sum(axis=1).max()) * max_value).bit_length())):
        is_active = is_set & (shifts <= bit) & (bit - shifts < bit_width)
        addend_idx = np.sort(
            np.where(is_active, slice_offsets + bit - shifts, zero_slice_idx).reshape(
                len(weights), -1
            )
        )
        operands = addends[addend_idx[:, : max(1, is_active.sum(axis=(1, 2)).max())].T]
        sum_slice, carries = _carry_save_add(np.concatenate([operands, *carries]))
        sums.append(sum_slice)
    return np.stack(sums), negative_digits.sum(axis=1) * max_value


def _carry_save_add(operands: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add the bitmaps of one bit position with carry-save adders; return the sum and the carries to the next."""
    carries = []
    while num_adders := len(operands) // 3:
        a = operands[:num_adders]
        b = operands[num_adders : 2 * num_adders]
        c = operands[2 * num_adders : 3 * num_adders]
        a_xor_b = a ^ b
        a &= b
        a |= a_xor_b & c
        c ^= a_xor_b
        carries.append(a)
        operands = operands[2 * num_adders :]
    if len(operands) == 2:
        return operands[0] ^ operands[1], [*carries, operands[:1] & operands[1:]]
    return operands[0].copy(), carries


def _select_top_k_rows(
    sums: np.ndarray, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and row indices of each query's ``k`` largest sums."""
    confirmed = np.zeros_like(eligible)
    candidates = eligible
    for bitmap in sums[::-1]:
        tentative = confirmed | (candidates & bitmap)
        within_k = np.bitwise_count(tentative).sum(axis=1, keepdims=True) <= k
        confirmed = np.where(within_k, tentative, confirmed)
        candidates = candidates & np.where(within_k, ~bitmap, bitmap)
    remaining_slots = k - np.bitwise_count(confirmed).sum(axis=1, dtype=np.int64)
    (confirmed_query, confirmed_row), (tied_query, tied_row) = _find_set_bits(
        confirmed
    ), _find_set_bits(candidates)
    is_selected = (
        concat_ranges(0, np.bincount(tied_query)) < remaining_slots[tied_query]
    )
    return np.append(confirmed_query, tied_query[is_selected]), np.append(
        confirmed_row, tied_row[is_selected]
    )
