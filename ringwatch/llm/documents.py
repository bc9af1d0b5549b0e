"""Helpers for joining results back to documents while shuffling as little text as possible."""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringwatch.runtime.limits import MAX_BROADCAST_BYTES, HOT_KEY_ROW_THRESHOLD
from ringwatch.runtime.scratch import MaterializedTable, materialize

ROW_KEY = ("id_hash", "text_hash")

# Any key outside the 10,000 most frequent holds under 0.01% of the rows, so it is joined without salting.
_MAX_SALTED_KEYS = 10_000
_MIN_PART_BYTES = 1024 * 1024


@dataclass(frozen=True)
class MaterializedLookup(MaterializedTable):
    """A materialized table whose ``rows`` carry a broadcast hint if it fits the broadcast limit."""

    is_small: bool


def row_key(docs: DataFrame) -> list[Column]:
    """Return two hash columns that identify distinct documents even if their ids are null or duplicated."""
    return [
        F.xxhash64(docs[column]).alias(name)
        for column, name in zip(("doc_id", "text"), ROW_KEY)
    ]


def join_on_row_key(docs: DataFrame, results_df: DataFrame, how: str) -> DataFrame:
    """Join documents to a materialized table on ``ROW_KEY``. The other document columns may have any names.

    The join keys are computed up front, so the text is shuffled only if the caller uses it downstream.
    """
    temp_key_names = [f"{name}_{uuid.uuid4().hex}" for name in ROW_KEY]
    keyed_df = docs.withColumns(dict(zip(temp_key_names, row_key(docs))))
    joined_df = keyed_df.join(
        results_df,
        [
            keyed_df[temp_name] == results_df[name]
            for temp_name, name in zip(temp_key_names, ROW_KEY)
        ],
        how,
    )
    return joined_df.drop(*temp_key_names).drop(*[results_df[name] for name in ROW_KEY])


def materialize_lookup(
    rows: DataFrame, payload_bytes: Column | None = None
) -> MaterializedLookup:
    """Materialize a table and add a broadcast hint if the size measured during the write fits the limit.

    ``payload_bytes`` is the per-row size of the string and array columns. Larger tables use a shuffle join.
    """
    table = materialize(
        rows, payload=F.sum(F.lit(0) if payload_bytes is None else payload_bytes)
    )
    size_bytes = 8 * (len(rows.columns) + 1) * table.count + (
        table.metrics["payload"] or 0
    )
    is_small = size_bytes <= MAX_BROADCAST_BYTES.of(rows.sparkSession)
    lookup_df = F.broadcast(table.rows) if is_small else table.rows
    return MaterializedLookup(
        lookup_df, table.count, table.metrics, table.folder, is_small
    )


def split_for_broadcast(table: MaterializedTable) -> list[DataFrame]:
    """Split distinct, fixed-width rows into parts verified by row count to fit the broadcast limit (at least 1 MiB).

    Joining the parts one at a time avoids shuffling the other side, regardless of the table's size.
    """
    max_part_bytes = max(
        MAX_BROADCAST_BYTES.of(table.rows.sparkSession), _MIN_PART_BYTES
    )
    max_part_rows = max_part_bytes // (8 * (len(table.rows.columns) + 1))
    if table.count <= max_part_rows:
        return [F.broadcast(table.rows)]
    num_parts = math.ceil(table.count / max_part_rows)
    while True:
        part_id = F.pmod(F.xxhash64(*table.rows.columns), F.lit(num_parts))
        if (
            table.rows.groupBy(part_id).count().agg(F.max("count")).first()[0]
            <= max_part_rows
        ):
            return [
                F.broadcast(table.rows.filter(part_id == i)) for i in range(num_parts)
            ]
        num_parts += 1 + num_parts // 16


def salted_join(
    probe_df: DataFrame, lookup: MaterializedLookup, key: str, salt: Column
) -> DataFrame:
    """Inner join to a lookup table that may have any number of rows per key.

    If the lookup is too large to broadcast, probe rows are first counted per key, and the rows of each hot key are
    spread across several tasks by ``salt``.
    """
    if lookup.is_small:
        return probe_df.join(lookup.rows, key)
    num_shards = F.ceil(
        F.count("*") / HOT_KEY_ROW_THRESHOLD.of(probe_df.sparkSession)
    ).alias("shards")
    shard_counts_df = (
        probe_df.groupBy(F.xxhash64(key).alias("hot_key"))
        .agg(num_shards)
        .filter("shards > 1")
    )
    hot_keys_df = F.broadcast(
        materialize(
            shard_counts_df.orderBy(F.desc("shards")).limit(_MAX_SALTED_KEYS)
        ).rows
    )

    def with_shard(rows: DataFrame, shard: Column) -> DataFrame:
        rows = rows.join(
            hot_keys_df, F.xxhash64(key) == F.col("hot_key"), "left"
        ).fillna(1, ["shards"])
        return rows.withColumn("shard", shard).drop("hot_key", "shards")

    all_shards = F.explode(F.expr("sequence(0, shards - 1)"))
    return (
        with_shard(probe_df, F.pmod(salt, "shards"))
        .join(with_shard(lookup.rows, all_shards), [key, "shard"])
        .drop("shard")
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, keeping the one whose text sorts last. Rows with a null id are dropped.

    Only the ids are shuffled to detect duplicates, and only the duplicated rows are aggregated.
    """
    non_null_df = docs.filter(docs["doc_id"].isNotNull())
    duplicate_ids = materialize_lookup(
        non_null_df.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if not duplicate_ids.count:
        duplicate_ids.release()
        return non_null_df
    join_condition = non_null_df["doc_id"] == duplicate_ids.rows["doc_id"]
    max_text_row = F.max_by(F.struct("*"), F.struct("text")).alias("row")
    deduplicated_df = (
        non_null_df.join(duplicate_ids.rows, join_condition, "left_semi")
        .groupBy("doc_id")
        .agg(max_text_row)
        .select("row.*")
    )
    return non_null_df.join(duplicate_ids.rows, join_condition, "left_anti").union(
        deduplicated_df
    )


def sample_excerpt(text: Column, max_chars: int) -> Column:
    """Return up to ``max_chars`` of the text from a hash-based offset, to bound the size of a training sample."""
    num_offsets = F.greatest(F.length(text) - max_chars + 1, F.lit(1))
    return F.substring(text, F.pmod(F.hash(text), num_offsets) + 1, F.lit(max_chars))
