"""Skew-aware joins and shuffles for data where one seller, warehouse or account has a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegralType,
    StringType,
    TimestampType,
)

from ringwatch.runtime.limits import (
    MAX_BROADCAST_BYTES,
    HOT_KEY_ROW_THRESHOLD,
    TILE_ROWS,
    get_shuffle_partitions,
)
from ringwatch.runtime.scratch import materialize

SHARD_COLUMN = "_shard"

# Any key outside the top 10,000 has less than 1/10,000 of the rows, so it is joined without salting.
_MAX_HOT_KEYS = 10_000
_SAMPLED_ROWS_PER_SHARD = 100
_SHARDS_PER_PARTITION = 8
_FIXED_WIDTH_TYPES = (IntegralType, DoubleType, BooleanType, DateType, TimestampType)
_EXACT_EQUALITY_TYPES = (IntegralType, StringType, TimestampType)
_EDGE_ENDPOINTS = ("source", "target")


@dataclass(frozen=True)
class HotKeys:
    """A bounded table of keys with too many rows for one task, and the number of shards each needs."""

    keys: Sequence[str]
    table: DataFrame

    def _with_shard_count(self, rows: DataFrame, how: str = "left") -> DataFrame:
        key_aliases = [f"_hot_{key}" for key in self.keys]
        join_condition = [
            F.col(key).eqNullSafe(F.col(alias))
            for key, alias in zip(self.keys, key_aliases)
        ]
        return rows.join(
            F.broadcast(self.table.toDF(*key_aliases, "_shards")), join_condition, how
        ).drop(*key_aliases)

    def spread(self, rows: DataFrame) -> DataFrame:
        """Salt the rows by adding a shard column that distributes each hot key across its shards.

        The salt is a hash of the row and its input partition id, which also separates duplicate rows. It must be
        deterministic across task retries, so it uses no random numbers or floating-point columns.
        """
        hash_columns = [
            field.name
            for field in rows.schema
            if isinstance(field.dataType, _EXACT_EQUALITY_TYPES)
        ]
        shard = F.pmod(
            F.hash(F.spark_partition_id(), *hash_columns),
            F.coalesce("_shards", F.lit(1)),
        )
        return (
            self._with_shard_count(rows).withColumn(SHARD_COLUMN, shard).drop("_shards")
        )

    def spread_on(self, rows: DataFrame, column: str) -> DataFrame:
        """Like ``spread``, but salt by ``column`` so that rows with the same key and value share a shard."""
        shard = F.pmod(F.hash(column), F.coalesce("_shards", F.lit(1)))
        return (
            self._with_shard_count(rows).withColumn(SHARD_COLUMN, shard).drop("_shards")
        )

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each hot key's lookup row once per shard."""
        shard_ids = F.sequence(F.lit(0), F.coalesce("_shards", F.lit(1)) - 1)
        return (
            self._with_shard_count(lookup)
            .withColumn(SHARD_COLUMN, F.explode(shard_ids))
            .drop("_shards")
        )

    def named(self, *keys: str) -> HotKeys:
        """Return the same hot keys under different column names."""
        return HotKeys(keys, self.table)

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows`` to ``lookup`` on the key columns, salting the hot keys."""
        return (
            self.spread(rows)
            .join(self.replicate(lookup), [*self.keys, SHARD_COLUMN], how)
            .drop(SHARD_COLUMN)
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into ``(non-hot-key rows, hot-key rows)``."""
        return self._with_shard_count(rows, "left_anti"), self._with_shard_count(
            rows, "left_semi"
        )


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> HotKeys | None:
    """Estimate the hot keys from a sample, or return ``None`` if there are none. Null counts as a key.

    The estimate only affects partitioning, never results. No Spark job runs if ``row_count``, an upper bound on
    the number of rows, already rules out a hot key.
    """
    spark = rows.sparkSession
    threshold = HOT_KEY_ROW_THRESHOLD.of(spark)
    if row_count is not None and row_count <= threshold:
        return None
    fraction = min(1.0, _SAMPLED_ROWS_PER_SHARD / threshold)
    max_shards = _SHARDS_PER_PARTITION * get_shuffle_partitions(spark)
    shard_counts = (
        rows.select(*keys)
        .sample(fraction=fraction, seed=0)
        .groupBy(*keys)
        .agg(
            F.least(F.ceil(F.count("*") / (fraction * threshold)), F.lit(max_shards))
            .cast("int")
            .alias("_shards")
        )
        .filter("_shards > 1")
        .orderBy(F.desc("_shards"))
        .limit(_MAX_HOT_KEYS)
    )
    arrow_table = shard_counts.toArrow()
    return (
        HotKeys(keys, spark.createDataFrame(arrow_table, shard_counts.schema))
        if arrow_table.num_rows
        else None
    )


def can_broadcast(table: DataFrame, row_count: int | None) -> bool:
    """Return whether a table is guaranteed to fit the broadcast size limit.

    This requires a fixed-width schema and ``row_count``, an upper bound on the number of rows.
    """
    if row_count is None or not all(
        isinstance(field.dataType, _FIXED_WIDTH_TYPES) for field in table.schema
    ):
        return False
    return row_count * 8 * (len(table.schema) + 1) <= MAX_BROADCAST_BYTES.of(
        table.sparkSession
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    lookup_count: int | None = None,
    row_count: int | None = None,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Run a many-to-one inner, left, semi or anti join against a lookup table with one row per key.

    The lookup is broadcast if ``lookup_count`` shows it is small enough. Otherwise the hot keys of ``rows`` are
    salted, and only their lookup rows are replicated. Both counts are optional upper bounds. ``sample`` is a
    cheaper table to use for hot key detection, such as the scan that ``rows`` is aggregated from.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup join cannot be a {how} join.")
    keys = [on] if isinstance(on, str) else list(on)
    if can_broadcast(lookup, lookup_count):
        return rows.join(F.broadcast(lookup), keys, how)
    hot_keys = find_hot_keys(rows if sample is None else sample, keys, row_count)
    return (
        hot_keys.join(rows, lookup, how) if hot_keys else rows.join(lookup, keys, how)
    )


class LookupSpec(NamedTuple):
    """Arguments for a single ``lookup_join``."""

    table: DataFrame
    on: str
    how: str = "inner"
    count: int | None = None


def join_aggregate(aggregate: DataFrame, *lookups: LookupSpec) -> DataFrame:
    """Join an aggregate of a large table to lookup tables, scanning the large table only once.

    Unless every lookup can be broadcast, the aggregate is materialized first and hot key detection runs on the result.
    """
    materialized = (
        None
        if all(can_broadcast(lookup.table, lookup.count) for lookup in lookups)
        else materialize(aggregate)
    )
    joined, join_kwargs = (
        (
            materialized.rows,
            {"row_count": materialized.count, "sample": materialized.rows},
        )
        if materialized
        else (aggregate, {})
    )
    for table, on, how, count in lookups:
        joined = lookup_join(joined, table, on, how, lookup_count=count, **join_kwargs)
    return joined


def with_group_totals(
    rows: DataFrame,
    key: str,
    *aggregates: Column,
    row_count: int | None = None,
    group_count: int | None = None,
) -> DataFrame:
    """Add per-group aggregates to each row with a non-null key, as a skew-safe alternative to a window function.

    ``rows`` is read twice, so it should be cheap to scan. Both counts are optional upper bounds.
    """
    totals = rows.groupBy(key).agg(*aggregates)
    return lookup_join(
        rows, totals, key, lookup_count=group_count or row_count, row_count=row_count
    )


def with_group_sum(
    rows: DataFrame,
    key: str,
    value_column: str,
    name: str,
    salt: Column,
    row_count: int,
) -> DataFrame:
    """Add a per-group sum like ``with_group_totals``, but without running a hot key detection job.

    Intended for iterative algorithms whose groups keep changing. If the totals are too large to broadcast, partial
    sums are computed per ``salt`` shard and then combined across each key's shards.
    """
    totals = rows.groupBy(key).agg(F.sum(value_column).alias(name))
    if can_broadcast(totals, row_count):
        return rows.join(F.broadcast(totals), key)
    salted = rows.withColumn(
        SHARD_COLUMN,
        F.pmod(F.xxhash64(salt), F.lit(get_shuffle_partitions(rows.sparkSession))),
    )
    totals = salted.groupBy(key, SHARD_COLUMN).agg(
        F.sum(F.sum(value_column)).over(Window.partitionBy(key)).alias(name)
    )
    return salted.join(totals, [key, SHARD_COLUMN]).drop(SHARD_COLUMN)


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows by ``keys`` across all shuffle partitions.

    The explicit partition count stops adaptive query execution from coalescing small but compute-heavy partitions.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, condition: Column | None = None
) -> DataFrame:
    """Run a many-to-many inner join on ``key``, filtered by ``condition``. Non-key column names must not overlap.

    A key's output size is the product of its row counts on both sides, so splitting the shuffle by input size
    cannot balance the work. Instead, each side of a large key is split into blocks, and each pair of left and right
    blocks (a tile) gets its own join key. Both inputs are read twice, so they should be cheap to scan.
    """
    tile_rows = TILE_ROWS.of(left.sparkSession)
    tagged_keys = left.select(key, F.lit(True).alias("_left")).unionByName(
        right.select(key, F.lit(False).alias("_left"))
    )
    large_keys = materialize(
        tagged_keys.groupBy(key)
        .agg(
            F.ceil(F.count_if("_left") / tile_rows).alias("_rows"),
            F.ceil(F.count_if(~F.col("_left")) / tile_rows).alias("_columns"),
        )
        .filter("_rows * _columns > 1")
    )

    def assign_tiles(side: DataFrame, hash_axis: str, replicate_axis: str) -> DataFrame:
        with_block_counts = lookup_join(
            side, large_keys.rows, key, "left", lookup_count=large_keys.count
        ).fillna(1, [hash_axis, replicate_axis])
        return with_block_counts.select(
            *side.columns,
            F.pmod(F.xxhash64(*side.columns), hash_axis).alias(hash_axis),
            F.explode(F.sequence(F.lit(0), F.col(replicate_axis) - 1)).alias(
                replicate_axis
            ),
        )

    join_keys = [key]
    if large_keys.count:
        left = assign_tiles(left, "_rows", "_columns")
        right = assign_tiles(right, "_columns", "_rows")
        join_keys += ["_rows", "_columns"]
    joined = repartition_by_keys(left, *join_keys).join(
        repartition_by_keys(right, *join_keys), join_keys
    )
    return (joined if condition is None else joined.filter(condition)).drop(
        "_rows", "_columns"
    )


def build_cooccurrence_pairs(
    memberships: DataFrame, key: str, node_column: str
) -> DataFrame:
    """Return each pair of nodes that share a ``key`` once, smaller node first, with the shared key count as ``weight``.

    ``memberships`` must be unique on key and node. Its other columns are node attributes, returned as ``source_*``
    and ``target_*``. A pair can only repeat if both nodes have multiple keys, so only those pairs are shuffled.
    """
    node_attributes = [name for name in memberships.columns if name != key]
    materialized = materialize(memberships)
    has_multiple_keys = (F.count("*") > 1).alias("several")
    flagged = materialize(
        with_group_totals(
            materialized.rows,
            node_column,
            has_multiple_keys,
            row_count=materialized.count,
        )
    ).rows
    materialized.release()

    def build_pairs(rows: DataFrame, condition: str) -> DataFrame:
        sides = [
            rows.toDF(
                *[
                    name if name == key else f"{endpoint}_{name}"
                    for name in rows.columns
                ]
            )
            for endpoint in _EDGE_ENDPOINTS
        ]
        joined = tiled_join(
            *sides,
            key,
            F.expr(f"source_{node_column} < target_{node_column} AND {condition}"),
        )
        return joined.select(
            *[
                f"{endpoint}_{name}"
                for endpoint in _EDGE_ENDPOINTS
                for name in node_attributes
            ]
        )

    unique_pairs = build_pairs(flagged, "NOT (source_several AND target_several)")
    multi_key_pairs = build_pairs(flagged.filter("several"), "true")
    return unique_pairs.withColumn("weight", F.lit(1).cast("long")).union(
        multi_key_pairs.groupBy(multi_key_pairs.columns).count()
    )
