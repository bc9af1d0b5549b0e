"""Skew-tolerant window functions for groups of any size.

A Spark window sends each group, or the whole table, to a single task. Non-skewed keys still use a regular window
here, while rows with hot keys are range-partitioned. Each partition is processed independently and then adjusted
using a summary with one row per partition and hot key.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ringwatch.operators.skew import find_hot_keys, repartition_by_keys
from ringwatch.runtime.scratch import materialize

SortOrder = Sequence[Column | str]


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Sort globally and materialize the result so that the sampled partition boundaries stay stable."""
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_position": F.monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*keys, *order_by).withColumns(position_cols)).rows


def _preceding_partitions_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _join_partition_summary(
    partitioned_df: DataFrame, summary: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Broadcast join the summary to add ``_earlier``. Its row count is bounded by the partitions plus hot keys."""
    key_aliases = {name: f"_summary_{name}" for name in (*keys, "_slice")}
    join_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    return partitioned_df.join(
        F.broadcast(
            summary.select(*key_aliases, "_earlier").withColumnsRenamed(key_aliases)
        ),
        join_conditions,
    )


def _with_partitioned_row_number(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, name: str
) -> DataFrame:
    """Compute row numbers by adding one offset per partition and group to the consecutive in-partition positions."""
    partitioned_df = _range_partition(df, keys, order_by)
    summary = partitioned_df.groupBy(*keys, "_slice").agg(
        F.count("*").alias("_size"), F.min("_position").alias("_first")
    )
    partition_stats = summary.toArrow().sort_by("_first")
    running_counts, offsets = Counter(), []
    for stats in partition_stats.to_pylist():
        group_key = tuple(stats[key] for key in keys)
        offsets.append(running_counts[group_key] + 1 - stats["_first"])
        running_counts[group_key] += stats["_size"]
    summary = df.sparkSession.createDataFrame(
        partition_stats.append_column("_earlier", pa.array(offsets, pa.int64()))
    )
    return _join_partition_summary(partitioned_df, summary, keys).select(
        *df.columns, F.expr("_position + _earlier").alias(name)
    )


def with_row_number(
    df: DataFrame,
    order_by: SortOrder,
    name: str,
    keys: Sequence[str] = (),
    row_count: int | None = None,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based row number per group of ``keys``, or over the whole table. ``order_by`` must break all ties.

    ``row_count`` and ``sample`` make hot key detection cheaper, as in ``lookup_join``.
    """
    if not keys:
        return _with_partitioned_row_number(df, keys, order_by, name)
    row_number = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)).cast("long")
    )
    hot_keys = find_hot_keys(df if sample is None else sample, keys, row_count)
    if hot_keys is None:
        return df.withColumn(name, row_number)
    non_skewed_df, skewed_df = hot_keys.split(df)
    return non_skewed_df.withColumn(name, row_number).unionByName(
        _with_partitioned_row_number(skewed_df, keys, order_by, name)
    )


def with_previous_value(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, value_col: str, name: str
) -> DataFrame:
    """Add the column ``name`` with the last non-null ``value_col`` among the preceding rows of each group."""

    def previous_value(*partition_cols: str) -> Column:
        preceding_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.last(value_col, ignorenulls=True).over(preceding_window)

    hot_keys = find_hot_keys(df, keys)
    if hot_keys is None:
        return df.withColumn(name, previous_value(*keys))
    non_skewed_df, skewed_df = hot_keys.split(df)
    partitioned_df = _range_partition(skewed_df, keys, order_by)
    last_value = F.max_by(
        value_col, F.when(F.col(value_col).isNotNull(), F.col("_position"))
    )
    summary = partitioned_df.groupBy(*keys, "_slice").agg(last_value.alias("_last"))
    carry_forward = F.last("_last", ignorenulls=True).over(
        _preceding_partitions_window(keys)
    )
    windowed_df = repartition_by_keys(partitioned_df, *keys, "_slice").withColumn(
        name, previous_value(*keys, "_slice")
    )
    filled_df = _join_partition_summary(
        windowed_df, summary.withColumn("_earlier", carry_forward), keys
    )
    filled_df = filled_df.select(*df.columns, F.coalesce(name, "_earlier").alias(name))
    return non_skewed_df.withColumn(name, previous_value(*keys)).unionByName(filled_df)


def get_top_k_rows(df: DataFrame, order_by: SortOrder, k: int, name: str) -> DataFrame:
    """Return the top ``k`` rows, numbered from 1. Each task keeps only its local top ``k``, avoiding a full sort."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(name, F.row_number().over(Window.orderBy(*order_by)).cast("long"))
    )
