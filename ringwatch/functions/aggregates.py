"""Aggregate expressions and column helpers shared across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_flag_set(flag_col: str) -> Column:
    """Return true where a 0/1 column equals 1, and false otherwise, including for null."""
    return F.col(flag_col).eqNullSafe(1)


def sum_or_zero(column: Column | str) -> Column:
    """Return the sum of the non-null values, or 0 if there are none."""
    return F.coalesce(F.sum(column), F.lit(0))


def fill_nulls_with_zero(*column_names: str) -> list[Column]:
    """Return the named columns with nulls replaced by 0, e.g. for totals after an outer join."""
    return [F.coalesce(name, F.lit(0)).alias(name) for name in column_names]


def order_aggregates() -> list[Column]:
    """Return the ``order_count``, ``returned_orders`` and ``total_order_value`` aggregates for grouped orders."""
    return [
        F.count("*").alias("order_count"),
        F.count_if(is_flag_set("return_claimed")).alias("returned_orders"),
        sum_or_zero("order_value").alias("total_order_value"),
    ]
