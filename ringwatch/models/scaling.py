"""Feature scaling, using means and standard deviations observed while the features are materialised."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ringwatch.runtime.scratch import MaterializedTable

# A smaller standard deviation is floating-point noise in a constant column.
_MIN_STDDEV = 1e-12


def moment_aggregates(column_names: Iterable[str]) -> dict[str, Column]:
    """Return the mean and standard deviation metrics that ``materialize`` must observe for the functions below."""
    return {
        f"{moment}_{name}": F.coalesce(agg_func(name), F.lit(0.0))
        for name in column_names
        for moment, agg_func in (("mean", F.avg), ("spread", F.stddev_pop))
    }


def get_mean(table: MaterializedTable, name: str) -> float:
    return table.metrics[f"mean_{name}"]


def center_column(table: MaterializedTable, name: str) -> Column:
    """Subtract the column's mean. Null values and constant columns yield 0."""
    if table.metrics[f"spread_{name}"] < _MIN_STDDEV:
        return F.lit(0.0)
    return F.coalesce(F.col(name) - get_mean(table, name), F.lit(0.0))


def standardize_column(table: MaterializedTable, name: str) -> Column:
    """Return the z-score: ``center_column`` divided by the population standard deviation."""
    return center_column(table, name) / max(
        table.metrics[f"spread_{name}"], _MIN_STDDEV
    )
