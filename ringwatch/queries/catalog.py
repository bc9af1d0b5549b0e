"""Registry of the built-in queries by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ringwatch.queries import (
    alerts,
    communities,
    dashboards,
    graphs,
    identity,
    loading,
    models,
    orders,
    risk,
    streams,
)

QUERY_MODULES = (
    loading,
    graphs,
    communities,
    identity,
    risk,
    orders,
    alerts,
    dashboards,
    streams,
    models,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
