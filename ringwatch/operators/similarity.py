"""Exact Jaccard similarity join to find sellers that ship through nearly the same warehouses.

Comparing all seller pairs per warehouse is infeasible for hubs. Prefix filtering (Bayardo, Ma and Srikant, 2007)
sorts each seller's warehouses by ascending frequency; two similar sets must then share a warehouse in their
prefixes. Hubs sort last in every set, so they generate no candidates but still count during verification.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringwatch.operators.ordering import with_row_number
from ringwatch.operators.skew import lookup_join, tiled_join, with_group_totals
from ringwatch.runtime.scratch import materialize


def find_similar_seller_pairs(
    routes: DataFrame,
    min_similarity: float = 0.75,
    min_shared: int = 3,
    route_count: int | None = None,
) -> DataFrame:
    """Find seller pairs with at least ``min_shared`` common warehouses and Jaccard similarity >= ``min_similarity``.

    ``routes`` is a materialized table of distinct ``(source_node_id, target_node_id)``, with ``route_count`` rows.
    """
    if not 0 < min_similarity <= 1 or min_shared < 1:
        raise ValueError(
            "The similarity must be in (0, 1], and at least one warehouse must be shared."
        )
    threshold = Fraction(str(min_similarity)).limit_denominator(1_000_000)
    routes = routes.selectExpr(
        "source_node_id AS node_id", "target_node_id AS warehouse"
    )
    prefixes = materialize(
        _build_prefix_index(routes, threshold, min_shared, route_count)
    ).rows
    first, second = [
        prefixes.toDF(
            *[
                name if name == "warehouse" else f"{side}_{name}"
                for name in prefixes.columns
            ]
        )
        for side in ("first", "second")
    ]
    min_overlap = F.greatest(
        F.lit(min_shared),
        _ceil_multiply("first_size + second_size", threshold / (1 + threshold)),
    )
    candidates = materialize(
        tiled_join(first, second, "warehouse", _passes_overlap_bounds(min_overlap))
        .select("first_node_id", "second_node_id", "first_size", "second_size")
        .distinct()
    )
    return (
        _count_shared_warehouses(candidates.rows, routes)
        .filter(F.col("shared_warehouses") >= min_overlap)
        .selectExpr(
            "first_node_id",
            "second_node_id",
            "shared_warehouses",
            "shared_warehouses / (first_size + second_size - shared_warehouses) AS similarity",
        )
    )


def _ceil_multiply(count_expr: str, factor: Fraction) -> Column:
    """Compute ``ceil(count_expr * factor)`` in integer arithmetic, so pairs exactly at the threshold are kept."""
    return F.expr(
        f"(({count_expr}) * {factor.numerator} + {factor.denominator - 1}) DIV {factor.denominator}"
    )


def _build_prefix_index(
    routes: DataFrame, threshold: Fraction, min_shared: int, route_count: int | None
) -> DataFrame:
    """Index each seller's least frequent warehouses. ``remaining`` is the suffix length, including that warehouse."""
    warehouse_bit = F.expr("shiftleft(1L, int(pmod(xxhash64(warehouse), 64)))")
    signatures = routes.groupBy("node_id").agg(
        F.count("*").alias("size"), F.bit_xor(warehouse_bit).alias("bits")
    )
    set_elements = with_group_totals(
        routes, "warehouse", F.count("*").alias("popularity"), row_count=route_count
    )
    eligible_sellers = signatures.filter(F.col("size") >= min_shared)
    set_elements = lookup_join(
        set_elements, eligible_sellers, "node_id", row_count=route_count, sample=routes
    )
    return (
        with_row_number(
            set_elements,
            ["popularity", "warehouse"],
            "place",
            ["node_id"],
            route_count,
            sample=routes,
        )
        .selectExpr(
            "warehouse", "node_id", "size", "bits", "size - place + 1 AS remaining"
        )
        .filter(
            F.col("remaining")
            >= F.greatest(F.lit(min_shared), _ceil_multiply("size", threshold))
        )
    )


def _passes_overlap_bounds(min_overlap: Column) -> Column:
    """Build the join condition that prunes candidates using positional and bitmap filters.

    Every similar pair passes at its least frequent common warehouse. Each warehouse flips one bit of its seller's
    signature, so the Hamming distance between two signatures is a lower bound on the size of the sets' symmetric
    difference (Sandes, Teodoro and Melo, 2020).
    """
    max_overlap = F.least(
        "first_remaining",
        "second_remaining",
        F.expr(
            "(first_size + second_size - bit_count(first_bits ^ second_bits)) DIV 2"
        ),
    )
    return (F.col("first_node_id") < F.col("second_node_id")) & (
        max_overlap >= min_overlap
    )


def _count_shared_warehouses(candidates: DataFrame, routes: DataFrame) -> DataFrame:
    """Count each candidate pair's common warehouses using joins, so no seller's set has to fit in a single row."""
    first_routes = tiled_join(
        candidates,
        routes.withColumnRenamed("node_id", "first_node_id"),
        "first_node_id",
    )
    return (
        first_routes.join(
            routes.withColumnRenamed("node_id", "second_node_id"),
            ["second_node_id", "warehouse"],
        )
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("shared_warehouses"))
    )
