"""Detect groups of unrelated sellers whose orders are concentrated in the same warehouses.

Communities are large and disjoint, and entity resolution requires a shared account. This search finds what both miss:
dense, possibly overlapping blocks of any size in the bipartite seller-warehouse graph. Blocks are seeded from warehouse
pairs that several sellers prefer (Gibson, Kumar and Tomkins, 2005). Each iteration selects the warehouses used by most
of a block's sellers, then the sellers that use most of those warehouses, until convergence. Seeds from the same block
quickly become identical and are deduplicated. Sellers are never compared pairwise, and no block is collected into a
single row.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringwatch.operators.ordering import with_row_number
from ringwatch.operators.skew import (
    can_broadcast,
    lookup_join,
    tiled_join,
    with_group_totals,
)
from ringwatch.runtime.limits import TILE_ROWS
from ringwatch.runtime.scratch import (
    IterationCheckpointer,
    MaterializedTable,
    materialize,
)

# A seller's warehouses are ranked by order count, and each is paired with this many following ones to form seeds.
_SEED_REACH = 6


@dataclass(frozen=True)
class CollusionRule:
    """Thresholds for detecting dense blocks and reporting them as suspicious.

    An edge is frequent if it has at least ``min_orders`` orders. A seller or warehouse belongs to a block if it has
    frequent edges to at least ``min_density`` of the opposite side, and at least ``min_intensity`` times the in-block
    order count of the block's core (its highest-volume nodes), which excludes incidental members. A block is reported
    if at least ``min_sellers`` unrelated sellers send at least ``min_seller_share`` of their orders through two or
    more of its warehouses, and that volume is at least ``min_lift`` times the volume expected by chance.
    """

    min_orders: int = 3
    min_density: float = 0.6
    min_intensity: float = 0.35
    min_sellers: int = 3
    min_seller_share: float = 0.4
    min_lift: float = 1.5


def find_collusion_groups(
    flows: DataFrame, rings: DataFrame, rule: CollusionRule = CollusionRule()
) -> DataFrame:
    """Return one row per seller and per warehouse in each collusion group. A node can belong to several groups.

    ``flows`` is a materialized table with the ``order_count`` per seller and warehouse. Each group keeps only the
    highest-volume seller per entity in ``rings``, so no two members share an account. ``lift`` is the ratio of the
    block's observed orders to those expected if sellers chose warehouses by market share alone. ``surprise`` is the
    Poisson log-likelihood ratio of observed to expected orders for a typical member, and determines ``group_rank``.
    A route that is merely popular has a large market share and therefore ranks low. ``seller_share`` and
    ``warehouse_share`` are the block's fraction of each side's total orders.
    """
    search = _DenseBlockSearch(_get_frequent_edges(flows, rule), rule)
    warehouses = search.warehouses_of(search.settled(search.seeds()))
    return _build_group_report(search.members_of(warehouses), warehouses, rings, rule)


def _get_frequent_edges(flows: DataFrame, rule: CollusionRule) -> MaterializedTable:
    """Return the frequent edges with total ``seller_orders`` and the warehouse's ``traffic`` and ``market_share``."""
    flows = flows.selectExpr(
        "source_node_id AS seller",
        "target_node_id AS warehouse",
        "order_count AS orders",
    )
    traffic = materialize(
        flows.groupBy("warehouse").agg(F.sum("orders").alias("traffic")),
        orders=F.sum("traffic"),
    )
    seller_totals = flows.groupBy("seller").agg(F.sum("orders").alias("seller_orders"))
    frequent_flows = flows.filter(F.col("orders") >= rule.min_orders)
    edges = lookup_join(frequent_flows, seller_totals, "seller")
    edges = lookup_join(
        edges,
        traffic.rows,
        "warehouse",
        lookup_count=traffic.count,
        sample=frequent_flows,
    )
    return materialize(
        edges.withColumn(
            "market_share", F.col("traffic") / (traffic.metrics["orders"] or 1)
        )
    )


def _hubs(edges: DataFrame, node_col: str) -> MaterializedTable:
    """Return the sellers or warehouses whose ``degree`` exceeds the row limit of one join tile."""
    degrees = edges.groupBy(node_col).agg(F.count("*").alias("degree"))
    return materialize(
        degrees.filter(F.col("degree") > TILE_ROWS.of(edges.sparkSession))
    )


class _DenseBlockSearch:
    """Alternately update the seller and warehouse sides of all blocks, each a materialized table of ``block`` and node."""

    def __init__(self, edges: MaterializedTable, rule: CollusionRule) -> None:
        self._links, self._rule = edges, rule
        self._candidates = IterationCheckpointer()
        self._spared = IterationCheckpointer()
        self._warehouses = IterationCheckpointer()
        self._hubs = {
            node_col: _hubs(edges.rows, node_col)
            for node_col in ("seller", "warehouse")
        }

    def seeds(self) -> MaterializedTable:
        """Return the seed blocks: for each warehouse pair, the sellers that use both more than expected by chance."""
        preferred_edges = self._links.rows.filter(
            "orders > seller_orders * market_share"
        )
        ranked_edges = with_row_number(
            preferred_edges,
            [F.desc("orders"), "warehouse"],
            "place",
            ["seller"],
            self._links.count,
        )
        next_ranks_expr = (
            f"explode(sequence(place + 1, place + {_SEED_REACH})) AS place"
        )
        left_edges = ranked_edges.selectExpr(
            "seller", "warehouse AS other", "orders AS more", next_ranks_expr
        )
        block_id_expr = (
            "xxhash64(least(warehouse, other), greatest(warehouse, other)) AS block"
        )
        pairs = left_edges.join(ranked_edges, ["seller", "place"]).selectExpr(
            block_id_expr, "seller", "orders + more AS orders"
        )
        return materialize(
            _deduplicate_blocks(self._intense(pairs, self._rule.min_sellers), "seller")
        )

    def settled(self, active: MaterializedTable) -> MaterializedTable:
        """Iterate until all blocks converge or the state repeats, and return the sellers of each block.

        Converged blocks are excluded from later iterations. Nearly all blocks converge, but a few may oscillate
        between two states.
        """
        converged = active.rows.limit(0)
        converged_count = 0
        converged_digest = 0
        seen_digests = set()
        while active.count:
            warehouses = self.warehouses_of(active)
            members = self.members_of(
                replace(
                    warehouses,
                    rows=warehouses.rows.withColumn("block", F.col("origin")),
                )
            )
            size_hints = {
                "lookup_count": converged_count // self._rule.min_sellers,
                "row_count": members.count,
            }
            converged_ids = converged.select("block").distinct()
            sellers = materialize(
                lookup_join(
                    _deduplicate_blocks(members, "seller"),
                    converged_ids,
                    "block",
                    "left_anti",
                    **size_hints,
                ),
                digest=F.expr("coalesce(bit_xor(xxhash64(block, seller)), 0)"),
                resting_digest=F.expr(
                    "coalesce(bit_xor(if(unchanged, xxhash64(block, seller), 0)), 0)"
                ),
                resting_count=F.count_if("unchanged"),
            )
            if converged_digest ^ sellers.metrics["digest"] in seen_digests:
                break
            seen_digests.add(converged_digest ^ sellers.metrics["digest"])
            converged = converged.unionByName(sellers.rows.filter("unchanged"))
            converged_count += sellers.metrics["resting_count"]
            converged_digest ^= sellers.metrics["resting_digest"]
            active_count = sellers.count - sellers.metrics["resting_count"]
            active = replace(
                sellers, rows=sellers.rows.filter("NOT unchanged"), count=active_count
            )
        return materialize(converged.unionByName(active.rows))

    def warehouses_of(self, sellers: MaterializedTable) -> MaterializedTable:
        """Return the warehouses used by most of each block's sellers."""
        candidates = self._dense(
            sellers, "seller", "warehouse", "traffic", "market_share"
        )
        return self._warehouses.save(
            _deduplicate_blocks(self._intense(candidates, 2), "warehouse")
        )

    def members_of(self, warehouses: MaterializedTable) -> MaterializedTable:
        """Return the sellers that use most of each block's warehouses, with their in-block ``orders``."""
        return self._intense(
            self._dense(warehouses, "warehouse", "seller", "seller_orders"),
            self._rule.min_sellers,
        )

    def _is_dense(self, edge_count_expr: str) -> Column:
        return F.expr(
            f"{edge_count_expr} >= greatest(2, {self._rule.min_density} * size)"
        )

    def _dense(
        self,
        side: MaterializedTable,
        node_col: str,
        neighbor_col: str,
        *extra_cols: str,
    ) -> DataFrame:
        """Return the neighbors connected to most nodes on one side of a block, with their in-block ``orders``.

        Hubs that are too few to meet the density threshold on their own are skipped during candidate generation.
        Their edges are joined only to the candidates generated by the rest of the block, which avoids replicating
        all of a hub's edges for every block that contains it.
        """
        nodes = side.rows.select("block", "size", node_col)
        hubs = self._hubs[node_col]
        group_cols = ["block", neighbor_col, *extra_cols]
        edges = self._links.rows.select(node_col, neighbor_col, *extra_cols, "orders")
        if can_broadcast(nodes.select(node_col), side.count):
            edges = edges.join(
                F.broadcast(nodes.select(node_col)), node_col, "left_semi"
            )

        def generate_candidates(df: DataFrame) -> DataFrame:
            by_neighbor = tiled_join(df, edges, node_col).groupBy(*group_cols, "size")
            return by_neighbor.agg(
                F.count("*").alias("links"), F.sum("orders").alias("orders")
            )

        def join_hubs(df: DataFrame, how: str) -> DataFrame:
            return lookup_join(df, hubs.rows, node_col, how, lookup_count=hubs.count)

        if not hubs.count:
            return (
                generate_candidates(nodes)
                .filter(self._is_dense("links"))
                .select(*group_cols, "orders")
            )
        by_block = Window.partitionBy("block")
        degree_rank = F.row_number().over(by_block.orderBy(F.desc("degree"), node_col))
        ranked_hubs = join_hubs(nodes, "inner").withColumn("place", degree_rank)
        is_skipped = ~self._is_dense("place")
        ranked_hubs = self._spared.save(
            ranked_hubs.withColumn("spared", F.count_if(is_skipped).over(by_block))
        )
        probe_nodes = join_hubs(nodes, "left_anti").unionByName(
            ranked_hubs.rows.filter(~is_skipped).select(nodes.columns)
        )
        skipped_hubs = ranked_hubs.rows.filter(is_skipped).select(
            "block", node_col, "spared"
        )
        hub_edges = join_hubs(edges, "left_semi").select(
            node_col, neighbor_col, F.col("orders").alias("more")
        )
        return (
            lookup_join(
                generate_candidates(probe_nodes),
                skipped_hubs,
                "block",
                "left",
                lookup_count=ranked_hubs.count,
                sample=nodes,
            )
            .filter(self._is_dense("links + coalesce(spared, 0)"))
            .join(hub_edges, [node_col, neighbor_col], "left")
            .groupBy(*group_cols, "size", "links", "orders")
            .agg(F.count("more").alias("more_links"), F.sum("more").alias("more"))
            .filter(self._is_dense("links + more_links"))
            .selectExpr(*group_cols, "orders + coalesce(more, 0) AS orders")
        )

    def _intense(self, nodes: DataFrame, core_size: int) -> MaterializedTable:
        """Drop blocks with fewer than ``core_size`` nodes, and nodes below the intensity threshold.

        The threshold is ``min_intensity`` times the orders of the node ranked ``core_size`` by orders in its block.
        """
        candidates = self._candidates.save(nodes)
        volume_rank = F.row_number().over(
            Window.partitionBy("block").orderBy(F.desc("orders"))
        )
        ranked_df = candidates.rows.select(
            "block", F.col("orders").alias("core_orders"), volume_rank.alias("place")
        )
        size_hints = {
            "lookup_count": candidates.count // core_size,
            "row_count": candidates.count,
        }
        joined_df = lookup_join(
            candidates.rows,
            ranked_df.filter(F.col("place") == core_size),
            "block",
            **size_hints,
        )
        filtered_df = joined_df.filter(
            f"orders >= {self._rule.min_intensity} * core_orders"
        )
        return replace(candidates, rows=filtered_df.select(nodes.columns))


def _deduplicate_blocks(side: MaterializedTable, node_col: str) -> DataFrame:
    """Replace each block ID with a hash of its node set, which merges blocks that have identical nodes.

    ``origin`` is one of the block's previous IDs, and ``unchanged`` is true if the new ID is among the previous ones.
    """
    block_aggs = [
        F.expr(f"bit_xor(xxhash64({node_col})) AS name"),
        F.count("*").alias("size"),
    ]
    hashed_df = with_group_totals(
        side.rows.drop("orders", "seller_orders"),
        "block",
        *block_aggs,
        row_count=side.count,
    )
    lineage_aggs = [
        F.min("block").alias("origin"),
        F.expr("bool_or(block = name) AS unchanged"),
    ]
    return (
        hashed_df.groupBy(hashed_df.drop("block").columns)
        .agg(*lineage_aggs)
        .withColumnRenamed("name", "block")
    )


def _build_group_report(
    members: MaterializedTable,
    warehouses: MaterializedTable,
    rings: DataFrame,
    rule: CollusionRule,
) -> DataFrame:
    entity_key = F.coalesce("wcc_entity", "seller")
    top_seller = F.expr("max(struct(orders, seller, seller_orders)) AS member")
    seller_entities = rings.selectExpr("node_id AS seller", "wcc_entity")
    by_entity = lookup_join(
        members.rows, seller_entities, "seller", "left", row_count=members.count
    ).groupBy("block", entity_key)
    sellers = materialize(by_entity.agg(top_seller).select("block", "member.*"))
    seller_stats = sellers.rows.groupBy("block").agg(
        F.count("*").alias("seller_count"),
        F.sum("orders").alias("order_count"),
        F.sum("seller_orders").alias("seller_orders"),
        F.expr("exp(avg(ln(orders))) AS typical_orders"),
        F.expr("bit_xor(xxhash64(seller)) AS roster"),
    )
    warehouse_stats = warehouses.rows.groupBy("block").agg(
        F.count("*").alias("warehouse_count"),
        F.sum("traffic").alias("traffic"),
        F.sum("market_share").alias("market"),
    )
    groups = seller_stats.join(warehouse_stats, "block").selectExpr(
        "roster",
        "block",
        "seller_count",
        "warehouse_count",
        "order_count",
        "order_count / seller_orders AS seller_share",
        "order_count / traffic AS warehouse_share",
        "round(seller_share / market, 6) AS lift",
        "round(typical_orders * (ln(lift) - 1 + 1 / greatest(lift, 1e-6)), 6) AS surprise",
    )
    suspicious_groups = groups.filter(
        (F.col("seller_count") >= rule.min_sellers)
        & (F.col("seller_share") >= rule.min_seller_share)
        & (F.col("lift") >= rule.min_lift)
    )
    # The same sellers can appear with several warehouse sets; keep the set with the highest surprise score.
    top_group = F.max_by(
        F.struct(*groups.columns[1:]), F.struct("surprise", "block")
    ).alias("group")
    unique_groups = suspicious_groups.groupBy("roster").agg(top_group).select("group.*")
    ranked_groups = with_row_number(
        unique_groups, [F.desc("surprise"), "block"], "group_rank"
    )
    node_dfs = [
        side.rows.selectExpr(
            "block", f"'{node_type}' AS node_type", f"{node_type} AS node_id"
        )
        for node_type, side in (("seller", sellers), ("warehouse", warehouses))
    ]
    report_df = lookup_join(
        node_dfs[0].union(node_dfs[1]),
        ranked_groups,
        "block",
        lookup_count=sellers.count // rule.min_sellers,
    )
    return report_df.select("group_rank", "node_type", "node_id", *groups.columns[2:])
