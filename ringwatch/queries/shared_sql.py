"""Shared DuckDB SQL fragments: common table expressions over views named after the input tables.

The queries favour readability over performance, and share no logic with the Spark code that they validate.
"""


def build_risk_score_sql(sellers_sql: str, pagerank_expr: str = "0.15::DOUBLE") -> str:
    """Build a subquery that adds ``pagerank_score``, ``raw``, ``risk_score`` and ``risk_level`` to seller rows."""
    return f"""(
    SELECT *, {pagerank_expr} AS pagerank_score,
           (30 * return_rate + 20 * pagerank_score + 50 * fraud_flag)::DECIMAL(38, 8) AS raw,
           round(raw, 2)::DOUBLE AS risk_score,
           CASE WHEN raw > 60 THEN 'HIGH' WHEN raw > 30 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level
    FROM {sellers_sql})"""


def latest(table: str) -> str:
    return f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY loaded_at DESC) = 1)"


def entities(identifiers_sql: str) -> str:
    """Build ``entities(node_id, wcc_entity, accounts)`` by transitive closure over ``(node_id, identifier)`` rows."""
    return f"""
held AS MATERIALIZED (SELECT DISTINCT * FROM ({identifiers_sql}) AS held(node_id, identifier)),
neighbours AS MATERIALIZED (
    SELECT DISTINCT a.node_id, b.node_id AS other FROM held a JOIN held b USING (identifier)),
reachable(node_id, other) AS (
    SELECT DISTINCT node_id, node_id FROM sellers
    UNION
    SELECT r.node_id, n.other FROM reachable r JOIN neighbours n ON n.node_id = r.other),
entities AS MATERIALIZED (
    SELECT node_id, min(other) AS wcc_entity, count(*) OVER (PARTITION BY min(other)) AS accounts
    FROM reachable GROUP BY node_id)"""


def build_pagerank_sql(nodes_sql: str, edges_sql: str) -> str:
    """Build the CTEs that compute ``ranks(node_type, node_id, pagerank)`` in 20 PageRank iterations.

    ``nodes_sql`` selects type, id and base value; ``edges_sql`` selects the type and id of both endpoints and a weight.
    """
    iteration_ctes = [f"""ranks_{iteration + 1} AS MATERIALIZED (
    SELECT node_type, node_id, base + 0.85 * coalesce(received, 0) AS pagerank
    FROM ranks_0 LEFT JOIN (
        SELECT to_type AS node_type, to_id AS node_id, sum(pagerank * share) AS received
        FROM shares JOIN ranks_{iteration} r ON (from_type, from_id) = (r.node_type, r.node_id) GROUP BY to_type, to_id
    ) USING (node_type, node_id))""" for iteration in range(20)]
    return f"""
ranks_0 AS MATERIALIZED (SELECT *, base AS pagerank FROM ({nodes_sql}) AS start(node_type, node_id, base)),
shares AS MATERIALIZED (
    SELECT *, weight / sum(weight) OVER (PARTITION BY from_type, from_id) AS share
    FROM ({edges_sql}) AS edges(from_type, from_id, to_type, to_id, weight)),
{", ".join(iteration_ctes)},
ranks AS (FROM ranks_20)"""


def build_undirected_pagerank_sql(base: str = "0.15", weight: str = "1") -> str:
    """Build PageRank CTEs for the undirected order graph, given SQL expressions for base value and order weight."""
    edges_sql = f"""
    SELECT 'seller', source_node_id, 'warehouse', target_node_id, {weight} FROM known_orders WHERE {weight} > 0
    UNION ALL
    SELECT 'warehouse', target_node_id, 'seller', source_node_id, {weight} FROM known_orders WHERE {weight} > 0"""
    return f"{NODES_CTE}, {VALID_ORDERS_CTE}, " + build_pagerank_sql(
        f"SELECT node_type, node_id, ({base})::DOUBLE FROM nodes", edges_sql
    )


def normalize_identifier_sql(column: str) -> str:
    return f"nullif(upper(regexp_replace({column}, '[^A-Za-z0-9]', '', 'g')), '')"


def normalize_label_sql(column: str) -> str:
    return f"nullif(translate(trim({column}, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')"


MARCH_START = "TIMESTAMPTZ '2025-03-01 00:00:00+00'"

RISK_CTE = f"risk AS {build_risk_score_sql(latest('sellers'))}"

ENTITIES_CTE = entities("SELECT node_id, bank_account FROM sellers")

# Louvain has no unique solution, so queries that use this CTE read community assignments from a view of the
# library's own output: communities(node_type, node_id, community). The earlier_communities view is the equivalent
# for rows loaded before March.
RISK_MASTER_CTE = f"""{RISK_CTE}, {ENTITIES_CTE},
master AS (
    SELECT risk.*, community AS louvain_community, wcc_entity, accounts
    FROM risk JOIN entities USING (node_id) JOIN communities USING (node_id) WHERE node_type = 'seller')"""

NODES_CTE = f"""
nodes AS (
    SELECT 'seller' AS node_type, node_id, city, fraud_flag FROM {latest("sellers")}
    UNION ALL
    SELECT 'warehouse', node_id, city, NULL FROM {latest("warehouses")})"""

VALID_ORDERS_CTE = """
known_orders AS MATERIALIZED (
    FROM seller_orders
    WHERE source_node_id IN (SELECT node_id FROM sellers) AND target_node_id IN (SELECT node_id FROM warehouses))"""

VALID_LEGS_CTE = """
known_legs AS (
    FROM logistics
    WHERE source_node_id IN (SELECT node_id FROM warehouses) AND target_node_id IN (SELECT node_id FROM warehouses))"""

BANK_PAIRS_CTE = """
bank_pairs AS (
    SELECT DISTINCT a.node_id AS source_node_id, b.node_id AS target_node_id, bank_account AS shared_bank
    FROM sellers a JOIN sellers b USING (bank_account) WHERE a.node_id < b.node_id)"""

DIGEST_MESSAGE = "printf('High-risk sellers in system: %d. Check FRAUD_ALERT_LOG for details.', alert_count)"
