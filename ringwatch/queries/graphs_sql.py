"""DuckDB SQL reference implementations of the graph queries."""

from ringwatch.queries.shared_sql import (
    BANK_PAIRS_CTE,
    VALID_LEGS_CTE,
    VALID_ORDERS_CTE,
    NODES_CTE,
    build_pagerank_sql,
    build_undirected_pagerank_sql,
)

PROJECT_GRAPH = f"""
WITH {VALID_ORDERS_CTE}, {VALID_LEGS_CTE}, {BANK_PAIRS_CTE},
edges(relationship, source_type, source_node_id, target_type, target_node_id) AS (
    SELECT 'orders', 'seller', source_node_id, 'warehouse', target_node_id FROM known_orders
    UNION ALL SELECT 'logistics', 'warehouse', source_node_id, 'warehouse', target_node_id FROM known_legs
    UNION ALL SELECT 'shared_bank', 'seller', source_node_id, 'seller', target_node_id FROM bank_pairs
    UNION ALL SELECT 'shared_bank', 'seller', target_node_id, 'seller', source_node_id FROM bank_pairs)
SELECT *, count(*) AS weight FROM edges GROUP BY ALL"""

GRAPH_SIZE = f"""
WITH {NODES_CTE}, {VALID_ORDERS_CTE}
SELECT (SELECT count(*) FROM nodes) AS node_count, count(DISTINCT (source_node_id, target_node_id)) AS edge_count
FROM known_orders"""

WAREHOUSE_DEGREE = f"""
WITH {VALID_ORDERS_CTE}
SELECT node_id, count(DISTINCT source_node_id) AS connections
FROM (SELECT DISTINCT node_id FROM warehouses) LEFT JOIN known_orders ON target_node_id = node_id GROUP BY node_id"""

_DIRECTED_PAGERANK_CTE = build_pagerank_sql(
    "SELECT node_type, node_id, 0.15::DOUBLE FROM nodes",
    "SELECT 'seller', source_node_id, 'warehouse', target_node_id, 1 FROM known_orders",
)
ORDER_GRAPH_PAGERANK = (
    f"WITH {NODES_CTE}, {VALID_ORDERS_CTE}, {_DIRECTED_PAGERANK_CTE} FROM ranks"
)

UNDIRECTED_PAGERANK = f"WITH {build_undirected_pagerank_sql()} FROM ranks"

VALUE_WEIGHTED_PAGERANK = (
    f"WITH {build_undirected_pagerank_sql(weight='order_value')} FROM ranks"
)

FRAUD_PROXIMITY_PAGERANK = f"""
WITH {build_undirected_pagerank_sql(base="if(fraud_flag = 1, 0.15, 0)")}
SELECT node_type, node_id, coalesce(fraud_flag = 1, false) AS flagged, pagerank AS proximity
FROM ranks JOIN nodes USING (node_type, node_id)"""

_LOGISTICS_PAGERANK_CTE = build_pagerank_sql(
    "SELECT DISTINCT 'warehouse', node_id, 0.15::DOUBLE FROM warehouses",
    "SELECT 'warehouse', source_node_id, 'warehouse', target_node_id, 1 FROM known_legs",
)
LOGISTICS_PAGERANK = f"WITH {VALID_LEGS_CTE}, {_LOGISTICS_PAGERANK_CTE} SELECT node_id, pagerank FROM ranks"

# Only a seller with the minimum id at each of its warehouses can be a component label, so traversal starts from those.
ORDER_GRAPH_COMPONENTS = f"""
WITH RECURSIVE {NODES_CTE}, {VALID_ORDERS_CTE},
routes AS MATERIALIZED (
    SELECT source_node_id AS seller, target_node_id AS warehouse, min(seller) OVER (PARTITION BY warehouse) AS smallest
    FROM known_orders GROUP BY seller, warehouse),
steps(from_type, from_id, to_type, to_id) AS MATERIALIZED (
    SELECT 'seller', seller, 'warehouse', warehouse FROM routes
    UNION ALL SELECT 'warehouse', warehouse, 'seller', seller FROM routes),
reached(origin, node_type, node_id) AS (
    SELECT node_id, node_type, node_id FROM nodes
    WHERE node_type = 'seller' AND node_id NOT IN (SELECT seller FROM routes WHERE smallest < seller)
    UNION
    SELECT origin, to_type, to_id FROM reached JOIN steps ON from_type = node_type AND from_id = node_id),
named AS (
    SELECT node_type, node_id, min(origin) AS component
    FROM nodes LEFT JOIN reached USING (node_type, node_id) GROUP BY ALL)
SELECT *, count(*) FILTER (node_type = 'seller') OVER members AS seller_count,
       count(*) FILTER (node_type = 'warehouse') OVER members AS warehouse_count
FROM named WINDOW members AS (PARTITION BY component, if(component IS NULL, node_id, NULL))"""

DENSE_ORDER_CORE = f"""
WITH RECURSIVE {VALID_ORDERS_CTE},
peeling(seller, warehouse, orders, size_before, is_final) AS (
    SELECT source_node_id, target_node_id, count(*), -1::BIGINT, false
    FROM known_orders GROUP BY source_node_id, target_node_id HAVING count(*) >= 3
    UNION ALL
    SELECT seller, warehouse, orders, count(*) OVER (), count(*) OVER () = size_before
    FROM peeling WHERE NOT is_final
    QUALIFY count(*) OVER (PARTITION BY seller) >= 4 AND count(*) OVER (PARTITION BY warehouse) >= 4)
SELECT 'seller' AS node_type, seller AS node_id, count(*) AS core_partners, sum(orders)::BIGINT AS core_orders
FROM peeling WHERE is_final GROUP BY seller
UNION ALL
SELECT 'warehouse', warehouse, count(*), sum(orders)::BIGINT FROM peeling WHERE is_final GROUP BY warehouse"""

CITY_MODULARITY = f"""
WITH {NODES_CTE}, {VALID_ORDERS_CTE},
edges AS MATERIALIZED (
    SELECT s.city AS source_city, w.city AS target_city
    FROM known_orders
    JOIN nodes s ON s.node_type = 'seller' AND s.node_id = source_node_id
    JOIN nodes w ON w.node_type = 'warehouse' AND w.node_id = target_node_id),
cities AS (
    SELECT city, count(*) AS node_count,
           (SELECT count(*) FROM edges
            WHERE source_city IS NOT DISTINCT FROM city AND target_city IS NOT DISTINCT FROM city) AS inner_edges,
           (SELECT count(*) FROM edges WHERE source_city IS NOT DISTINCT FROM city)
           + (SELECT count(*) FROM edges WHERE target_city IS NOT DISTINCT FROM city) AS degree_sum,
           (SELECT greatest(count(*), 1) FROM edges) AS m
    FROM nodes GROUP BY city)
SELECT * EXCLUDE (m), inner_edges / m - (degree_sum / (2 * m)) ** 2 AS modularity FROM cities"""
