"""DuckDB SQL reference implementations of the loading queries."""

from ringwatch.queries.shared_sql import BANK_PAIRS_CTE, MARCH_START, latest
from ringwatch.sources.schemas import BASE_TABLES, SCHEMAS

LOAD_BASE_TABLES = " UNION ALL ".join(f"""
SELECT '{name}' AS table_name,
       count(*) FILTER (loaded_at < {MARCH_START}) AS first_rows,
       count(*) FILTER (loaded_at >= {MARCH_START}) AS second_rows,
       count(*) AS row_count
FROM {name}""" for name in BASE_TABLES)

TABLE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in SCHEMAS
)

NODE_KEY_AUDIT = """
WITH usage AS (
    SELECT 'seller' AS node_type, node_id, count(*) AS row_count, count(DISTINCT loaded_at) AS versions,
           count(DISTINCT (seller_name, platform, city, gst_number, bank_account, return_rate, reg_days_ago,
                           fraud_flag)) > 1 AS conflicting,
           node_id IN (SELECT node_id FROM warehouses) AS in_both_tables
    FROM sellers GROUP BY node_id
    UNION ALL
    SELECT 'warehouse', node_id, count(*), count(DISTINCT loaded_at),
           count(DISTINCT (warehouse_name, city, pin_code)) > 1, node_id IN (SELECT node_id FROM sellers)
    FROM warehouses GROUP BY node_id)
FROM usage WHERE row_count > 1 OR in_both_tables"""

EDGE_VALIDATION = """
WITH edges AS (
    SELECT 'seller_orders' AS table_name, source_node_id, target_node_id, order_id, loaded_at,
           source_node_id IN (SELECT node_id FROM sellers) AS source_known
    FROM seller_orders
    UNION ALL
    SELECT 'logistics', source_node_id, target_node_id, NULL, loaded_at,
           source_node_id IN (SELECT node_id FROM warehouses)
    FROM logistics)
SELECT * EXCLUDE (source_known),
       CASE WHEN source_node_id IS NULL THEN 'null_source'
            WHEN target_node_id IS NULL THEN 'null_target'
            WHEN NOT source_known THEN 'unknown_source'
            ELSE 'unknown_target' END AS reason
FROM edges WHERE (source_known AND target_node_id IN (SELECT node_id FROM warehouses)) IS NOT TRUE"""

BUILD_GRAPH_TABLES = f"""
WITH {BANK_PAIRS_CTE}
SELECT 'sellers_graph' AS table_name, count(DISTINCT node_id) AS row_count FROM sellers
UNION ALL SELECT 'warehouses_graph', count(DISTINCT node_id) FROM warehouses
UNION ALL SELECT 'orders_graph', count(*) FROM seller_orders
UNION ALL SELECT 'shared_bank_edges', count(*) FROM bank_pairs
UNION ALL SELECT 'shared_bank_edges_graph', count(*) FROM bank_pairs"""

SELLER_VERTICES = (
    f"SELECT node_id, return_rate, reg_days_ago, fraud_flag FROM {latest('sellers')}"
)

WAREHOUSE_VERTICES = "SELECT DISTINCT node_id FROM warehouses"

ORDER_EDGES = "SELECT * EXCLUDE (order_id, ordered_at, loaded_at) FROM seller_orders"

IDENTITY_EDGES = (
    f"WITH {BANK_PAIRS_CTE} SELECT source_node_id, target_node_id FROM bank_pairs"
)
