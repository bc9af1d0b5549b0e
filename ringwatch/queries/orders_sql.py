"""DuckDB SQL reference implementations of the exact order and logistics queries."""

from ringwatch.queries.shared_sql import (
    VALID_ORDERS_CTE,
    RISK_CTE,
    normalize_label_sql,
    build_risk_score_sql,
)

ORDER_FLOWS = """
SELECT source_node_id, target_node_id, sum(order_value) AS total_order_value, count(*) AS order_count
FROM seller_orders GROUP BY ALL"""

SELLER_ORDER_BEHAVIOUR = f"""
WITH {RISK_CTE}
SELECT node_id, count(source_node_id) AS order_count, count(DISTINCT target_node_id) AS warehouse_count,
       coalesce(sum(order_value), 0) AS total_order_value, avg(delivery_delay) AS avg_delay,
       avg(return_claimed) AS observed_return_rate, avg(route_deviation) AS deviation_rate,
       return_rate AS declared_return_rate, avg(return_claimed) - return_rate AS return_gap
FROM risk LEFT JOIN seller_orders ON source_node_id = node_id GROUP BY node_id, return_rate"""

WAREHOUSE_RISK_EXPOSURE = f"""
WITH {RISK_CTE},
judged AS (SELECT seller_orders.*, risk_level = 'HIGH' AS high FROM seller_orders JOIN risk ON source_node_id = node_id)
SELECT node_id, count(high) AS order_count, count(*) FILTER (high) AS high_orders,
       count(DISTINCT source_node_id) FILTER (high) AS high_sellers,
       coalesce(sum(order_value) FILTER (high), 0) AS high_order_value,
       high_orders / nullif(order_count, 0) AS high_share
FROM (SELECT DISTINCT node_id FROM warehouses) LEFT JOIN judged ON target_node_id = node_id GROUP BY node_id"""

DAILY_ORDERS_BY_RISK = f"""
SELECT (ordered_at AT TIME ZONE 'UTC')::DATE AS order_date, coalesce(risk_level, 'UNKNOWN') AS risk_level,
       count(*) AS order_count, count(*) FILTER (return_claimed = 1) AS returned_orders,
       coalesce(sum(order_value), 0) AS total_order_value
FROM seller_orders ASOF LEFT JOIN {build_risk_score_sql("sellers")} v ON source_node_id = node_id AND ordered_at >= v.loaded_at
GROUP BY ALL"""

COURIER_LANE_LOSSES = f"""
SELECT {normalize_label_sql("courier")} AS courier, source_node_id, target_node_id, count(*) AS leg_count,
       avg(transit_days) AS avg_transit_days, coalesce(sum(loss_count), 0)::BIGINT AS total_losses,
       avg(loss_count) AS losses_per_leg
FROM logistics WHERE source_node_id IS NOT NULL AND target_node_id IS NOT NULL GROUP BY ALL"""

SIMILAR_SELLER_ROUTES = f"""
WITH {VALID_ORDERS_CTE},
routes AS (
    SELECT source_node_id AS seller, target_node_id AS warehouse, count(*) OVER (PARTITION BY seller) AS size
    FROM known_orders GROUP BY seller, warehouse)
SELECT a.seller AS first_node_id, b.seller AS second_node_id, count(*) AS shared_warehouses,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM routes a JOIN routes b USING (warehouse) WHERE a.seller < b.seller
GROUP BY a.seller, b.seller, a.size, b.size HAVING shared_warehouses >= 3 AND similarity >= 0.75"""
