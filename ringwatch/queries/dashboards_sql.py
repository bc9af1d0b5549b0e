"""Reference DuckDB SQL for the dashboard queries."""

from ringwatch.queries.risk_sql import RISK_KPIS
from ringwatch.queries.shared_sql import (
    BANK_PAIRS_CTE,
    VALID_ORDERS_CTE,
    RISK_MASTER_CTE,
    RISK_CTE,
)
from ringwatch.queries.streams_sql import SELLER_RISK_REALTIME

SNAPSHOT_DASHBOARD = RISK_KPIS

# Excludes last_refreshed because it depends on when the job runs.
LIVE_DASHBOARD = f"""
SELECT count(*) AS total_sellers, count(*) FILTER (risk_level = 'HIGH') AS high_risk,
       count(*) FILTER (risk_level = 'MEDIUM') AS medium_risk, count(*) FILTER (risk_level = 'LOW') AS low_risk,
       (SELECT least(count(*), 50) FROM fraud_alert_log) AS alerts_shown
FROM ({SELLER_RISK_REALTIME})"""

NETWORK_VIEW = f"""
WITH RECURSIVE {RISK_MASTER_CTE}, {VALID_ORDERS_CTE}
SELECT 'seller' AS node_type, node_id, seller_name AS label, city, platform, risk_level, risk_score, pagerank_score,
       louvain_community,
       (SELECT count(DISTINCT target_node_id) FROM known_orders WHERE source_node_id = node_id) AS connections
FROM master
UNION ALL BY NAME
SELECT DISTINCT 'warehouse' AS node_type, node_id, 'WH-' || node_id AS label,
       (SELECT count(DISTINCT source_node_id) FROM known_orders WHERE target_node_id = node_id) AS connections
FROM warehouses"""

TOP_RISK_SUBGRAPH = f"""
WITH {RISK_CTE}, {VALID_ORDERS_CTE},
top AS (FROM risk ORDER BY risk_score DESC NULLS LAST, node_id LIMIT 80),
edges AS (SELECT DISTINCT source_node_id, target_node_id FROM known_orders SEMI JOIN top ON source_node_id = node_id)
SELECT 'seller' AS kind, node_id, NULL::BIGINT AS target_node_id, seller_name, city, platform, risk_level,
       coalesce(risk_score, 0) AS risk_score, pagerank_score
FROM top
UNION ALL BY NAME
SELECT 'edge' AS kind, source_node_id AS node_id, target_node_id FROM edges
UNION ALL BY NAME
SELECT DISTINCT 'warehouse' AS kind, node_id, (SELECT count(*) FROM edges WHERE target_node_id = node_id) AS connections
FROM warehouses"""

FRAUD_RING_SUBGRAPH = f"""
WITH RECURSIVE {RISK_MASTER_CTE}, {BANK_PAIRS_CTE}, flagged AS (FROM master WHERE fraud_flag = 1)
SELECT 'node' AS kind, node_id, NULL::BIGINT AS target_node_id, substring(seller_name, 1, 14) AS short_name,
       platform, city, louvain_community
FROM flagged
UNION ALL BY NAME
SELECT DISTINCT 'edge' AS kind, source_node_id AS node_id, target_node_id
FROM bank_pairs
WHERE source_node_id IN (SELECT flagged.node_id FROM flagged)
  AND target_node_id IN (SELECT flagged.node_id FROM flagged)"""
