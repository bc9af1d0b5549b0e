"""Reference DuckDB SQL for the alert queries."""

from ringwatch.queries.shared_sql import DIGEST_MESSAGE, RISK_MASTER_CTE, RISK_CTE

NEW_HIGH_RISK = f"""
WITH {RISK_CTE}
SELECT node_id, seller_name, platform, city, risk_score
FROM risk ANTI JOIN fraud_alert_log ON seller_node_id = node_id WHERE raw > 60"""

HAS_NEW_HIGH_RISK = f"SELECT count(*) > 0 AS has_new_high_risk FROM ({NEW_HIGH_RISK})"

HIGH_RISK_ALERTS = f"""
WITH RECURSIVE {RISK_MASTER_CTE}
SELECT TIMESTAMPTZ '2025-04-01 00:00:00+00' AS alert_time, node_id AS seller_node_id, seller_name, risk_score,
       risk_level, city, platform, wcc_entity, louvain_community, 'NEW_HIGH_RISK' AS alert_type
FROM master ANTI JOIN fraud_alert_log logged ON logged.seller_node_id = node_id WHERE raw > 60"""

ALERT_DIGEST = f"""
SELECT count(*) AS alert_count, 'FRAUD ALERT: High-Risk Sellers Summary' AS subject, {DIGEST_MESSAGE} AS message
FROM fraud_alert_log WHERE alert_time >= TIMESTAMPTZ '2025-03-31 23:40:00+00'"""

RECENT_ALERTS = """
SELECT row_number() OVER (
           ORDER BY alert_time DESC, seller_node_id, seller_name, risk_score, risk_level, city, platform,
                    wcc_entity, louvain_community, alert_type
       ) AS alert_rank, *
FROM fraud_alert_log QUALIFY alert_rank <= 50"""

ALERT_FOLLOW_UP = f"""
WITH {RISK_CTE},
alerted AS (
    SELECT seller_node_id, count(*) AS alert_count, min(alert_time) AS first_alert_time
    FROM fraud_alert_log WHERE seller_node_id IS NOT NULL GROUP BY seller_node_id)
SELECT alerted.*, risk_score, risk_level, count(ordered_at) AS orders_since,
       coalesce(sum(order_value), 0) AS value_since
FROM alerted
LEFT JOIN risk ON node_id = seller_node_id
LEFT JOIN seller_orders ON source_node_id = seller_node_id AND ordered_at > first_alert_time
GROUP BY ALL"""
