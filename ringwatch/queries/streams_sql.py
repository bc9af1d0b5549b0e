"""Expected final output of the streaming jobs, expressed as DuckDB SQL batch queries."""

from ringwatch.queries.identity_sql import SHARED_BANK_EDGES
from ringwatch.queries.risk_sql import RISK_BY_CITY
from ringwatch.queries.shared_sql import (
    DIGEST_MESSAGE,
    ENTITIES_CTE,
    MARCH_START,
    RISK_MASTER_CTE,
    RISK_CTE,
    entities,
    latest,
    build_risk_score_sql,
    build_undirected_pagerank_sql,
)

ORDERS_STREAM = """
SELECT (loaded_at AT TIME ZONE 'UTC')::DATE AS load_date, count(*) AS row_count, sum(order_value) AS total_order_value
FROM seller_orders GROUP BY ALL"""

SELLERS_STREAM = """
SELECT node_id, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at, count(*) AS row_count
FROM sellers GROUP BY node_id"""

STREAM_ORDER_FLOWS = """
SELECT source_node_id, target_node_id, count(*) AS order_count, sum(order_value) AS total_order_value,
       max(ordered_at) AS last_ordered_at
FROM seller_orders GROUP BY ALL"""

STREAM_ORDER_UPSERT = """
SELECT order_id, * EXCLUDE (order_id), count(*) OVER (PARTITION BY order_id) AS copies
FROM seller_orders WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY loaded_at DESC, source_node_id DESC NULLS LAST, target_node_id DESC NULLS LAST,
             order_value DESC NULLS LAST, delivery_delay DESC NULLS LAST, return_claimed DESC NULLS LAST,
             route_deviation DESC NULLS LAST, ordered_at DESC NULLS LAST) = 1"""

STREAM_RETURN_BURSTS = """
SELECT source_node_id, date_trunc('hour', ordered_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       count(DISTINCT order_id) AS order_count, count(DISTINCT order_id) FILTER (return_claimed = 1) AS returned_orders
FROM seller_orders WHERE source_node_id IS NOT NULL AND ordered_at IS NOT NULL
GROUP BY ALL HAVING returned_orders >= 3 AND 2 * returned_orders >= order_count"""

STREAM_HIGH_RISK_EXPOSURE = f"""
WITH {RISK_CTE}
SELECT node_id, count(source_node_id) AS order_count, count(*) FILTER (return_claimed = 1) AS returned_orders,
       coalesce(sum(order_value), 0) AS total_order_value
FROM risk LEFT JOIN seller_orders ON source_node_id = node_id WHERE raw > 60 GROUP BY node_id"""

STREAM_SHARED_BANK_EDGES = SHARED_BANK_EDGES

STREAM_SELLER_ENTITIES = f"WITH RECURSIVE {ENTITIES_CTE} FROM entities"

STREAM_RISK_COUNTS = RISK_BY_CITY

STREAM_HIGH_RISK_ALERTS = f"""
SELECT node_id AS seller_node_id, loaded_at AS triggered_at, seller_name, risk_score, 'NEW_HIGH_RISK' AS alert_type
FROM {build_risk_score_sql("sellers")} ANTI JOIN fraud_alert_log logged ON logged.seller_node_id = node_id
WHERE raw > 60 QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY loaded_at) = 1"""

STREAM_ALERT_DIGESTS = f"""
WITH alerts AS (SELECT epoch_us(alert_time) AS micros FROM fraud_alert_log),
ticks AS (
    SELECT unnest(generate_series(ceil(min(micros) / 6e8)::BIGINT, ceil(max(micros) / 6e8)::BIGINT)) * 600000000 AS tick
    FROM alerts)
SELECT make_timestamp(tick) AT TIME ZONE 'UTC' AS digest_time, count(micros) AS alert_count, {DIGEST_MESSAGE} AS message
FROM ticks LEFT JOIN alerts ON micros BETWEEN tick - 600000000 AND tick GROUP BY tick"""

_SELLERS_WITH_PREVIOUS_SCORES = f"""{latest("sellers")}
    LEFT JOIN (FROM earlier_communities JOIN entities USING (node_id) WHERE node_type = 'seller') USING (node_id)"""

# Omits last_refreshed because it depends on when the job runs.
SELLER_RISK_REALTIME = f"""
WITH RECURSIVE {entities(f"SELECT node_id, bank_account FROM sellers WHERE loaded_at < {MARCH_START}")}
SELECT node_id, seller_name, platform, city, return_rate, fraud_flag, bank_account, pagerank_score,
       community AS louvain_community, wcc_entity, risk_score, risk_level
FROM {build_risk_score_sql(_SELLERS_WITH_PREVIOUS_SCORES, "if(community IS NULL, NULL, 0.15::DOUBLE)")}"""

CONTINUOUS_FRAUD_MONITOR = f"""
WITH RECURSIVE {RISK_MASTER_CTE},
cycles(number, ends_at) AS (
    VALUES (1::BIGINT, TIMESTAMPTZ '2025-02-01 00:00:00+00'), (2, {MARCH_START}), (3, TIMESTAMPTZ 'infinity')),
levels AS (
    SELECT node_id, number, arg_max(risk_level, loaded_at) AS level
    FROM {build_risk_score_sql("sellers")} JOIN cycles ON loaded_at < ends_at GROUP BY node_id, number),
alerted AS (
    SELECT node_id, min(number) AS alert_cycle
    FROM levels ANTI JOIN fraud_alert_log ON seller_node_id = node_id WHERE level = 'HIGH' GROUP BY node_id)
SELECT node_id, louvain_community, wcc_entity, risk_score, risk_level, alert_cycle
FROM master LEFT JOIN alerted USING (node_id)"""

RISK_POLICY_ROLLOUT = f"""
WITH {RISK_CTE}, {build_undirected_pagerank_sql()},
rescored AS (
    SELECT node_id, pagerank, risk_level,
           (45 * return_rate + 5 * pagerank + 50 * fraud_flag)::DECIMAL(38, 8) AS new_raw,
           round(new_raw, 2)::DOUBLE AS score,
           CASE WHEN new_raw > 70 THEN 'HIGH' WHEN new_raw > 25 THEN 'MEDIUM' ELSE 'LOW' END AS level
    FROM risk JOIN ranks USING (node_id) WHERE node_type = 'seller')
SELECT node_id, pagerank AS pagerank_score, score AS batch_score, level AS batch_level, score AS live_score,
       level AS live_level, risk_level AS standard_level
FROM rescored"""
