"""DuckDB SQL reference implementations of the identity queries."""

from ringwatch.queries.shared_sql import (
    BANK_PAIRS_CTE,
    ENTITIES_CTE,
    VALID_ORDERS_CTE,
    RISK_CTE,
    normalize_identifier_sql,
    normalize_label_sql,
    entities,
    build_risk_score_sql,
)

SHARED_BANK_EDGES = f"WITH {BANK_PAIRS_CTE} FROM bank_pairs"

SELLER_ENTITIES = f"WITH RECURSIVE {ENTITIES_CTE} SELECT node_id, wcc_entity AS component FROM entities"

_ACCOUNT_AND_TAX_IDENTIFIERS = f"""
SELECT node_id, 'account ' || {normalize_identifier_sql("bank_account")} FROM sellers
UNION SELECT node_id, 'tax ' || {normalize_identifier_sql("gst_number")} FROM sellers"""

MULTI_KEY_ENTITIES = f"""
WITH RECURSIVE {entities(_ACCOUNT_AND_TAX_IDENTIFIERS)}
SELECT node_id, wcc_entity AS entity_id, accounts AS entity_size FROM entities"""

MULTI_TAX_ACCOUNTS = f"""
SELECT {normalize_identifier_sql("bank_account")} AS account, count(DISTINCT node_id) AS seller_count,
       count(DISTINCT {normalize_identifier_sql("gst_number")}) AS tax_number_count,
       min(loaded_at) AS first_seen, max(loaded_at) AS last_seen
FROM sellers WHERE account IS NOT NULL GROUP BY account HAVING seller_count > 1 AND tax_number_count > 1"""

ACCOUNT_SWITCHES = f"""
WITH held AS (SELECT DISTINCT node_id, loaded_at, {normalize_identifier_sql("bank_account")} AS account FROM sellers)
SELECT node_id, loaded_at AS switched_at, lag(account) OVER (PARTITION BY node_id ORDER BY loaded_at) AS old_account,
       account AS new_account,
       nullif(first(node_id) OVER (PARTITION BY account ORDER BY loaded_at, node_id), node_id) AS first_holder
FROM held WHERE account IS NOT NULL QUALIFY old_account <> account"""

HOPS_TO_FLAGGED_SELLER = f"""
WITH RECURSIVE {RISK_CTE}, {ENTITIES_CTE},
walks(node_id, origin, hops) AS (
    SELECT node_id, node_id, 0::BIGINT FROM risk WHERE fraud_flag = 1
    UNION
    SELECT other, origin, hops + 1
    FROM walks JOIN neighbours USING (node_id) JOIN entities USING (node_id) WHERE hops + 1 < accounts)
SELECT node_id, min(walks.hops) AS hops, first(origin ORDER BY walks.hops, origin) AS nearest_flagged_id
FROM risk LEFT JOIN walks USING (node_id) GROUP BY node_id"""

DUPLICATE_IDENTITY_GROUPS = f"""
WITH RECURSIVE {RISK_CTE}, {ENTITIES_CTE},
members AS (
    SELECT *, row_number() OVER (PARTITION BY wcc_entity ORDER BY risk_score DESC NULLS LAST, node_id) AS place
    FROM risk JOIN entities USING (node_id) WHERE accounts > 1)
SELECT wcc_entity, accounts, coalesce(sum(fraud_flag), 0)::BIGINT AS fraud_count, avg(return_rate) AS avg_return,
       coalesce(string_agg(seller_name, ' | ' ORDER BY place) FILTER (place <= 3), '') AS names
FROM members GROUP BY wcc_entity, accounts"""

SHARED_BANK_RESCORING = f"""
WITH RECURSIVE {RISK_CTE}, {ENTITIES_CTE},
flagged AS {build_risk_score_sql("(SELECT node_id, return_rate, 1 AS fraud_flag FROM risk)")}
SELECT node_id, wcc_entity, accounts, risk.risk_score AS old_score, risk.risk_level AS old_level,
       flagged.risk_score AS new_score, flagged.risk_level AS new_level
FROM risk JOIN entities USING (node_id) JOIN flagged USING (node_id)
WHERE accounts > 1 AND risk.fraud_flag IS DISTINCT FROM 1"""

CROSS_PLATFORM_ENTITIES = f"""
WITH RECURSIVE {RISK_CTE}, {ENTITIES_CTE},
members AS (SELECT *, {normalize_label_sql("platform")} AS cleaned FROM risk JOIN entities USING (node_id))
SELECT wcc_entity, accounts, count(*) FILTER (fraud_flag = 1) AS flagged_accounts,
       count(DISTINCT cleaned) AS platform_count, string_agg(DISTINCT cleaned, ',' ORDER BY cleaned) AS platforms
FROM members GROUP BY wcc_entity, accounts HAVING platform_count > 1"""

ALERT_EVASION = f"""
WITH RECURSIVE {ENTITIES_CTE},
first_alerts AS (
    SELECT wcc_entity, first(node_id ORDER BY alert_time, node_id) AS alerted_node_id,
           min(alert_time) AS first_alert_time
    FROM entities JOIN (SELECT seller_node_id AS node_id, alert_time FROM fraud_alert_log) USING (node_id)
    GROUP BY wcc_entity)
SELECT node_id, wcc_entity, accounts, min(loaded_at) AS first_loaded_at, alerted_node_id, first_alert_time
FROM sellers JOIN entities USING (node_id) JOIN first_alerts USING (wcc_entity)
WHERE NOT EXISTS (FROM fraud_alert_log WHERE seller_node_id = node_id)
GROUP BY ALL HAVING first_loaded_at > first_alert_time"""

RING_ORDER_EXPOSURE = f"""
WITH RECURSIVE {ENTITIES_CTE}
SELECT wcc_entity, accounts, count(source_node_id) AS order_count,
       count(*) FILTER (return_claimed = 1) AS returned_orders,
       coalesce(sum(order_value), 0) AS total_order_value,
       coalesce(sum(order_value) FILTER (return_claimed = 1), 0) AS returned_value,
       count(DISTINCT target_node_id) AS warehouse_count
FROM entities LEFT JOIN seller_orders ON source_node_id = node_id WHERE accounts > 1 GROUP BY wcc_entity, accounts"""

RING_SHARED_WAREHOUSES = f"""
WITH RECURSIVE {ENTITIES_CTE}, {VALID_ORDERS_CTE}
SELECT wcc_entity, target_node_id AS warehouse_node_id, count(DISTINCT node_id) AS seller_count,
       count(*) AS order_count,
       count(*) / sum(count(*)) OVER (PARTITION BY wcc_entity) AS ring_share,
       count(*) / sum(count(*)) OVER (PARTITION BY target_node_id) AS warehouse_share
FROM entities JOIN known_orders ON source_node_id = node_id
GROUP BY wcc_entity, target_node_id QUALIFY seller_count > 1"""
