"""DuckDB SQL reference implementations of the risk queries."""

from ringwatch.queries.shared_sql import (
    BANK_PAIRS_CTE,
    ENTITIES_CTE,
    RISK_MASTER_CTE,
    RISK_CTE,
    latest,
    build_risk_score_sql,
    build_undirected_pagerank_sql,
)

SELLER_RISK_MASTER = f"""
WITH RECURSIVE {RISK_MASTER_CTE}
SELECT node_id, seller_name, platform, city, return_rate, fraud_flag, bank_account,
       pagerank_score, louvain_community, wcc_entity, risk_score, risk_level
FROM master"""

FILTER_RISK_TABLE = f"""
WITH RECURSIVE {RISK_MASTER_CTE}
SELECT seller_name, platform, city, risk_level, risk_score, pagerank_score, louvain_community, wcc_entity,
       return_rate, fraud_flag
FROM master WHERE platform = 'Zentrova' AND risk_level = 'HIGH'"""

FILTER_RISK_LEVELS = f"""
WITH {RISK_CTE}
SELECT node_id, seller_name, platform, city, return_rate, fraud_flag, bank_account, risk_score, risk_level
FROM risk WHERE risk_level IN ('HIGH', 'MEDIUM')"""

FLAGGED_SELLERS = f"""
WITH {RISK_CTE}
SELECT node_id, seller_name, platform, city, bank_account, risk_score, risk_level FROM risk WHERE fraud_flag = 1"""

CENTRALITY_VS_RISK = f"""
WITH RECURSIVE {RISK_MASTER_CTE}
SELECT node_id, seller_name, city, platform, louvain_community, pagerank_score, risk_score, risk_level
FROM master WHERE risk_score IS NOT NULL"""

SELLER_PROFILE = f"""
WITH RECURSIVE {RISK_MASTER_CTE}
SELECT DISTINCT node_id, loaded.seller_name, loaded.platform, loaded.city, loaded.return_rate, loaded.fraud_flag,
       pagerank_score, louvain_community, wcc_entity, risk_score, risk_level
FROM sellers AS loaded JOIN master USING (node_id)"""

SERVE_RISK_TABLE = f"""
WITH RECURSIVE {RISK_MASTER_CTE}
SELECT platform_choice, level_choice,
       row_number() OVER (request ORDER BY risk_score DESC NULLS LAST, node_id) AS display_rank,
       count(*) OVER request AS sellers_shown, node_id, seller_name, platform, city, risk_level, risk_score,
       pagerank_score, louvain_community, wcc_entity, return_rate, fraud_flag
FROM master
JOIN unnest(['All', 'Zentrova', 'Kirabazo', 'Olmishop']) p(platform_choice) ON platform_choice IN ('All', platform)
JOIN unnest(['All', 'HIGH', 'MEDIUM', 'LOW']) l(level_choice) ON level_choice IN ('All', risk_level)
WINDOW request AS (PARTITION BY platform_choice, level_choice)"""

INVESTIGATION_QUEUE = f"""
WITH RECURSIVE {RISK_CTE}, {ENTITIES_CTE},
members AS MATERIALIZED (FROM risk JOIN entities USING (node_id)),
pending AS (
    SELECT *, count(*) OVER entity AS pending_sellers, max(raw) OVER entity > 60 AS is_urgent
    FROM members ANTI JOIN case_outcomes
        ON seller_node_id = node_id AND confirmed_fraud IN (0, 1) AND closed_at >= loaded_at
    WHERE raw > 30
    WINDOW entity AS (PARTITION BY wcc_entity)
    QUALIFY row_number() OVER (entity ORDER BY risk_score DESC, node_id) = 1)
SELECT row_number() OVER (ORDER BY is_urgent DESC, risk_score DESC, wcc_entity) AS queue_rank, wcc_entity,
       if(is_urgent, 'Immediate investigation', 'Enhanced monitoring') AS action, pending_sellers,
       node_id AS lead_node_id, risk_score AS lead_score, accounts,
       (SELECT count(*) FROM case_outcomes JOIN members m ON seller_node_id = m.node_id
        WHERE m.wcc_entity = p.wcc_entity AND confirmed_fraud = 1) AS confirmed_cases,
       (SELECT min(alert_time) FROM fraud_alert_log JOIN members m ON seller_node_id = m.node_id
        WHERE m.wcc_entity = p.wcc_entity) AS first_alert_time,
       (SELECT coalesce(sum(order_value), 0) FROM seller_orders JOIN members m ON source_node_id = m.node_id
        WHERE m.wcc_entity = p.wcc_entity AND return_claimed = 1) AS returned_value
FROM pending p"""

RANKED_SELLERS = f"""
WITH {RISK_CTE}
SELECT row_number() OVER (ORDER BY risk_score DESC NULLS LAST, node_id) AS risk_rank,
       node_id, seller_name, platform, city, risk_score, risk_level
FROM risk"""

TOP_RISK_SELLERS = f"""
WITH {RISK_CTE}
SELECT row_number() OVER (ORDER BY risk_score DESC NULLS LAST, node_id) AS risk_rank,
       node_id, seller_name, platform, city, pagerank_score, risk_score, risk_level
FROM risk QUALIFY risk_rank <= 80"""

_SELLERS_WITH_UNDIRECTED_PAGERANK = (
    f"{latest('sellers')} JOIN (FROM ranks WHERE node_type = 'seller') USING (node_id)"
)
_STANDARD_AND_UNDIRECTED_RISK_CTES = f"{RISK_CTE}, {build_undirected_pagerank_sql()}, undirected AS {build_risk_score_sql(_SELLERS_WITH_UNDIRECTED_PAGERANK, 'pagerank')}"

TOP_PAGERANK_SELLERS = f"""
WITH {_STANDARD_AND_UNDIRECTED_RISK_CTES},
oriented AS (
    SELECT 'NATURAL' AS orientation, * FROM risk
    UNION ALL BY NAME SELECT 'UNDIRECTED' AS orientation, * FROM undirected)
SELECT orientation,
       row_number() OVER (
           PARTITION BY orientation ORDER BY round(pagerank_score, 6) DESC, risk_score DESC NULLS LAST, node_id
       ) AS pagerank_rank,
       node_id, seller_name, platform, city, pagerank_score, risk_level, risk_score
FROM oriented QUALIFY pagerank_rank <= 10"""

SELLER_RISK_UNDIRECTED = f"""
WITH {_STANDARD_AND_UNDIRECTED_RISK_CTES}
SELECT node_id, u.pagerank_score, u.risk_score, u.risk_level, risk.risk_level AS directed_level
FROM undirected u JOIN risk USING (node_id)"""

RISK_KPIS = f"""
WITH {RISK_CTE}, {BANK_PAIRS_CTE}
SELECT count(*) AS total_sellers, count(*) FILTER (risk_level = 'HIGH') AS high_risk,
       count(*) FILTER (risk_level = 'MEDIUM') AS medium_risk, count(*) FILTER (risk_level = 'LOW') AS low_risk,
       coalesce(sum(fraud_flag), 0)::BIGINT AS fraud_count, (SELECT count(*) FROM bank_pairs) AS suspicious_pairs
FROM risk"""

RISK_BY_PLATFORM = f"""
WITH {RISK_CTE} SELECT platform, risk_level, count(*) AS seller_count FROM risk WHERE platform IS NOT NULL GROUP BY ALL"""

RISK_BY_CITY = f"""
WITH {RISK_CTE} SELECT city, risk_level, count(*) AS seller_count FROM risk WHERE city IS NOT NULL GROUP BY ALL"""

RISK_DISTRIBUTION = f"""
WITH {RISK_CTE}
SELECT risk_level, count(*) AS seller_count, count(*) / (SELECT count(*) FROM risk) AS share
FROM risk GROUP BY risk_level"""

_SELLER_VERSIONS_CTE = (
    f"versions AS {build_risk_score_sql('(SELECT DISTINCT * FROM sellers)')}"
)

RISK_LEVEL_CHANGES = f"""
WITH {_SELLER_VERSIONS_CTE}
SELECT node_id, loaded_at AS changed_at, lag(risk_score) OVER history AS old_score,
       lag(risk_level) OVER history AS old_level, risk_score AS new_score, risk_level AS new_level
FROM versions WINDOW history AS (PARTITION BY node_id ORDER BY loaded_at) QUALIFY old_level <> new_level"""

RISK_THRESHOLD_BACKTEST = f"""
WITH {_SELLER_VERSIONS_CTE},
judged AS (
    SELECT confirmed_fraud, raw
    FROM case_outcomes ASOF JOIN versions ON seller_node_id = node_id AND closed_at >= loaded_at)
SELECT threshold,
       count(*) FILTER (confirmed_fraud = 1 AND raw > threshold) AS true_positives,
       count(*) FILTER (confirmed_fraud = 0 AND raw > threshold) AS false_positives,
       count(*) FILTER (confirmed_fraud = 1) - true_positives AS false_negatives,
       count(*) FILTER (confirmed_fraud = 0) - false_positives AS true_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS alert_precision,
       true_positives / nullif(true_positives + false_negatives, 0) AS alert_recall
FROM range(10, 90, 10) AS thresholds(threshold) LEFT JOIN judged ON true GROUP BY threshold"""
