"""Reference DuckDB SQL for the community reports.

These queries require the ``communities`` view because community detection has no single correct result.
"""

from ringwatch.queries.shared_sql import VALID_ORDERS_CTE, RISK_MASTER_CTE

COMMUNITY_MODULARITY = f"""
WITH {VALID_ORDERS_CTE},
edges AS MATERIALIZED (
    SELECT s.community AS source, w.community AS target
    FROM known_orders
    JOIN communities s ON s.node_type = 'seller' AND s.node_id = source_node_id
    JOIN communities w ON w.node_type = 'warehouse' AND w.node_id = target_node_id),
totals AS (
    SELECT community, count(*) AS node_count,
           (SELECT count(*) FROM edges WHERE source = community AND target = community) AS inner_edges,
           (SELECT count(*) FROM edges WHERE source = community)
           + (SELECT count(*) FROM edges WHERE target = community) AS degree_sum,
           (SELECT greatest(count(*), 1) FROM edges) AS m
    FROM communities GROUP BY community)
SELECT * EXCLUDE (m), inner_edges / m - (degree_sum / (2 * m)) ** 2 AS modularity FROM totals"""

COMMUNITY_RISK = f"""
WITH RECURSIVE {RISK_MASTER_CTE}
SELECT louvain_community, count(*) AS seller_count, avg(risk_score) AS avg_risk,
       count(*) FILTER (raw > 60) AS high_risk,
       row_number() OVER (ORDER BY round(avg_risk, 6) DESC NULLS LAST, louvain_community) AS risk_rank
FROM master GROUP BY louvain_community"""

TOP_COMMUNITIES = f"""
WITH RECURSIVE {RISK_MASTER_CTE},
summary AS (
    SELECT louvain_community, count(*) AS seller_count, coalesce(avg(risk_score), 0) AS avg_risk,
           count(*) FILTER (raw > 60) AS high_risk
    FROM master GROUP BY louvain_community)
SELECT row_number() OVER (ORDER BY round(avg_risk, 6) DESC, louvain_community) AS risk_rank, *
FROM summary QUALIFY risk_rank <= 15"""

COMMUNITY_MEMBERS = f"""
WITH RECURSIVE {RISK_MASTER_CTE}
SELECT louvain_community, row_number() OVER (PARTITION BY louvain_community ORDER BY node_id) AS member_no,
       node_id, seller_name, count(*) OVER (PARTITION BY louvain_community) AS seller_count
FROM master"""

COMMUNITY_TRACKING = """
WITH followed AS (
    SELECT node_id, earlier.community IS NULL AS is_new, earlier.community AS old_community,
           later.community AS new_community
    FROM communities later LEFT JOIN earlier_communities earlier USING (node_type, node_id) WHERE node_type = 'seller'),
origins AS (
    SELECT new_community, old_community AS predecessor FROM followed WHERE NOT is_new
    GROUP BY new_community, old_community
    QUALIFY row_number() OVER (PARTITION BY new_community ORDER BY count(*) DESC, old_community) = 1)
SELECT followed.*, predecessor, NOT is_new AND old_community <> predecessor AS moved
FROM followed LEFT JOIN origins USING (new_community)"""

RING_COMMUNITY_OVERLAP = f"""
WITH RECURSIVE {RISK_MASTER_CTE},
parts AS (
    SELECT wcc_entity, accounts, louvain_community, count(*) AS sellers FROM master WHERE accounts > 1 GROUP BY ALL)
SELECT wcc_entity, accounts, count(*) AS community_count,
       first(louvain_community ORDER BY sellers DESC, louvain_community) AS main_community,
       max(sellers) / accounts AS main_share
FROM parts GROUP BY wcc_entity, accounts"""
