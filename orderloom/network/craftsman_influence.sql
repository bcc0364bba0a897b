WITH RECURSIVE arcs AS (
    SELECT *, orders / sum(orders) OVER (PARTITION BY is_craftsman, node) AS share
    FROM (
        SELECT true AS is_craftsman, craftsman_id AS node, customer_id AS neighbour, orders
        FROM (${dealings})
        UNION ALL SELECT false, customer_id, craftsman_id, orders FROM (${dealings})
    )
), nodes AS (
    SELECT is_craftsman, node, count(*) AS neighbours, 1 / count(*) OVER () AS even_share
    FROM arcs
    GROUP BY is_craftsman, node
), scores (step, is_craftsman, node, even_share, score) AS (
    SELECT 0, is_craftsman, node, even_share, even_share FROM nodes
    UNION ALL
    SELECT step + 1, NOT is_craftsman, neighbour, even_share,
        0.15 * even_share + 0.85 * sum(score * share)
    FROM scores JOIN arcs USING (is_craftsman, node)
    WHERE step < 20
    GROUP BY step, is_craftsman, neighbour, even_share
)
SELECT node AS craftsman_id, neighbours AS q_customers, score AS influence
FROM scores JOIN nodes USING (is_craftsman, node)
WHERE step = 20 AND is_craftsman
