WITH accepted_orders AS (
    SELECT * EXCLUDE (resolved), TIMESTAMP '2025-01-15 03:00:00' AS load_dttm
    FROM (${resolve_fact_keys})
    WHERE resolved AND order_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY order_id) = 1
)
SELECT *, 'keep' AS action FROM f_order ANTI JOIN accepted_orders USING (order_id)
UNION ALL
SELECT f.* REPLACE (
    a.order_status AS order_status,
    a.order_completion_date AS order_completion_date,
    a.load_dttm AS load_dttm
), 'update'
FROM f_order f JOIN accepted_orders a ON a.order_id = f.order_id
UNION ALL
SELECT *, 'insert' FROM accepted_orders ANTI JOIN f_order USING (order_id)
