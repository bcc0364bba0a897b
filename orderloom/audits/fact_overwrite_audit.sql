WITH stages (status, stage) AS (
    VALUES ('created', 1), ('in progress', 2), ('delivery', 3), ('done', 4)
)
SELECT order_id,
    concat_ws(',',
        CASE WHEN n.order_created_date <> o.order_created_date THEN 'other_order' END,
        CASE WHEN coalesce(ns.stage, 0) < os.stage THEN 'moves_back' END,
        CASE WHEN n.order_completion_date IS NULL AND o.order_completion_date IS NOT NULL
            THEN 'loses_completion' END
    ) AS concerns,
    o.order_status AS old_status, n.order_status AS new_status
FROM f_order o
JOIN (
    FROM (${resolve_fact_keys}) WHERE resolved QUALIFY count(*) OVER (PARTITION BY order_id) = 1
) n USING (order_id)
LEFT JOIN stages os ON os.status = lower(trim(o.order_status, ' '))
LEFT JOIN stages ns ON ns.status = lower(trim(n.order_status, ' '))
WHERE concerns <> ''
