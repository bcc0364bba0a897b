WITH reported AS (
    SELECT source_table, order_id, struct_pack(*COLUMNS(* EXCLUDE (source_table))) AS version
    FROM (${append_order_feeds})
    WHERE source_table <> 'ext_products_orders' AND order_id IS NOT NULL
), loaded AS (
    SELECT order_id, order_status, struct_pack(*COLUMNS(* EXCLUDE (load_dttm))) AS in_fact
    FROM f_order
)
SELECT order_id, count(DISTINCT source_table) AS feeds, count(DISTINCT version) AS versions,
    CASE
        WHEN count(in_fact) = 0 THEN 'missing'
        WHEN NOT bool_or(version IS NOT DISTINCT FROM in_fact) THEN 'different'
        WHEN versions = 1 THEN 'same'
        ELSE 'mixed'
    END AS outcome,
    min(order_status) AS warehouse_status
FROM reported LEFT JOIN loaded USING (order_id)
GROUP BY order_id
