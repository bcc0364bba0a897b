SELECT order_id, min(order_created_date) AS order_created_date,
    max(order_completion_date) AS order_completion_date,
    arg_max(status, list_position(['created', 'in progress', 'delivery', 'done'], status))
        AS order_status,
    count(*) AS messages
FROM (SELECT *, lower(trim(order_status, ' ')) AS status FROM (${append_order_feeds}))
WHERE source_table <> 'ext_products_orders' AND order_id IS NOT NULL
GROUP BY order_id
