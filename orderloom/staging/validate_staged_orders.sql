SELECT *,
    nullif(concat_ws(',',
        CASE WHEN order_id IS NULL OR craftsman_id IS NULL OR product_id IS NULL
            OR customer_id IS NULL THEN 'missing_id' END,
        CASE WHEN order_created_date IS NULL THEN 'missing_created_date' END,
        CASE WHEN coalesce(order_status, '') NOT IN ('created', 'in progress', 'delivery', 'done')
            THEN 'unknown_status' END,
        CASE WHEN order_completion_date < order_created_date THEN 'completed_before_created' END,
        CASE WHEN order_status = 'done' AND order_completion_date IS NULL
            THEN 'done_without_completion' END,
        CASE WHEN coalesce(product_price, 0) <= 0 THEN 'bad_price' END
    ), '') AS problems,
    problems IS NULL AS is_valid
FROM (${consolidate_sources})
