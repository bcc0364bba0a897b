SELECT *, count(*) OVER (PARTITION BY customer_id, report_period, kind) AS winners
FROM (
    SELECT *, count(*) AS q_orders
    FROM (
        SELECT customer_id, report_period, 'category' AS kind, product_type AS favourite
        FROM (${priced_orders}) WHERE product_type IS NOT NULL
        UNION ALL
        SELECT customer_id, strftime(order_created_date, '%Y-%m'), 'craftsman',
            craftsman_id::VARCHAR
        FROM f_order SEMI JOIN d_craftsman USING (craftsman_id)
    ) SEMI JOIN d_customer USING (customer_id)
    GROUP BY customer_id, report_period, kind, favourite
    QUALIFY count(*) = max(count(*)) OVER (PARTITION BY customer_id, report_period, kind)
)
