-- The orders of known products, with what the reports derive from them.
SELECT f_order.* EXCLUDE (load_dttm), product_type, product_price,
    strftime(order_created_date, '%Y-%m') AS report_period,
    order_completion_date - order_created_date AS duration
FROM f_order JOIN d_product USING (product_id)
