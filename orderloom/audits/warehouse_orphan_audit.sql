SELECT dimension, missing_id, count(*) AS q_orders,
    min(order_created_date) AS first_order_date, max(order_created_date) AS last_order_date
FROM (
    SELECT 'd_customer' AS dimension, customer_id AS missing_id, order_created_date
    FROM f_order ANTI JOIN d_customer USING (customer_id)
    UNION ALL
    SELECT 'd_product', product_id, order_created_date
    FROM f_order ANTI JOIN d_product USING (product_id)
    UNION ALL
    SELECT 'd_craftsman', craftsman_id, order_created_date
    FROM f_order ANTI JOIN d_craftsman USING (craftsman_id)
)
GROUP BY ALL
