WITH keyed (dimension, id, key_name, key_detail) AS (
    SELECT 'd_customer', customer_id, customer_name, customer_email FROM d_customer
    UNION ALL SELECT 'd_craftsman', craftsman_id, craftsman_name, craftsman_email FROM d_craftsman
    UNION ALL SELECT 'd_product', product_id, product_name, product_description FROM d_product
), referred AS (
    SELECT 'd_' || replace(id_column, '_id', '') AS dimension, id, count(*) AS orders
    FROM f_order UNPIVOT (id FOR id_column IN (customer_id, craftsman_id, product_id))
    GROUP BY ALL
)
SELECT dimension, id AS duplicate_id,
    min(id) OVER (PARTITION BY dimension, key_name, key_detail) AS surviving_id,
    coalesce(orders, 0) AS q_orders
FROM keyed LEFT JOIN referred USING (dimension, id)
WHERE key_name IS NOT NULL AND key_detail IS NOT NULL
QUALIFY id > surviving_id
