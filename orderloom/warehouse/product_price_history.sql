WITH daily AS (
    SELECT product_id, order_created_date AS valid_from, min(product_price) AS product_price
    FROM (FROM src1_wide UNION ALL BY NAME FROM src3_orders)
    WHERE product_id IS NOT NULL AND order_created_date IS NOT NULL AND product_price IS NOT NULL
    GROUP BY ALL
), changes AS (
    FROM daily
    QUALIFY product_price IS DISTINCT FROM
        lag(product_price) OVER (PARTITION BY product_id ORDER BY valid_from)
)
SELECT product_id, row_number() OVER in_time AS version, product_price, valid_from,
    lead(valid_from) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW in_time AS (PARTITION BY product_id ORDER BY valid_from)
