WITH daily AS (
    SELECT customer_id, order_created_date AS valid_from, min(customer_address) AS customer_address
    FROM (FROM src1_wide UNION ALL BY NAME FROM src2_orders_customers)
    WHERE customer_id IS NOT NULL AND order_created_date IS NOT NULL
        AND customer_address IS NOT NULL
    GROUP BY ALL
), moves AS (
    FROM daily
    QUALIFY customer_address IS DISTINCT FROM
        lag(customer_address) OVER (PARTITION BY customer_id ORDER BY valid_from)
)
SELECT customer_id, row_number() OVER in_time AS version, customer_address, valid_from,
    lead(valid_from) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM moves
WINDOW in_time AS (PARTITION BY customer_id ORDER BY valid_from)
