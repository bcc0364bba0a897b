WITH active AS (
    SELECT customer_id, date_trunc('month', order_created_date)::DATE AS month,
        count(*) AS orders, sum(product_price) AS amount
    FROM (${priced_orders}) SEMI JOIN d_customer USING (customer_id)
    WHERE order_created_date IS NOT NULL
    GROUP BY ALL
), gapless AS (
    SELECT customer_id, month, coalesce(orders, 0) AS q_orders, coalesce(amount, 0) AS amount
    FROM (
        SELECT customer_id,
            unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
        FROM active
        GROUP BY customer_id
    )
    LEFT JOIN active USING (customer_id, month)
)
SELECT customer_id, strftime(month, '%Y-%m') AS report_period, q_orders,
    amount::DECIMAL(25, 2) AS spend,
    (amount - lag(amount) OVER in_time)::DECIMAL(25, 2) AS spend_change,
    (sum(amount) OVER (in_time ROWS 2 PRECEDING))::DECIMAL(25, 2) AS spend_3_months,
    (sum(amount) OVER in_time)::DECIMAL(25, 2) AS spend_to_date
FROM gapless
WINDOW in_time AS (PARTITION BY customer_id ORDER BY month)
