WITH dated AS (
    SELECT customer_id, order_created_date, product_price,
        date_trunc('month', min(order_created_date) OVER (PARTITION BY customer_id)) AS first_month
    FROM f_order SEMI JOIN d_customer USING (customer_id) LEFT JOIN d_product USING (product_id)
    WHERE order_created_date IS NOT NULL
)
SELECT strftime(first_month, '%Y-%m') AS cohort,
    date_diff('month', first_month, order_created_date)::INTEGER AS months_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
    (coalesce(sum(product_price), 0) * 0.1)::DECIMAL(27, 3) AS sum_got
FROM dated
JOIN (SELECT first_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY ALL)
    USING (first_month)
GROUP BY cohort, months_since, cohort_size
