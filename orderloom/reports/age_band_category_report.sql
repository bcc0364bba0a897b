SELECT CASE WHEN years BETWEEN 10 AND 99 THEN years // 10 * 10 END AS age_band, product_type,
    count(*) AS q_orders, count(DISTINCT customer_id) AS q_customers,
    sum(product_price)::DECIMAL(25, 2) AS sum_paid,
    count(*) / sum(count(*)) OVER (PARTITION BY age_band) AS order_share
FROM (
    SELECT *, (
        strftime(order_created_date, '%Y%m%d')::INTEGER
        - strftime(customer_birthday, '%Y%m%d')::INTEGER
    ) // 10000 AS years
    FROM (${priced_orders}) JOIN d_customer USING (customer_id)
)
GROUP BY age_band, product_type
