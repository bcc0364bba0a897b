SELECT customer_id, (DATE '2025-01-01' - max(order_created_date))::INTEGER AS recency_days,
    count(*) AS q_orders, coalesce(sum(product_price), 0)::DECIMAL(25, 2) AS spend
FROM (${priced_orders}) SEMI JOIN d_customer USING (customer_id)
WHERE order_created_date < DATE '2025-01-01'
GROUP BY customer_id
