SELECT order_created_date - days_back::INTEGER AS window_start, product_type, count(*) AS q_orders,
    sum(product_price)::DECIMAL(25, 2) AS sum_paid, (sum_paid * 0.1)::DECIMAL(27, 3) AS sum_got
FROM (SELECT *, unnest(range(7)) AS days_back FROM (${priced_orders}))
WHERE order_created_date IS NOT NULL
GROUP BY window_start, product_type
