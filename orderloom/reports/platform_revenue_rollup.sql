SELECT level, period, product_type, count(*) AS q_orders,
    count(DISTINCT customer_id) AS q_customers,
    sum(product_price)::DECIMAL(25, 2) AS sum_paid,
    (sum(product_price) * 0.1)::DECIMAL(27, 3) AS sum_got
FROM (
    SELECT level, customer_id, product_price,
        CASE
            WHEN level LIKE 'month%' THEN report_period
            WHEN level LIKE 'year%' THEN strftime(order_created_date, '%Y')
        END AS period,
        CASE WHEN level LIKE '%type' THEN product_type END AS product_type
    FROM (
        SELECT *, unnest(['month_type', 'month', 'year_type', 'year', 'type', 'total']) AS level
        FROM (${priced_orders})
        WHERE order_created_date IS NOT NULL
    )
)
GROUP BY ALL
