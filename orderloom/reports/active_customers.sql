-- The exact counts that approx_active_customers estimates.
WITH buyers AS (
    SELECT product_type, report_period, customer_id, count(*) AS orders,
        year(order_created_date) * 12 + month(order_created_date) AS month_number
    FROM (${priced_orders})
    WHERE report_period IS NOT NULL AND customer_id IS NOT NULL
    GROUP BY ALL
), months AS (
    SELECT product_type, report_period, month_number, sum(orders)::BIGINT AS q_orders,
        count(*) AS customers_month
    FROM buyers
    GROUP BY ALL
)
SELECT * EXCLUDE (month_number), (
    SELECT count(DISTINCT customer_id) FROM buyers
    WHERE buyers.product_type IS NOT DISTINCT FROM months.product_type
        AND months.month_number - buyers.month_number BETWEEN 0 AND 11
) AS customers_12_months
FROM months
