WITH explained AS (
    SELECT strftime(order_created_date, '%Y-%m') AS report_period, product_price,
        CASE
            WHEN c.customer_id IS NULL THEN 'customer'
            WHEN p.product_id IS NULL THEN 'product'
            WHEN f.customer_id NOT IN (SELECT customer_id FROM (${rank_craftsmen})) THEN 'craftsman'
        END AS lacking
    FROM f_order f
    LEFT JOIN d_customer c ON c.customer_id = f.customer_id
    LEFT JOIN d_product p ON p.product_id = f.product_id
), mart AS (
    SELECT report_period AS mart_period, sum(q_orders) AS orders, sum(sum_paid) AS amount
    FROM (${customer_monthly_report})
    GROUP BY ALL
)
SELECT report_period, count(*) AS fact_orders, coalesce(min(orders), 0)::BIGINT AS mart_orders,
    count(*) FILTER (lacking = 'customer') AS no_customer,
    count(*) FILTER (lacking = 'product') AS no_product,
    count(*) FILTER (lacking = 'craftsman') AS no_craftsman,
    coalesce(sum(product_price), 0)::DECIMAL(25, 2) AS fact_amount,
    coalesce(min(amount), 0)::DECIMAL(25, 2) AS mart_amount
FROM explained LEFT JOIN mart ON mart_period IS NOT DISTINCT FROM report_period
GROUP BY report_period
