SELECT craftsman_id, report_period, craftsman_name, craftsman_email,
    sum(product_price)::DECIMAL(25, 2) AS sum_paid,
    (sum_paid * 0.1)::DECIMAL(27, 3) AS sum_got,
    (sum_paid - sum_got)::DECIMAL(27, 3) AS sum_payout,
    count(*) AS q_orders,
    count(DISTINCT customer_id) AS q_customers,
    median(duration) AS median_days_complete_order,
    count(*) FILTER (order_status = 'done') AS count_order_done,
    count(*) FILTER (order_status <> 'done') AS count_order_not_done,
    first(product_type ORDER BY type_orders DESC, product_type) AS top_product_category
FROM (
    SELECT *,
        count(product_type) OVER (PARTITION BY craftsman_id, report_period, product_type)
            AS type_orders
    FROM (${priced_orders}) SEMI JOIN d_customer USING (customer_id)
)
JOIN d_craftsman USING (craftsman_id)
GROUP BY craftsman_id, report_period, craftsman_name, craftsman_email
