SELECT d_customer.* EXCLUDE (load_dttm), monthly.* EXCLUDE (customer_id),
    top_product_category, top_craftsman_id, load_dttm AS customers_load_dttm
FROM (
    SELECT customer_id,
        sum(product_price)::DECIMAL(25, 2) AS sum_paid,
        (sum(product_price) * 0.1)::DECIMAL(27, 3) AS sum_got,
        count(*) AS q_orders,
        sum(product_price)::DOUBLE / count(product_price) AS av_sum_per_order,
        median(duration) AS median_days_complete_order,
        count(*) AS count_order_created,
        count(*) FILTER (order_status = 'in progress') AS count_order_in_progress,
        count(*) FILTER (order_status = 'delivery') AS count_order_delivery,
        count(*) FILTER (order_status = 'done') AS count_order_done,
        count(*) FILTER (order_status <> 'done') AS count_order_not_done,
        report_period
    FROM (${priced_orders})
    GROUP BY customer_id, report_period
) monthly
JOIN d_customer USING (customer_id)
JOIN (${customer_favourites}) USING (customer_id)
