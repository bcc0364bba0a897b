SELECT order_id, d_customer.* EXCLUDE (load_dttm),
    product_price::DECIMAL(25, 2) AS sum_paid,
    (product_price * 0.1)::DECIMAL(27, 3) AS sum_got,
    1::BIGINT AS q_orders,
    product_price::DOUBLE AS av_sum_per_order,
    duration::DOUBLE AS median_days_complete_order,
    1::BIGINT AS count_order_created,
    if(order_status = 'in progress', 1, 0)::BIGINT AS count_order_in_progress,
    if(order_status = 'delivery', 1, 0)::BIGINT AS count_order_delivery,
    if(order_status = 'done', 1, 0)::BIGINT AS count_order_done,
    if(order_status <> 'done', 1, 0)::BIGINT AS count_order_not_done,
    report_period,
    load_dttm AS customers_load_dttm
FROM (${priced_orders}) JOIN d_customer USING (customer_id)
