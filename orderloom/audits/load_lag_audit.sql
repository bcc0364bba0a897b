SELECT load_date, count(*) AS q_orders, count(DISTINCT load_dttm) AS batches,
    count(*) FILTER (order_status = 'done' AND lag_days > 1) AS late_orders,
    avg(lag_days) AS mean_lag_days, max(lag_days)::INTEGER AS max_lag_days
FROM (
    SELECT *, load_dttm::DATE AS load_date,
        load_dttm::DATE - greatest(order_created_date, order_completion_date) AS lag_days
    FROM f_order
)
GROUP BY load_date
