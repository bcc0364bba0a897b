SELECT product_type, coalesce(report_period, 'all') AS report_period, count(*) AS q_orders,
    quantile_cont(duration, 0.5) AS p50_days,
    quantile_cont(duration, 0.9) AS p90_days,
    quantile_cont(duration, 0.99) AS p99_days
FROM (${priced_orders}) timed
WHERE duration IS NOT NULL
GROUP BY product_type, ROLLUP (timed.report_period)
