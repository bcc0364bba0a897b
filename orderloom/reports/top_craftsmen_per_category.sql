SELECT report_period, product_type, craftsman_id, craftsman_name,
    rank() OVER (market ORDER BY sum_paid DESC) AS sales_rank, q_orders, sum_paid,
    sum_paid::DOUBLE / (sum(sum_paid) OVER market)::DOUBLE AS share
FROM (
    SELECT report_period, product_type, craftsman_id, craftsman_name, count(*) AS q_orders,
        sum(product_price)::DECIMAL(25, 2) AS sum_paid
    FROM (${priced_orders}) JOIN d_craftsman USING (craftsman_id)
    WHERE report_period IS NOT NULL AND product_type IS NOT NULL AND product_price > 0
    GROUP BY ALL
)
WINDOW market AS (PARTITION BY report_period, product_type)
QUALIFY sales_rank <= 10
