SELECT product_id, q_orders, revenue, row_number() OVER best_first AS position,
    (sum(revenue) OVER best_first)::DOUBLE / (sum(revenue) OVER ())::DOUBLE AS cumulative_share,
    CASE
        WHEN sum(revenue) OVER best_first - revenue < 0.80 * sum(revenue) OVER () THEN 'A'
        WHEN sum(revenue) OVER best_first - revenue < 0.95 * sum(revenue) OVER () THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM (
    SELECT product_id, count(*) AS q_orders, sum(product_price)::DECIMAL(25, 2) AS revenue
    FROM (${priced_orders})
    WHERE product_price > 0
    GROUP BY product_id
)
WINDOW best_first AS (ORDER BY revenue DESC, product_id)
