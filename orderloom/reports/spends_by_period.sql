-- The sorted amounts whose quantiles approx_spend_quantiles estimates.
SELECT coalesce(report_period, 'all') AS period, list(spend ORDER BY spend) AS spends
FROM (
    SELECT report_period, customer_id, sum(product_price) AS spend
    FROM (${priced_orders}) SEMI JOIN d_customer USING (customer_id)
    WHERE report_period IS NOT NULL AND product_price IS NOT NULL
    GROUP BY ALL
)
GROUP BY ROLLUP (report_period)
