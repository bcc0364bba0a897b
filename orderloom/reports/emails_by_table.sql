-- The sets whose sizes and intersections approx_customer_overlap estimates.
SELECT table_name, list(DISTINCT lower(trim(customer_email, ' '))) AS emails
FROM (
    SELECT 'd_customer' AS table_name, customer_email FROM d_customer
    UNION ALL SELECT 'ext_customers', customer_email FROM ext_customers
    UNION ALL SELECT 'src1_wide', customer_email FROM src1_wide
    UNION ALL SELECT 'src2_orders_customers', customer_email FROM src2_orders_customers
    UNION ALL SELECT 'src3_customers', customer_email FROM src3_customers
)
WHERE contains(customer_email, '@')
GROUP BY table_name
