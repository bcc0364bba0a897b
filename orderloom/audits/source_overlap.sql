WITH delivered AS (
    SELECT 'source1' AS origin, * FROM src1_wide
    UNION ALL BY NAME
    SELECT 'source2' AS origin, *
    FROM src2_orders_customers JOIN src2_masters_products USING (product_id, craftsman_id)
    UNION ALL BY NAME
    SELECT 'source3' AS origin, *
    FROM src3_orders
    JOIN src3_craftsmen USING (craftsman_id)
    JOIN src3_customers USING (customer_id)
    UNION ALL BY NAME
    SELECT 'external' AS origin, * FROM ext_products_orders JOIN ext_customers USING (customer_id)
)
SELECT strftime(order_created_date, '%Y-%m') AS report_period,
    'source1' IN origins AS in_source1, 'source2' IN origins AS in_source2,
    'source3' IN origins AS in_source3, 'external' IN origins AS in_external,
    count(*) AS records, sum(len(origins))::BIGINT AS copies
FROM (SELECT * EXCLUDE (origin), list(origin) AS origins FROM delivered GROUP BY ALL)
GROUP BY ALL
