SELECT source_table, missing_from, order_id, craftsman_id, product_id, customer_id,
    count(*) AS lost_rows
FROM (
    SELECT 'src2_orders_customers' AS source_table, 'src2_masters_products' AS missing_from, *
    FROM src2_orders_customers ANTI JOIN src2_masters_products USING (product_id, craftsman_id)
    UNION ALL BY NAME
    SELECT 'src3_orders' AS source_table, 'src3_craftsmen' AS missing_from, *
    FROM src3_orders ANTI JOIN src3_craftsmen USING (craftsman_id)
    UNION ALL BY NAME
    SELECT 'src3_orders' AS source_table, 'src3_customers' AS missing_from, *
    FROM src3_orders ANTI JOIN src3_customers USING (customer_id)
    UNION ALL BY NAME
    SELECT 'ext_products_orders' AS source_table, 'ext_customers' AS missing_from, *
    FROM ext_products_orders ANTI JOIN ext_customers USING (customer_id)
)
GROUP BY ALL
