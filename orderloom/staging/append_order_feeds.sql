SELECT source_table, COLUMNS('^order_'), craftsman_id, product_id, customer_id
FROM (
    SELECT 'src1_wide' AS source_table, * FROM src1_wide
    UNION ALL BY NAME SELECT 'src2_orders_customers' AS source_table, * FROM src2_orders_customers
    UNION ALL BY NAME SELECT 'src3_orders' AS source_table, * FROM src3_orders
    UNION ALL BY NAME SELECT 'ext_products_orders' AS source_table, * FROM ext_products_orders
)
