WITH cells AS (${source_cells}),
intended_keys (table_name, column_name) AS (
    VALUES
        ('src1_wide', 'order_id'),
        ('src2_masters_products', 'product_id'),
        ('src2_orders_customers', 'order_id'),
        ('src3_orders', 'order_id'),
        ('src3_craftsmen', 'craftsman_id'),
        ('src3_customers', 'customer_id'),
        ('ext_products_orders', 'order_id'),
        ('ext_customers', 'customer_id')
)
SELECT table_name, 'not_null' AS rule, column_name, NULL::BIGINT AS key_value, count(*) AS row_count
FROM cells
WHERE ends_with(column_name, '_id') AND cell IS NULL
GROUP BY ALL
UNION ALL
SELECT table_name, 'primary_key', column_name, try_cast(cell AS BIGINT), count(*)
FROM cells SEMI JOIN intended_keys USING (table_name, column_name)
WHERE cell IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
