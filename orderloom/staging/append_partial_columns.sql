SELECT * FROM src1_wide
UNION ALL BY NAME SELECT * FROM src3_orders
UNION ALL BY NAME SELECT * FROM ext_products_orders
