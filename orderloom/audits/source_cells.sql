-- Every value of every source table as text, nulls included.
SELECT 'src1_wide' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM src1_wide)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'src2_masters_products' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM src2_masters_products)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'src2_orders_customers' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM src2_orders_customers)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'src3_orders' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM src3_orders)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'src3_craftsmen' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM src3_craftsmen)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'src3_customers' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM src3_customers)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'ext_products_orders' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM ext_products_orders)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'ext_customers' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM ext_customers)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
