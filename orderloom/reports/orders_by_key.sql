-- The exact counts among which approx_heavy_keys finds the large ones.
SELECT column_name, id, count(*) AS orders, (SELECT count(*) FROM f_order) AS all_orders
FROM f_order UNPIVOT (id FOR column_name IN (customer_id, product_id, craftsman_id))
GROUP BY column_name, id
