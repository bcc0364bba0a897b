SELECT customer_id, craftsman_id, count(*) AS orders
FROM f_order
WHERE customer_id IS NOT NULL AND craftsman_id IS NOT NULL
GROUP BY ALL
