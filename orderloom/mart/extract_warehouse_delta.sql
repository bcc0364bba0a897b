WITH mark AS (SELECT TIMESTAMP '2024-12-25 02:00:00'),
newest AS (
    SELECT customer_id, max(f.load_dttm) AS of_order, max(c.load_dttm) AS of_customer,
        max(p.load_dttm) AS of_product, max(m.load_dttm) AS of_craftsman
    FROM f_order f
    JOIN d_customer c USING (customer_id)
    LEFT JOIN d_product p USING (product_id)
    LEFT JOIN d_craftsman m USING (craftsman_id)
    GROUP BY customer_id
)
SELECT newest.customer_id, earlier.customer_id AS exist_customer_id,
    if(earlier.customer_id IS NULL, 'insert', 'update') AS action,
    greatest(of_order, of_customer, of_product, of_craftsman) AS max_load_dttm,
    (of_order > (FROM mark)) IS TRUE AS by_order,
    (of_customer > (FROM mark)) IS TRUE AS by_customer,
    (of_product > (FROM mark)) IS TRUE AS by_product,
    (of_craftsman > (FROM mark)) IS TRUE AS by_craftsman
FROM newest
LEFT JOIN (SELECT DISTINCT customer_id FROM (${report_at_mark})) earlier
    ON earlier.customer_id = newest.customer_id
WHERE max_load_dttm > (FROM mark)
