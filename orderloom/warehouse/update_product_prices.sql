WITH offers AS (
    SELECT product_id, count(*) AS versions,
        min(product_type) AS new_type, min(product_price) AS new_price
    FROM (SELECT DISTINCT product_id, product_type, product_price FROM src2_masters_products)
    GROUP BY product_id
)
SELECT product_id, product_name, product_description,
    if(versions = 1, new_type, product_type) AS product_type,
    if(versions = 1, new_price, product_price) AS product_price,
    if(versions = 1, TIMESTAMP '2025-01-15 03:00:00', load_dttm) AS load_dttm,
    CASE WHEN versions = 1 THEN 'update' WHEN versions > 1 THEN 'conflict' ELSE 'keep' END AS action
FROM d_product LEFT JOIN offers USING (product_id)
