WITH accepted AS (
    FROM (
        SELECT DISTINCT product_name, product_description, product_type, product_price
        FROM (${consolidate_sources})
        WHERE product_name IS NOT NULL AND product_description IS NOT NULL
    )
    SELECT *, TIMESTAMP '2025-01-15 03:00:00' AS load_dttm
    QUALIFY count(*) OVER (PARTITION BY product_name, product_description) = 1
)
SELECT *, product_id AS old_product_id, 'keep' AS action
FROM d_product ANTI JOIN accepted USING (product_name, product_description)
UNION ALL BY NAME
SELECT accepted.*, product_id, product_id AS old_product_id, 'update' AS action
FROM d_product JOIN accepted USING (product_name, product_description)
UNION ALL BY NAME
SELECT *, 'insert' AS action,
    (SELECT coalesce(max(product_id), 0) FROM d_product)
        + row_number() OVER (ORDER BY product_name, product_description) AS product_id
FROM accepted ANTI JOIN d_product USING (product_name, product_description)
