-- The merged dimension, with the new ids moved past those that orders already refer to.
WITH largest AS (
    SELECT (SELECT max(product_id) FROM d_product) AS stored,
        (SELECT max(product_id) FROM f_order) AS referred
)
SELECT * EXCLUDE (old_product_id, action) REPLACE (
    product_id + CASE WHEN action = 'insert' THEN (
        SELECT coalesce(greatest(stored, referred), 0) - coalesce(stored, 0) FROM largest
    ) ELSE 0 END AS product_id
)
FROM (${merge_product_dim})
