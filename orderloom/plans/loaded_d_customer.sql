-- The merged dimension, with the new ids moved past those that orders already refer to.
WITH largest AS (
    SELECT (SELECT max(customer_id) FROM d_customer) AS stored,
        (SELECT max(customer_id) FROM f_order) AS referred
)
SELECT * EXCLUDE (old_customer_id, action) REPLACE (
    customer_id + CASE WHEN action = 'insert' THEN (
        SELECT coalesce(greatest(stored, referred), 0) - coalesce(stored, 0) FROM largest
    ) ELSE 0 END AS customer_id
)
FROM (${merge_customer_dim})
