-- The merged dimension, with the new ids moved past those that orders already refer to.
WITH largest AS (
    SELECT (SELECT max(craftsman_id) FROM d_craftsman) AS stored,
        (SELECT max(craftsman_id) FROM f_order) AS referred
)
SELECT * EXCLUDE (old_craftsman_id, action) REPLACE (
    craftsman_id + CASE WHEN action = 'insert' THEN (
        SELECT coalesce(greatest(stored, referred), 0) - coalesce(stored, 0) FROM largest
    ) ELSE 0 END AS craftsman_id
)
FROM (${merge_craftsman_dim})
