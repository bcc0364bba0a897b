-- The fact merged against the merged dimensions.
WITH d_craftsman AS (${loaded_d_craftsman}),
    d_customer AS (${loaded_d_customer}),
    d_product AS (${loaded_d_product})
FROM (${merge_order_fact})
