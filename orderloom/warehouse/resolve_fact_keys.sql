SELECT DISTINCT *, craftsman_id IS NOT NULL AND product_id IS NOT NULL
    AND customer_id IS NOT NULL AS resolved
FROM (
    SELECT COLUMNS('^order_'),
        (
            SELECT min(d.craftsman_id) FROM d_craftsman d
            WHERE d.craftsman_name = r.craftsman_name AND d.craftsman_email = r.craftsman_email
        ) AS craftsman_id,
        (
            SELECT min(d.product_id) FROM d_product d
            WHERE d.product_name = r.product_name AND d.product_description = r.product_description
        ) AS product_id,
        (
            SELECT min(d.customer_id) FROM d_customer d
            WHERE d.customer_name = r.customer_name AND d.customer_email = r.customer_email
        ) AS customer_id
    FROM (${consolidate_sources}) r
)
