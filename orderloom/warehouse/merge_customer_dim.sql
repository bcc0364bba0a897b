WITH accepted AS (
    FROM (
        SELECT DISTINCT customer_name, customer_email, customer_address, customer_birthday
        FROM (${consolidate_sources})
        WHERE customer_name IS NOT NULL AND customer_email IS NOT NULL
    )
    SELECT *, TIMESTAMP '2025-01-15 03:00:00' AS load_dttm
    QUALIFY count(*) OVER (PARTITION BY customer_name, customer_email) = 1
)
SELECT *, customer_id AS old_customer_id, 'keep' AS action
FROM d_customer ANTI JOIN accepted USING (customer_name, customer_email)
UNION ALL BY NAME
SELECT accepted.*, customer_id, customer_id AS old_customer_id, 'update' AS action
FROM d_customer JOIN accepted USING (customer_name, customer_email)
UNION ALL BY NAME
SELECT *, 'insert' AS action,
    (SELECT coalesce(max(customer_id), 0) FROM d_customer)
        + row_number() OVER (ORDER BY customer_name, customer_email) AS customer_id
FROM accepted ANTI JOIN d_customer USING (customer_name, customer_email)
