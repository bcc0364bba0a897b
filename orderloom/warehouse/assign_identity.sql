SELECT
    (SELECT coalesce(max(customer_id), 0) FROM d_customer)
        + row_number() OVER (ORDER BY customer_name, customer_email) AS customer_id,
    customer_name, customer_email
FROM (
    SELECT customer_name, customer_email FROM src1_wide
    UNION SELECT customer_name, customer_email FROM src2_orders_customers
    UNION SELECT customer_name, customer_email FROM src3_customers
    UNION SELECT customer_name, customer_email FROM ext_customers
    EXCEPT SELECT customer_name, customer_email FROM d_customer
)
WHERE customer_name IS NOT NULL AND customer_email IS NOT NULL
