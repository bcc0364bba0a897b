WITH newest AS (
    SELECT COLUMNS('^customer_'), order_created_date AS as_of_date
    FROM src2_orders_customers
    WHERE customer_id IS NOT NULL AND order_created_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY order_created_date DESC, order_id DESC NULLS LAST, customer_name DESC NULLS LAST,
            customer_address DESC NULLS LAST, customer_birthday DESC NULLS LAST,
            customer_email DESC NULLS LAST
    ) = 1
)
SELECT *, customer_id NOT IN (SELECT customer_id FROM d_customer) AS is_new FROM newest
UNION ALL
SELECT COLUMNS('^customer_'), NULL, false FROM d_customer ANTI JOIN newest USING (customer_id)
