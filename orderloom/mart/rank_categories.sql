SELECT customer_id, rank() OVER (PARTITION BY customer_id ORDER BY q_products DESC) AS top_product,
    product_type, q_products
FROM (
    SELECT customer_id, product_type, count(product_type) AS q_products
    FROM (${priced_orders}) SEMI JOIN d_customer USING (customer_id)
    GROUP BY ALL
)
