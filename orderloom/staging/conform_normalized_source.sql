SELECT DISTINCT
    COLUMNS('^order_'), COLUMNS('^craftsman_'), COLUMNS('^product_'), COLUMNS('^customer_')
FROM src3_orders
JOIN src3_craftsmen USING (craftsman_id)
JOIN src3_customers USING (customer_id)
