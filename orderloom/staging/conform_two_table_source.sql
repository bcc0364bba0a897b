SELECT DISTINCT
    COLUMNS('^order_'), COLUMNS('^craftsman_'), COLUMNS('^product_'), COLUMNS('^customer_')
FROM src2_orders_customers
JOIN src2_masters_products USING (product_id, craftsman_id)
