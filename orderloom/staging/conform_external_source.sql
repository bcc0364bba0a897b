SELECT DISTINCT
    COLUMNS('^order_'), COLUMNS('^craftsman_'), COLUMNS('^product_'), COLUMNS('^customer_')
FROM ext_products_orders
JOIN ext_customers USING (customer_id)
