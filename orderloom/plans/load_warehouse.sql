SELECT COLUMNS('^order_'), craftsman_email, customer_email, customer_address,
    product_name, product_price, f.load_dttm, action
FROM (${loaded_f_order}) f
LEFT JOIN (${loaded_d_craftsman}) USING (craftsman_id)
LEFT JOIN (${loaded_d_customer}) USING (customer_id)
LEFT JOIN (${loaded_d_product}) USING (product_id)
