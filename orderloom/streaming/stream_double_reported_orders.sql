SELECT DISTINCT order_id,
    one.order_status AS status_1, one.product_price AS price_1,
    three.order_status AS status_3, three.product_price AS price_3,
    status_1 IS NOT DISTINCT FROM status_3 AND price_1 IS NOT DISTINCT FROM price_3 AS agree
FROM src1_wide one JOIN src3_orders three USING (order_id)
