-- What each staged record says about its customer, its craftsman and its product.
WITH staged AS (${consolidate_sources})
SELECT 'customer' AS entity, customer_id AS id, customer_name AS key_name,
    customer_email AS key_detail, customer_address AS one, customer_birthday::VARCHAR AS other
FROM staged
UNION ALL
SELECT 'craftsman', craftsman_id, craftsman_name, craftsman_email, craftsman_address,
    craftsman_birthday::VARCHAR
FROM staged
UNION ALL
SELECT 'product', product_id, product_name, product_description, product_type,
    product_price::VARCHAR
FROM staged
