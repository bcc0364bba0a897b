SELECT *,
    EXISTS (
        FROM d_customer d
        WHERE d.customer_name = r.customer_name AND d.customer_email = r.customer_email
    ) AS known_customer,
    EXISTS (
        FROM d_craftsman d
        WHERE d.craftsman_name = r.craftsman_name AND d.craftsman_email = r.craftsman_email
    ) AS known_craftsman,
    EXISTS (
        FROM d_product d
        WHERE d.product_name = r.product_name AND d.product_description = r.product_description
    ) AS known_product,
    EXISTS (FROM f_order f WHERE f.order_id = r.order_id) AS order_id_taken
FROM (${conform_external_source}) r
