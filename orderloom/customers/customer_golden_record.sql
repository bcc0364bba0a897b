SELECT lower(trim(customer_email, ' ')) AS email_key,
    first(customer_name ORDER BY order_created_date DESC NULLS LAST, customer_name)
        FILTER (customer_name IS NOT NULL) AS customer_name,
    first(customer_address ORDER BY order_created_date DESC NULLS LAST, customer_address)
        FILTER (customer_address IS NOT NULL) AS customer_address,
    first(customer_birthday ORDER BY order_created_date DESC NULLS LAST, customer_birthday)
        FILTER (customer_birthday IS NOT NULL) AS customer_birthday,
    count(DISTINCT customer_id) AS source_ids,
    count(DISTINCT order_id) AS q_orders,
    max(order_created_date) AS last_order_date
FROM (${consolidate_sources})
WHERE contains(customer_email, '@')
GROUP BY email_key
