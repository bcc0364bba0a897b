SELECT customer_id, top_product_category, top_craftsman_id
FROM (
    SELECT customer_id, min(craftsman_id) AS top_craftsman_id
    FROM (${rank_craftsmen}) WHERE top_craftsman = 1 GROUP BY ALL
)
LEFT JOIN (
    SELECT customer_id, min(product_type) AS top_product_category
    FROM (${rank_categories}) WHERE top_product = 1 GROUP BY ALL
) USING (customer_id)
