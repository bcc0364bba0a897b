SELECT metrics.* EXCLUDE (customers_load_dttm), product_type AS top_product_category,
    craftsman_id AS top_craftsman_id, customers_load_dttm
FROM (${customer_order_metrics}) metrics
JOIN (${rank_categories}) USING (customer_id)
JOIN (${rank_craftsmen}) USING (customer_id)
