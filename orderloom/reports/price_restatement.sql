WITH observed AS (
    SELECT product_id, order_created_date AS seen_on, min(product_price) AS price_then
    FROM (FROM src1_wide UNION ALL BY NAME FROM src3_orders)
    WHERE product_price IS NOT NULL AND order_created_date IS NOT NULL
    GROUP BY ALL
)
SELECT report_period, product_type, count(*) AS q_orders,
    count(*) FILTER (price_then <> product_price) AS repriced_orders,
    sum(price_then)::DECIMAL(25, 2) AS amount_then,
    sum(product_price)::DECIMAL(25, 2) AS amount_now,
    ((amount_now - amount_then) * 0.1)::DECIMAL(27, 3) AS fee_difference
FROM (
    FROM (${priced_orders}) WHERE product_price IS NOT NULL AND order_created_date IS NOT NULL
) sold
ASOF JOIN observed ON observed.product_id = sold.product_id AND order_created_date >= seen_on
GROUP BY report_period, product_type
