WITH spans AS (
    SELECT product_type, order_created_date AS began, order_completion_date AS ended,
        count(*) AS orders, sum(product_price) AS amount
    FROM (${priced_orders})
    WHERE order_created_date IS NOT NULL
        AND (duration < 0) IS NOT TRUE
        AND (order_status = 'done' AND order_completion_date IS NULL) IS NOT TRUE
    GROUP BY ALL
), by_day AS (
    SELECT *, began <= day AND (ended IS NULL OR ended > day) AS is_open
    FROM (
        SELECT *, unnest(range(DATE '2022-01-01', DATE '2025-01-01', INTERVAL 1 DAY))::DATE AS day
        FROM spans
    )
)
SELECT day, product_type,
    sum(if(began = day, orders, 0))::BIGINT AS opened,
    sum(if(ended = day, orders, 0))::BIGINT AS completed,
    sum(if(is_open, orders, 0))::BIGINT AS open_orders,
    coalesce(sum(amount) FILTER (is_open), 0)::DECIMAL(25, 2) AS open_amount
FROM by_day
GROUP BY ALL
