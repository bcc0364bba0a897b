WITH finished AS (
    SELECT craftsman_id, order_completion_date - order_created_date AS duration
    FROM f_order
    WHERE order_status = 'done' AND duration >= 0
)
SELECT order_id, craftsman_id, customer_id, order_status,
    (DATE '2025-01-01' - order_created_date)::INTEGER AS age_days, usual_days
FROM (
    SELECT *, coalesce(own_days, (SELECT median(duration) FROM finished)) AS usual_days
    FROM f_order
    LEFT JOIN (
        SELECT craftsman_id, median(duration) AS own_days
        FROM finished GROUP BY craftsman_id HAVING count(*) >= 5
    ) USING (craftsman_id)
)
WHERE order_completion_date IS NULL AND order_status <> 'done' AND age_days > 2 * usual_days
