WITH edges AS (SELECT *, count(*) OVER (PARTITION BY craftsman_id) AS audience FROM (${dealings}))
SELECT a.craftsman_id AS craftsman_a, b.craftsman_id AS craftsman_b, count(*) AS shared_customers,
    a.audience AS customers_a, b.audience AS customers_b,
    count(*) / (a.audience + b.audience - count(*)) AS overlap,
    count(*) * (SELECT count(DISTINCT customer_id) FROM edges) / (a.audience * b.audience) AS lift
FROM edges a JOIN edges b ON a.customer_id = b.customer_id AND a.craftsman_id < b.craftsman_id
GROUP BY a.craftsman_id, b.craftsman_id, a.audience, b.audience
HAVING count(*) >= 3
