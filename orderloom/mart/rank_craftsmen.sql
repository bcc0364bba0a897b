SELECT customer_id,
    rank() OVER (PARTITION BY customer_id ORDER BY q_craftsman DESC) AS top_craftsman,
    craftsman_id, q_craftsman
FROM (
    SELECT customer_id, craftsman_id, count(*) AS q_craftsman
    FROM f_order SEMI JOIN d_customer USING (customer_id) SEMI JOIN d_craftsman USING (craftsman_id)
    GROUP BY ALL
)
