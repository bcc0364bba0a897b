WITH paired AS (
    SELECT n.customer_id, n.report_period, o.customer_id IS NULL AS is_new,
        o.sum_paid AS old_sum_paid, n.sum_paid AS new_sum_paid,
        o.q_orders AS old_q_orders, n.q_orders AS new_q_orders,
        to_json(o) AS old_row, to_json(n) AS new_row
    FROM (${customer_monthly_report}) n
    LEFT JOIN (${report_at_mark}) o
        ON o.customer_id = n.customer_id AND o.report_period IS NOT DISTINCT FROM n.report_period
), compared AS (
    SELECT *, list_sort([
        field FOR field IN json_keys(new_row)
        IF field <> 'av_sum_per_order' AND (old_row ->> field) IS DISTINCT FROM (new_row ->> field)
    ]) AS differing
    FROM paired
)
SELECT customer_id, report_period, if(is_new, 'insert', 'update') AS change,
    if(is_new, NULL, array_to_string(differing, ',')) AS changed_columns,
    old_sum_paid, new_sum_paid, old_q_orders, new_q_orders
FROM compared
WHERE is_new OR len(differing) > 0
