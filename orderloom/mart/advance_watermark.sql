-- Each stamped row belongs to the first monthly run after it.
SELECT row_number() OVER (ORDER BY run_date) AS id, max(load_dttm) AS load_dttm, run_date,
    count(*) AS delta_rows
FROM (
    SELECT load_dttm, greatest(DATE '2024-10-01', last_day(load_dttm) + 1) AS run_date
    FROM (
        SELECT load_dttm FROM f_order
        UNION ALL SELECT load_dttm FROM d_customer
        UNION ALL SELECT load_dttm FROM d_product
        UNION ALL SELECT load_dttm FROM d_craftsman
    )
    WHERE load_dttm > TIMESTAMP '1900-01-01' AND load_dttm < TIMESTAMP '2025-03-01'
)
GROUP BY run_date
