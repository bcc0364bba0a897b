-- The monthly report over the rows that are not stamped after the mark.
WITH mark AS (SELECT TIMESTAMP '2024-12-25 02:00:00'),
    f_order AS (FROM f_order WHERE (load_dttm > (FROM mark)) IS NOT TRUE),
    d_customer AS (FROM d_customer WHERE (load_dttm > (FROM mark)) IS NOT TRUE),
    d_product AS (FROM d_product WHERE (load_dttm > (FROM mark)) IS NOT TRUE),
    d_craftsman AS (FROM d_craftsman WHERE (load_dttm > (FROM mark)) IS NOT TRUE)
FROM (${customer_monthly_report})
