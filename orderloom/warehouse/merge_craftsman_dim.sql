WITH accepted AS (
    FROM (
        SELECT DISTINCT craftsman_name, craftsman_email, craftsman_address, craftsman_birthday
        FROM (${consolidate_sources})
        WHERE craftsman_name IS NOT NULL AND craftsman_email IS NOT NULL
    )
    SELECT *, TIMESTAMP '2025-01-15 03:00:00' AS load_dttm
    QUALIFY count(*) OVER (PARTITION BY craftsman_name, craftsman_email) = 1
)
SELECT *, craftsman_id AS old_craftsman_id, 'keep' AS action
FROM d_craftsman ANTI JOIN accepted USING (craftsman_name, craftsman_email)
UNION ALL BY NAME
SELECT accepted.*, craftsman_id, craftsman_id AS old_craftsman_id, 'update' AS action
FROM d_craftsman JOIN accepted USING (craftsman_name, craftsman_email)
UNION ALL BY NAME
SELECT *, 'insert' AS action,
    (SELECT coalesce(max(craftsman_id), 0) FROM d_craftsman)
        + row_number() OVER (ORDER BY craftsman_name, craftsman_email) AS craftsman_id
FROM accepted ANTI JOIN d_craftsman USING (craftsman_name, craftsman_email)
