SELECT table_name, column_name,
    sum(copies)::BIGINT AS row_count,
    sum(if(cell IS NULL, copies, 0))::BIGINT AS null_count,
    count(cell) AS distinct_count,
    max(if(cell IS NULL, 0, copies)) AS top_count,
    max(length(cell)) FILTER (column_name NOT SIMILAR TO '.*_(id|date|birthday|price)')
        AS max_length
FROM (SELECT *, count(*) AS copies FROM (${source_cells}) GROUP BY ALL)
GROUP BY ALL
