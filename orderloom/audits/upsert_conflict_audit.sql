SELECT entity, key_name, key_detail, count(DISTINCT [one, other]) AS versions,
    count(*) AS staged_rows,
    concat_ws(',',
        CASE WHEN count(DISTINCT [one]) > 1 THEN if(entity = 'product', 'type', 'address') END,
        CASE WHEN count(DISTINCT [other]) > 1 THEN if(entity = 'product', 'price', 'birthday') END
    ) AS differing
FROM (${staged_claims})
WHERE key_name IS NOT NULL AND key_detail IS NOT NULL
GROUP BY entity, key_name, key_detail
HAVING versions > 1
