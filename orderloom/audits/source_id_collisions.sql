SELECT entity, id, count(*) AS identities, sum(claims)::BIGINT AS staged_rows,
    (sum(claims) - max(claims))::BIGINT AS minority_rows
FROM (
    SELECT entity, id, count(*) AS claims
    FROM (${staged_claims})
    WHERE id IS NOT NULL AND key_name IS NOT NULL AND key_detail IS NOT NULL
    GROUP BY entity, id, lower(trim(key_name, ' ')), lower(trim(key_detail, ' '))
)
GROUP BY ALL
HAVING count(*) > 1
