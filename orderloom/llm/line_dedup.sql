WITH parts AS (
    SELECT row_number() OVER () AS copy, doc_id, string_split(coalesce(text, ''), chr(10)) AS parts
    FROM documents
), lines AS (
    SELECT copy, doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM parts
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '\A[\x20\x09-\x0D]+|[\x20\x09-\x0D]+\z', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS key
    FROM lines
), judged AS (
    SELECT *, length(key) >= 10 AND count(DISTINCT doc_id) OVER holders >= 2
        AND doc_id IS DISTINCT FROM min(doc_id) OVER holders AS dropped
    FROM keyed
    WINDOW holders AS (PARTITION BY key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged
GROUP BY copy, doc_id
