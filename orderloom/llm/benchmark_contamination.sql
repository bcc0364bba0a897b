WITH texts AS (
    SELECT text FROM documents UNION SELECT text FROM benchmark
), tokenized AS (
    SELECT md5(text) AS content, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM texts
), shingles AS (
    SELECT DISTINCT content,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM tokenized
    WHERE len(words) > 0
), items AS (
    SELECT item_id, content AS item, shingle, count(*) OVER (PARTITION BY item_id, content) AS size
    FROM (SELECT DISTINCT item_id, md5(text) AS content FROM benchmark) JOIN shingles USING (content)
), leaks AS (
    SELECT content, item_id, count(*) / size AS containment
    FROM shingles JOIN items USING (shingle)
    GROUP BY content, item_id, item, size
    HAVING 5 * count(*) >= 4 * size
), best AS (
    SELECT content, count(*) AS n_items, max(containment) AS containment,
        first(item_id ORDER BY containment DESC, item_id NULLS FIRST) AS item_id
    FROM leaks
    GROUP BY content
)
SELECT doc_id, n_items IS NOT NULL AS contaminated, coalesce(n_items, 0) AS n_items, item_id, containment
FROM documents LEFT JOIN best ON md5(text) = content
