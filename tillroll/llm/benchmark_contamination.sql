WITH worded AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), shingles AS (
    SELECT DISTINCT is_item, id,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM worded
    WHERE len(words) > 0
), items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE is_item
), leaks AS (
    SELECT id AS doc_id, item_id, count(*) / size AS containment
    FROM shingles JOIN items USING (shingle)
    WHERE NOT is_item
    GROUP BY id, item_id, size
    HAVING 100 * count(*) >= 75 * size
)
SELECT doc_id,
       count(leaks.containment) > 0 AS contaminated,
       count(leaks.containment) AS n_items,
       coalesce(max(leaks.containment), 0) AS containment,
       first(item_id ORDER BY leaks.containment DESC, item_id DESC) AS item_id
FROM documents LEFT JOIN leaks USING (doc_id)
GROUP BY doc_id
