-- The words of each document that repeat ten consecutive words of a benchmark item, or all of a shorter one.
WITH split AS (
    SELECT row_number() OVER () AS text_no, is_item, doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id, NULL AS item_id, text FROM documents
        UNION
        SELECT true, NULL, item_id::VARCHAR, text FROM benchmark
    )
), placed AS (
    SELECT * EXCLUDE (words), len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
), runs AS MATERIALIZED (
    SELECT *, list(word) OVER (PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM placed
), phrases AS (
    SELECT DISTINCT item_id, run AS phrase FROM runs WHERE is_item AND place <= greatest(n_words - 9, 1)
), beginnings AS (
    SELECT text_no, place, run, unnest((SELECT list(DISTINCT len(phrase)) FROM phrases)) AS width
    FROM runs
    WHERE NOT is_item
), covered AS (
    SELECT text_no, item_id, unnest(range(place, place + len(phrase))) AS hit
    FROM beginnings JOIN phrases ON run[1:width] = phrase
), summed AS (
    SELECT text_no, count(DISTINCT hit) AS hits, count(DISTINCT item_id) AS items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM covered
    GROUP BY text_no
)
SELECT doc_id, len(words) AS n_words, coalesce(hits, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, hits IS NOT NULL AS contaminated
FROM split LEFT JOIN summed USING (text_no)
WHERE NOT is_item
