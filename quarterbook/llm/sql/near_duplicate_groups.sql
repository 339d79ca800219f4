-- Each document's number of 4-word shingles, and the smallest id that it reaches by similarities of 85% or more.
WITH RECURSIVE split AS (
    SELECT DISTINCT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words, sha256(coalesce(text, '')) AS digest
    FROM documents
    WHERE doc_id IS NOT NULL
), placed AS (
    SELECT doc_id, digest, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
), shingled AS (
    SELECT DISTINCT doc_id, digest, string_agg(word, ' ') OVER (
        PARTITION BY doc_id, digest ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING
    ) AS shingle
    FROM placed
    QUALIFY place <= greatest(n_words - 3, 1)
), sized AS (
    -- Of different texts under one id, the fullest counts.
    SELECT doc_id, digest, count(shingle) AS n_shingles
    FROM split LEFT JOIN shingled USING (doc_id, digest)
    GROUP BY doc_id, digest
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY count(shingle) DESC, digest DESC) = 1
), members AS (
    SELECT doc_id, n_shingles, shingle FROM sized JOIN shingled USING (doc_id, digest)
), linked AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS partner
    FROM members AS one JOIN members AS other ON one.shingle = other.shingle AND one.doc_id <> other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 85 * (one.n_shingles + other.n_shingles - count(*))
), reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM sized
    UNION
    SELECT partner, origin FROM reached JOIN linked USING (doc_id) WHERE origin < partner
)
SELECT doc_id, n_shingles, min(origin) AS component_id
FROM sized JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
