-- DuckDB's levenshtein counts bytes, so names are compared by what stands left and right of the edit.
WITH names AS (
    SELECT upper(replace(trim(legal_name, ' '), 'ß', 'SS')) AS name, min(row_no) AS row_no
    FROM registry_rows
    WHERE name <> ''
    GROUP BY ALL
), cuts AS (
    SELECT name, row_no, left(name, place) AS head, substr(name, place + 2) AS tail
    FROM (SELECT *, unnest(range(length(name))) AS place FROM names)
), pairs AS (
    SELECT a.name AS one, b.name AS other FROM cuts a JOIN cuts b USING (head, tail) WHERE a.name < b.name
    UNION
    SELECT least(a.name, b.name), greatest(a.name, b.name) FROM cuts a JOIN names b ON head || tail = b.name
)
SELECT a.name AS name_a, b.name AS name_b, a.row_no AS row_a, b.row_no AS row_b
FROM pairs
JOIN names a ON a.name = one
JOIN names b ON b.name = other
