WITH numbered AS (
    SELECT 'name' AS ordering, row_number() OVER (ORDER BY legal_name, tax_id) AS position, * FROM operator_totals
    UNION ALL
    SELECT 'asc', row_number() OVER (ORDER BY total, tax_id), * FROM operator_totals
    UNION ALL
    SELECT 'desc', row_number() OVER (ORDER BY total DESC, tax_id), * FROM operator_totals
)
SELECT
    ordering, position, (position + 9) // 10 AS page_no, tax_id, operator_id, legal_name, state, total,
    count(*) OVER (PARTITION BY ordering) AS match_count
FROM numbered
