SELECT coalesce(position, 0) AS position, tax_id, operator_id, legal_name, state, total, match_count
FROM (SELECT count(*) AS match_count FROM operator_totals)
LEFT JOIN (SELECT *, row_number() OVER (ORDER BY legal_name, tax_id) AS position FROM operator_totals) ON position <= 10
