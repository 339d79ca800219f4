SELECT coalesce(state, 'BR') AS state, year, quarter, count(*) AS expense_lines, sum(amount) AS total
FROM clean_expense_lines
JOIN dedup_registry USING (operator_id)
JOIN validate_tax_ids USING (row_no)
WHERE verdict = 'valid'
GROUP BY ALL
