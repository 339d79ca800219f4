SELECT source_file, operator_id, year, quarter, sum(amount) AS amount
FROM clean_expense_lines
GROUP BY ALL
