SELECT source_file, line_no, operator_id, year, quarter, account, coalesce(readable_amount, 0) AS amount
FROM labelled_lines
WHERE in_period_file AND starts_with(account, '4')
