SELECT
    source_file,
    count(*) AS line_count,
    count(*) FILTER (operator_id = '') AS no_operator,
    count(*) FILTER (account IS NULL) AS no_account,
    count(*) FILTER (readable_amount IS NULL) AS unreadable_amounts,
    count(*) FILTER (readable_amount = 0) AS zero_amounts,
    count(*) FILTER (readable_amount < 0) AS negative_amounts,
    count(*) - count(DISTINCT (raw_operator_id, account, amount_raw)) AS repeated_lines
FROM labelled_lines
GROUP BY source_file
