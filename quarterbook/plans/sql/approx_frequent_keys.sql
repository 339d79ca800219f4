SELECT kind, key_text, count(*) AS line_count, (SELECT count(*) FROM ledger_lines) AS all_lines
FROM (
    SELECT 'operator' AS kind, operator_id AS key_text FROM labelled_lines
    UNION ALL
    SELECT 'account', coalesce(account, '') FROM labelled_lines
)
GROUP BY kind, key_text
HAVING count(*) * 100 >= (SELECT count(*) FROM ledger_lines)
