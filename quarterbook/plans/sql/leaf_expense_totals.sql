SELECT
    source_file, operator_id,
    sum(amount) AS amount,
    sum(amount) FILTER (NOT is_subtotal) AS leaf_amount,
    coalesce(sum(amount) FILTER (is_subtotal), 0) AS subtotal_amount
FROM filed_accounts
GROUP BY ALL
