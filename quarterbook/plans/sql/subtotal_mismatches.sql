SELECT
    source_file, operator_id, subtotal.account, subtotal.amount AS filed_amount,
    sum(leaf.amount) AS leaf_amount,
    subtotal.amount - sum(leaf.amount) AS difference
FROM filed_accounts subtotal
JOIN filed_accounts leaf USING (source_file, operator_id)
WHERE subtotal.is_subtotal AND NOT leaf.is_subtotal AND starts_with(leaf.account, subtotal.account)
GROUP BY source_file, operator_id, subtotal.account, subtotal.amount
HAVING difference <> 0
