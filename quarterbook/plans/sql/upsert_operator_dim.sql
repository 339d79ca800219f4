WITH deciding AS (
    SELECT *
    FROM (SELECT *, try_cast(operator_id AS INTEGER) AS number FROM cleaned_changes)
    WHERE number IS NOT NULL AND (
        change_kind = 'upsert'
        OR change_kind = 'delete' AND number NOT IN (SELECT operator_id FROM load_expense_fact)
    )
    QUALIFY row_number() OVER (PARTITION BY number ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT *, NULL::BIGINT AS last_change_id
FROM load_operator_dim
WHERE operator_id NOT IN (SELECT number FROM deciding)
UNION ALL
SELECT number, regexp_replace(tax_id, '[^0-9]', '', 'g'), legal_name, modality, state, change_id
FROM deciding
WHERE change_kind = 'upsert'
