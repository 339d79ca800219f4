SELECT
    f.*, tax_id,
    coalesce(verdict, 'unregistered') AS reason,
    operator_id IN (SELECT operator_id FROM judged_registry_rows WHERE verdict = 'valid') AS hidden_valid
FROM file_totals f
LEFT JOIN dedup_registry USING (operator_id)
LEFT JOIN validate_tax_ids USING (row_no)
WHERE verdict IS DISTINCT FROM 'valid'
