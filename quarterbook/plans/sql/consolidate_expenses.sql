SELECT
    f.*, tax_id, tax_id_digits,
    coalesce(legal_name, 'DESCONHECIDA') AS legal_name,
    coalesce(modality, 'ND') AS modality,
    coalesce(state, 'BR') AS state
FROM file_totals f
JOIN dedup_registry USING (operator_id)
JOIN validate_tax_ids USING (row_no)
WHERE verdict = 'valid'
