SELECT operator_id, row_no, tax_id, legal_name, modality, state
FROM judged_registry_rows
QUALIFY row_no = min(row_no) OVER (PARTITION BY operator_id)
