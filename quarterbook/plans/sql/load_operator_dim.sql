SELECT number AS operator_id, tax_id, legal_name, modality, state
FROM offered_operators
WHERE reason IS NULL
