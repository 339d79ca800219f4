SELECT
    f.*,
    coalesce(placeholder, tax_id) AS tax_id,
    coalesce(placeholder, legal_name, 'DESCONHECIDA') AS legal_name,
    coalesce(placeholder, modality, 'ND') AS modality,
    coalesce(placeholder, state, 'BR') AS state
FROM file_totals f
LEFT JOIN dedup_registry USING (operator_id)
LEFT JOIN (SELECT 'N/A' AS placeholder, count(*) AS operators FROM dedup_registry) ON operators = 0
