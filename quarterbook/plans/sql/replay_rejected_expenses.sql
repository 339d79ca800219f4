WITH released AS (
    SELECT *, [try_cast(digit AS INTEGER) FOR digit IN regexp_extract_all(tax_id, '[0-9]')] AS digits
    FROM stream_registry_changes
    WHERE len(digits) = 14 AND list_min(digits) < list_max(digits) AND digits[13:] = [
        list_sum([digits[place] * (2 + (known - place) % 8) FOR place IN range(1, known + 1)]) * 10 % 11 % 10
        FOR known IN [12, 13]
    ]
)
SELECT
    source_file, operator_id, year, quarter, amount,
    CASE
        WHEN r.tax_id IS NULL THEN 'held'
        WHEN row_number() OVER files = 1 THEN 'published'
        ELSE 'discarded'
    END AS outcome,
    r.tax_id,
    if(r.tax_id IS NULL, NULL, coalesce(legal_name, 'DESCONHECIDA')) AS legal_name,
    if(r.tax_id IS NULL, NULL, coalesce(modality, 'ND')) AS modality,
    if(r.tax_id IS NULL, NULL, coalesce(state, 'BR')) AS state
FROM rejected_expenses
LEFT JOIN released r USING (operator_id)
WINDOW files AS (PARTITION BY operator_id, year, quarter ORDER BY source_file LIKE '%.CSV', source_file)
