SELECT
    operator_id,
    count(*) OVER (PARTITION BY operator_id) AS changes,
    change_id AS last_change_id,
    change_kind = 'delete' AS deleted,
    if(deleted, NULL, tax_id) AS tax_id,
    if(deleted, NULL, legal_name) AS legal_name,
    if(deleted, NULL, modality) AS modality,
    if(deleted, NULL, state) AS state
FROM cleaned_changes
WHERE change_kind IN ('upsert', 'delete') AND operator_id <> ''
QUALIFY row_number() OVER (PARTITION BY operator_id ORDER BY changed_at DESC, change_id DESC) = 1
