-- The distinct registry changes with both ids cleaned.
SELECT DISTINCT * REPLACE (
    regexp_replace(split_part(coalesce(operator_id, ''), '.', 1), '[^0-9]', '', 'g') AS operator_id,
    regexp_replace(split_part(coalesce(new_operator_id, ''), '.', 1), '[^0-9]', '', 'g') AS new_operator_id
)
FROM registry_changes
