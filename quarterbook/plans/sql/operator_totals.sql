SELECT
    tax_id,
    min(operator_id) AS operator_id,
    arg_min(legal_name, operator_id) AS legal_name,
    arg_min(modality, operator_id) AS modality,
    arg_min(state, operator_id) AS state,
    sum(amount) AS total
FROM publish_serving_tables
GROUP BY tax_id
