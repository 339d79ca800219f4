SELECT
    term, tax_id,
    min(operator_id) AS operator_id,
    arg_min(legal_name, operator_id) AS legal_name,
    arg_min(state, operator_id) AS state,
    sum(amount) AS total
FROM (SELECT *, unnest(['/8001-', '4.9', '1_3']) AS term FROM searchable_texts WHERE search_field = 'cnpj')
WHERE text LIKE '%' || translate(term, './-', '') || '%'
GROUP BY term, tax_id
