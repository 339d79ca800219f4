SELECT
    t.search_field, term, tax_id,
    min(operator_id) AS operator_id,
    arg_min(legal_name, operator_id) AS legal_name,
    arg_min(state, operator_id) AS state,
    sum(amount) AS total
FROM searchable_texts t
JOIN (
    VALUES ('razao', 'saúde'), ('razao', 'vida%ltda'), ('geral', 'sa_de'), ('uf', 'sp'), ('registro', '15')
) s (search_field, term) ON t.search_field = s.search_field AND text LIKE '%' || term || '%'
GROUP BY t.search_field, term, tax_id
