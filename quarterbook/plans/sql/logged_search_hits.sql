-- The hits of every distinct valid search in the request log.
WITH searches AS (
    SELECT DISTINCT search_field, term, if(search_field = 'cnpj', translate(term, './-', ''), term) AS unmasked
    FROM judged_list_requests
    WHERE reason IS NULL
)
SELECT
    search_field, term, tax_id,
    min(operator_id) AS operator_id,
    arg_min(legal_name, operator_id) AS legal_name,
    arg_min(state, operator_id) AS state,
    sum(amount) AS total
FROM searches
JOIN searchable_texts USING (search_field)
WHERE text LIKE '%' || translate(unmasked, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') || '%'
GROUP BY search_field, term, tax_id
