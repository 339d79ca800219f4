-- The distinct list requests with their defaults, and the first parameter at fault, if any.
SELECT
    *,
    CASE
        WHEN page_no < 1 THEN 'page_no'
        WHEN page_size NOT BETWEEN 1 AND 100 THEN 'page_size'
        WHEN search_field NOT IN ('razao', 'cnpj', 'uf', 'registro', 'geral') THEN 'search_field'
        WHEN sort_order NOT IN ('asc', 'desc') THEN 'sort_order'
    END AS reason
FROM (
    SELECT DISTINCT
        request_id, sort_order,
        coalesce(page_no, 1)::BIGINT AS page_no,
        coalesce(page_size, 10) AS page_size,
        coalesce(search_field, 'razao') AS search_field,
        coalesce(term, '') AS term
    FROM api_requests
    WHERE route = 'list'
)
