WITH pages AS (
    SELECT
        request_id, operator_id, tax_id, legal_name, state, total,
        row_number() OVER (
            PARTITION BY request_id
            ORDER BY
                if(sort_order IS NULL, legal_name, ''),
                CASE sort_order WHEN 'asc' THEN total WHEN 'desc' THEN -total END,
                tax_id
        ) AS place
    FROM judged_list_requests
    JOIN logged_search_hits USING (search_field, term)
    WHERE reason IS NULL
    QUALIFY (place - 1) // page_size = page_no - 1
)
SELECT request_id, coalesce(place, 0) AS position, operator_id, tax_id, legal_name, state, total, match_count
FROM judged_list_requests
JOIN count_search_matches USING (search_field, term)
LEFT JOIN pages USING (request_id)
WHERE reason IS NULL
