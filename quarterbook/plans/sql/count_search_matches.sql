SELECT search_field, term, requests, count(tax_id) AS match_count
FROM (SELECT search_field, term, count(*) AS requests FROM judged_list_requests WHERE reason IS NULL GROUP BY ALL)
LEFT JOIN logged_search_hits USING (search_field, term)
GROUP BY ALL
