SELECT request_id, reason
FROM judged_list_requests
WHERE reason IS NOT NULL
