SELECT request_id, position, year, quarter, period_label, amount
FROM (SELECT DISTINCT request_id, tax_id FROM api_requests WHERE route = 'history')
JOIN operator_histories USING (tax_id)
