SELECT request_id, r.tax_id, t.tax_id IS NOT NULL AS found, operator_id, legal_name, modality, state, total
FROM (SELECT DISTINCT request_id, tax_id FROM api_requests WHERE route = 'detail') r
LEFT JOIN operator_totals t ON r.tax_id = t.tax_id
