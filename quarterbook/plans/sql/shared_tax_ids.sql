SELECT
    tax_id_digits,
    count(DISTINCT operator_id) AS operators,
    count(DISTINCT legal_name) AS names,
    count(DISTINCT tax_id) AS spellings,
    arg_min(legal_name, row_no) FILTER (legal_name IS NOT NULL) AS chosen_name
FROM judged_registry_rows
WHERE verdict = 'valid'
GROUP BY tax_id_digits
HAVING operators > 1 OR names > 1 OR spellings > 1
