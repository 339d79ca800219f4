SELECT row_no, tax_id_digits, verdict
FROM judged_registry_rows
