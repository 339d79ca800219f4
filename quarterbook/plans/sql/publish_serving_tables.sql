SELECT
    operator_id, year, quarter, quarter || '/' || year AS period_label, amount,
    tax_id, tax_id_digits, legal_name, modality, state, source_file
FROM consolidate_expenses
QUALIFY row_number() OVER (PARTITION BY operator_id, year, quarter ORDER BY source_file LIKE '%.CSV', source_file) = 1
