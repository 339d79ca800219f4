-- The detail rows as offered to the warehouse, with the list of rules that each one breaks.
SELECT
    *,
    list_filter([
        if(number IS NULL, 'no_operator', NULL),
        if(regexp_full_match(quarter || year, '[1-4]T[1-9][0-9]{3}'), NULL, 'bad_period'),
        if(abs(amount) >= 10_000_000_000_000, 'amount_overflow', NULL)
    ], lambda broken: broken IS NOT NULL) AS rules
FROM consolidate_expenses
LEFT JOIN (
    SELECT tax_id AS tax_id_digits, min(operator_id) AS number FROM load_operator_dim GROUP BY ALL
) USING (tax_id_digits)
