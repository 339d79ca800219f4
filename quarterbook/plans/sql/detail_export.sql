SELECT tax_id, legal_name, quarter, year, amount
FROM consolidate_expenses
